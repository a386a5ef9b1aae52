"""Reusable DataFrame operators. They take DataFrames and column names and contain no order-specific logic."""
