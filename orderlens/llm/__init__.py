"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame and the names of its input columns. Other columns pass through,
unless an output column of the same name overwrites them. Texts are loaded in full regardless of
length, so task memory scales with the longest text.
"""
