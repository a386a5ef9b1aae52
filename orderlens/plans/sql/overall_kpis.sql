SELECT * EXCLUDE (market, order_year, order_month) FROM {dashboard_refresh} WHERE market IS NULL AND order_year IS NULL
