"""Input table schemas and the role of each order-line column in the analysis."""

LINE_KEY = "order_item_id"
ROW_ID = "row_id"
PROFIT = "benefit_per_order"
SALES = "sales_amount"
QUANTITY = "order_item_quantity"
PRICE = "order_item_product_price"
DISCOUNT_RATE = "order_item_discount_rate"
TARGETS = ("late", "loss")

ORDER_LINES = {
    "order_item_id": "bigint",
    "payment_type": "string",
    "days_for_shipping_real": "bigint",
    "scheduled_days": "bigint",
    "benefit_per_order": "double",
    "sales_per_customer": "double",
    "delivery_status": "string",
    "late_delivery_risk": "bigint",
    "category_id": "bigint",
    "category_name": "string",
    "customer_city": "string",
    "customer_country": "string",
    "customer_email": "string",
    "customer_fname": "string",
    "customer_id": "bigint",
    "customer_lname": "string",
    "customer_password": "string",
    "customer_segment": "string",
    "customer_state": "string",
    "customer_street": "string",
    "customer_zipcode": "double",
    "department_id": "bigint",
    "department_name": "string",
    "latitude": "double",
    "longitude": "double",
    "market": "string",
    "order_city": "string",
    "order_country": "string",
    "order_customer_id": "bigint",
    "order_date": "string",
    "order_id": "bigint",
    "order_item_cardprod_id": "bigint",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_item_product_price": "double",
    "order_item_profit_ratio": "double",
    "order_item_quantity": "bigint",
    "sales_amount": "double",
    "order_item_total": "double",
    "order_profit_per_order": "double",
    "order_region": "string",
    "order_state": "string",
    "order_status": "string",
    "order_zipcode": "double",
    "product_card_id": "bigint",
    "product_category_id": "bigint",
    "product_description": "double",
    "product_image": "string",
    "product_name": "string",
    "product_price": "double",
    "product_status": "bigint",
    "shipping_date": "string",
    "shipping_mode": "string",
}

TABLES = {
    "order_lines": ORDER_LINES,
    "order_line_changes": {
        "change_id": "bigint",
        "exported_at": "timestamp",
        "received_at": "timestamp",
        **ORDER_LINES,
    },
    "extract_records": {
        "record_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "received_at": "timestamp",
        "payload": "binary",
    },
    "risk_scores": {
        "score_id": "bigint",
        "order_item_id": "bigint",
        "model_name": "string",
        "target_name": "string",
        "split_name": "string",
        "score": "double",
    },
    "stated_facts": {
        "fact_id": "bigint",
        "measure_name": "string",
        "column_name": "string",
        "claimed": "double",
        "slack": "double",
    },
}

# Sort key for the versions of an order line. The version with the highest key is current.
CHANGE_VERSION_COLUMNS = ("exported_at", "change_id")

# Columns that cleaning drops regardless of their contents, grouped by drop reason.
DROP_GROUPS = {
    "useless": (
        "order_zipcode",
        "product_description",
        "product_image",
        "product_status",
    ),
    "personal": (
        "customer_email",
        "customer_fname",
        "customer_lname",
        "customer_password",
        "customer_street",
    ),
    "id": (
        "category_id",
        "customer_id",
        "department_id",
        "order_customer_id",
        "order_id",
        "order_item_cardprod_id",
        "product_card_id",
        "product_category_id",
    ),
    "late_leak": ("days_for_shipping_real", "delivery_status", "shipping_date"),
    "profit_leak": ("order_item_profit_ratio", "order_profit_per_order"),
}
DROP_REASONS = {
    column: group for group, columns in DROP_GROUPS.items() for column in columns
}

# Redundant columns, mapped to the column each duplicates. Cleaning drops them and logs any mismatch.
DUPLICATE_COLUMNS = {"sales_per_customer": "order_item_total", "product_price": PRICE}

KEPT_COLUMNS = tuple(
    name
    for name in ORDER_LINES
    if name not in DROP_REASONS and name not in DUPLICATE_COLUMNS
)

# Retained measures that may be null in an extract.
OPTIONAL_MEASURES = ("latitude", "longitude", "order_item_discount", DISCOUNT_RATE)

# Measures that must pass through every step unchanged.
PRESERVED_MEASURES = (SALES, PROFIT, QUANTITY)

# Categorical columns encoded with all their labels, and those first limited to their most frequent labels.
FULLY_ENCODED_COLUMNS = (
    "shipping_mode",
    "market",
    "customer_segment",
    "payment_type",
    "department_name",
    "order_region",
)
TOP_N_ENCODED_COLUMNS = ("category_name", "order_state", "order_country")
GROUPED_COLUMNS = tuple(f"{name}_grouped" for name in TOP_N_ENCODED_COLUMNS)

# Schema of the cleaned table, excluding the one-hot indicator columns.
CLEANED_LINES = {
    ROW_ID: "bigint",
    **{
        name: "string" if name == "customer_zipcode" else ORDER_LINES[name]
        for name in KEPT_COLUMNS
    },
    **dict.fromkeys(("order_year", "order_month", "order_weekday", *TARGETS), "bigint"),
    **dict.fromkeys(("sales_log", "benefit_signed_log", "quantity_log"), "double"),
    **dict.fromkeys(("order_weekday_name", *GROUPED_COLUMNS), "string"),
}

# Scheduled shipping days for each shipping mode.
SCHEDULED_DAYS = {
    "Same Day": 0,
    "First Class": 1,
    "Second Class": 2,
    "Standard Class": 4,
}


def indicator_group(column: str) -> str | None:
    """Return the categorical column that an indicator column encodes, or None if it is not an indicator."""
    return next(
        (
            group
            for group in (*FULLY_ENCODED_COLUMNS, *GROUPED_COLUMNS)
            if column.startswith(f"{group}_")
        ),
        None,
    )


def cleaned_type(column: str) -> str:
    """Return the data type of a cleaned column, defaulting to string for unknown columns."""
    return CLEANED_LINES.get(column) or ("int" if indicator_group(column) else "string")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
