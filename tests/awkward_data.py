"""Build edge-case input tables that still satisfy the data contract of the real tables.

All labels and values added here are synthetic.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "benefit_per_order",
    "customer_id",
    "late_delivery_risk",
    "order_date",
    "order_id",
    "order_item_id",
    "order_item_product_price",
    "order_item_quantity",
    "order_item_total",
    "product_card_id",
    "product_price",
    "sales_amount",
    "sales_per_customer",
    "scheduled_days",
    "shipping_mode",
}

# Each value is injected into a few percent of the order lines.
EDGE_CASE_VALUES = [
    ("market", "Far Side"),
    ("market", "FAR SIDE"),
    ("payment_type", 'it\'s "due" \\ `now`. ${later}'),
    ("department_name", ""),
    ("department_name", "\U0001f9f8 toys"),
    ("department_name", "� toys"),
    ("product_name", 'two\r\nlines\n"quoted", \\ and a tab\t'),
    ("order_city", " wide space "),
    ("customer_city", "null"),
    ("customer_state", "bare\rreturn"),
    ("category_name", "Other"),
    ("order_date", "3/13/2022 2:30"),
    ("order_date", "02/09/2023 07:05"),
    ("benefit_per_order", -0.0),
]
NUM_LINES = 6000


def build_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet")
        for name in (
            "order_lines",
            "order_line_changes",
            "extract_records",
            "risk_scores",
            "stated_facts",
        )
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}

    lines_by_id = {line["order_item_id"]: line for line in rows["order_lines"]}
    lines = [lines_by_id[key] for key in rng.sample(sorted(lines_by_id), NUM_LINES)]
    for line in lines:
        line.update(
            {name: value for name, value in EDGE_CASE_VALUES if rng.random() < 0.04}
        )
        line.update(
            {
                name: None
                for name in line
                if name not in NON_NULL_COLUMNS and rng.random() < 0.02
            }
        )
    hot_key_line = next(line for line in lines if line["benefit_per_order"] < 0)
    rows["order_lines"] = (
        lines + rng.sample(lines, 100) + [hot_key_line] * (NUM_LINES // 2)
    )

    changes = rows["order_line_changes"]
    changes += [
        change
        | {
            "change_id": -index,
            "order_item_id": hot_key_line["order_item_id"],
            "shipping_mode": "same day ",
        }
        for index, change in enumerate(changes[::2])
    ]
    scores = rows["risk_scores"]
    scores += [
        score | {"score_id": -index, "order_item_id": hot_key_line["order_item_id"]}
        for index, score in enumerate(scores[::6])
    ]
    profitable_line_id = next(
        line["order_item_id"] for line in lines if line["benefit_per_order"] > 0
    )
    singleton_score = {
        "order_item_id": profitable_line_id,
        "model_name": "loner",
        "split_name": "train",
        "score": 0.25,
    }
    scores += [
        singleton_score | {"score_id": 1, "target_name": "loss"},
        singleton_score | {"score_id": 2, "target_name": "LOSS"},
    ]
    rows["extract_records"] += rows["extract_records"][5:6] * 500
    rows["stated_facts"] += [
        {
            "fact_id": 99,
            "measure_name": "mood",
            "column_name": "market",
            "claimed": 1.0,
            "slack": 9.0,
        }
    ]

    for name, table in tables.items():
        rng.shuffle(rows[name])
        (folder := target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[name][part::3], table.schema),
                folder / f"{part}.parquet",
            )
