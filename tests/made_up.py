"""Synthetic test data. All IDs, locations, text and amounts are fictitious."""

from __future__ import annotations

import math
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from secondcart.config import Features, month_end
from secondcart.sources.schemas import TABLES
from secondcart.sources.tables import ShopTables

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

MONTH_ENDS = [
    month_end(date(year, month, 1)) for year in (2017, 2018) for month in range(1, 13)
]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
STATES = [
    "SP",
    "SP",
    "SP",
    "RJ",
    "BA",
    "RS",
    "AM",
    "DF",
    "sp",
    "SP ",
    "ZZ",
    "missing",
    None,
]
ZIPS = [
    "01037",
    "1037",
    "02000",
    "2000",
    "30110",
    "301100",
    "40020",
    "55555",
    "99999",
    " 1037",
    "",
]
# Two Unicode forms of one word, and two characters whose UTF-16 and code point sort orders differ.
CATEGORIES = [
    "toys",
    "Toys",
    "games",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5a",
    "\U0001f600",
    "it's",
]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    'a "b", c',
    "back\\",
    "a\nb",
    "a\r\nb",
    "\r\r\n",
    "\t\u00e7",
]

SYNTHETIC_FEATURES = Features(
    numeric=(
        "signal",
        "echo",
        "weak",
        "noise",
        "flat",
        "unknown",
        "left",
        "right",
        "both",
    ),
    categorical=("customer_state", "customer_region", "kind"),
)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the source table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLES[table_name].columns.items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_shop_tables(
    spark: SparkSession, **rows_by_table: Sequence[Mapping]
) -> ShopTables:
    """Build in-memory source tables. Omitted tables are empty."""
    return ShopTables(
        lambda name: spark.createDataFrame(
            make_arrow_table(name, rows_by_table.get(name, [])), TABLES[name].ddl
        )
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Append one Parquet file to each given table and return the data directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def make_purchase_histories(**purchases: Sequence[str]) -> dict[str, list[dict]]:
    """Build order and customer rows from purchase times. Order IDs are sequential per customer."""
    tables = {"shop_orders": [], "shop_customers": []}
    for customer, timestamps in purchases.items():
        for order_number, timestamp in enumerate(timestamps, 1):
            key = f"{customer}{order_number}"
            tables["shop_customers"].append(
                {"customer_id": key, "customer_unique_id": customer}
            )
            tables["shop_orders"].append(
                {
                    "order_id": key,
                    "customer_id": key,
                    "order_status": "delivered",
                    "order_purchase_timestamp": datetime.fromisoformat(timestamp),
                }
            )
    return tables


def make_edge_case_marketplace(
    n_orders: int = 1500, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate all source tables with nulls, ties, orphan rows, boundary times and skewed keys."""
    rng = random.Random(seed)
    order_ids = [f"o{i}" for i in range(n_orders)]
    customer_ids = [f"u{i}" for i in range(n_orders)] + ["reseller"] * (n_orders // 2)
    return {
        "shop_orders": [_make_order(rng, i) for i in range(n_orders)],
        "shop_customers": [
            {
                "customer_id": f"c{i}",
                "customer_unique_id": rng.choice(customer_ids),
                "customer_zip_code_prefix": rng.choice(ZIPS),
                "customer_city": rng.choice(TEXTS),
                "customer_state": rng.choice(STATES),
            }
            for i in range(n_orders)
        ],
        **_make_order_child_tables(rng, [*order_ids, "lost", "O1"]),
        **_make_catalog_tables(rng),
        **_make_location_tables(rng),
        "scoring_batch": [_make_scoring_batch_row(rng) for _ in range(60)] * 2,
        "score_log": [
            _make_score_log_row(rng, [*customer_ids, "stranger"])
            for _ in range(n_orders)
        ],
    }


def make_synthetic_panel(n_rows: int = 6000, seed: int = 3) -> pa.Table:
    """Generate a panel in which only ``signal``, ``weak`` and ``kind`` drive the label.

    ``echo`` is collinear with ``signal``, ``both`` is the sum of ``left`` and ``right``, ``flat``
    is constant and ``unknown`` is always null.
    """
    rng = np.random.default_rng(seed)
    signal, weak, noise, left, right = rng.normal(size=(5, n_rows))
    kind = rng.choice(
        ["a", "b", "c", "rare", "rarer"], n_rows, p=[0.5, 0.3, 0.17, 0.02, 0.01]
    )
    log_odds = -2.5 + 1.2 * signal + 0.5 * weak + 1.0 * (kind == "b")
    month = rng.integers(8, 18, n_rows)
    state = rng.choice(["SP", "RJ", "BA"], n_rows)
    return pa.table(
        {
            "customer_unique_id": [f"u{i}" for i in range(n_rows)],
            "snapshot_date": [MONTH_ENDS[i] for i in month],
            "split": np.select(
                [month < 12, month < 15], ["train", "validation"], "backtest"
            ),
            "is_repeat": (rng.logistic(size=n_rows) < log_odds).astype("int32"),
            "signal": 100 + 20 * signal,
            "echo": 3 * signal,
            "weak": pa.array(weak, mask=rng.random(n_rows) < 0.1),
            "noise": np.where(rng.random(n_rows) < 0.05, math.nan, noise),
            "flat": np.ones(n_rows),
            "unknown": pa.nulls(n_rows, pa.float64()),
            "left": left,
            "right": right,
            "both": left + right,
            "customer_state": state,
            "customer_region": np.where(state == "BA", "NE", "SE"),
            "kind": pa.array(kind, mask=rng.random(n_rows) < 0.03),
        }
    )


def _random_amount(rng: random.Random) -> Decimal | None:
    cents = rng.choice([None, 0, 1000, 1000, 2000, -500, *rng.sample(range(90_000), 4)])
    return None if cents is None else Decimal(cents) / 100


def _random_purchase_time(rng: random.Random) -> datetime:
    """Return a random purchase time. About half fall on or near a cutoff or label window end."""
    if rng.random() < 0.5:
        return datetime(2016, 9, 1) + timedelta(seconds=rng.randrange(770 * 86_400))
    cutoff = datetime.combine(rng.choice(MONTH_ENDS[:18]), time())
    return cutoff + timedelta(
        days=rng.choice([0, 90]), seconds=rng.choice([-1, 0, 0, 0.5, 1])
    )


def _make_order(rng: random.Random, order_number: int) -> dict:
    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.93 else None

    purchased_at = _random_purchase_time(rng)
    estimated_delivery = datetime.combine(purchased_at.date(), time()) + timedelta(
        days=rng.randrange(20)
    )
    delay = timedelta(
        seconds=rng.choice([-900_000, -86_400, -3600, -0.5, 0, 1, 86_399, 86_400])
    )
    return {
        "order_id": f"o{order_number}",
        "customer_id": rng.choice([f"c{order_number}"] * 18 + ["c0", "gone"]),
        "order_status": maybe_null(
            rng.choice(["delivered"] * 12 + ["canceled", "Canceled", ""])
        ),
        "order_purchase_timestamp": maybe_null(purchased_at),
        "order_estimated_delivery_date": maybe_null(estimated_delivery),
        "order_delivered_customer_date": maybe_null(estimated_delivery + delay),
    }


def _make_order_child_tables(
    rng: random.Random, order_ids: Sequence[str]
) -> dict[str, list[dict]]:
    def generate_child_keys() -> list[tuple[str, int]]:
        row_counts = {
            order_id: rng.choice([0, 1, 1, 1, 2, 2, 4]) for order_id in order_ids
        } | {"o7": 600}
        return [
            (order_id, seq_num)
            for order_id, n_rows in row_counts.items()
            for seq_num in rng.sample(range(n_rows + 2), n_rows)
        ]

    return {
        "order_items": [
            {
                "order_id": order_id,
                "order_item_id": seq_num,
                "product_id": f"p{rng.randrange(44)}",
                "seller_id": f"s{rng.randrange(22)}",
                "price": _random_amount(rng),
                "freight_value": _random_amount(rng),
            }
            for order_id, seq_num in generate_child_keys()
        ],
        "order_payments": [
            {
                "order_id": order_id,
                "payment_sequential": seq_num,
                "payment_type": rng.choice(
                    ["card", "card", "voucher", "Voucher", "", None]
                ),
                "payment_installments": rng.choice([None, 0, 1, 3, 12, 24]),
                "payment_value": _random_amount(rng),
            }
            for order_id, seq_num in generate_child_keys()
        ],
        "order_reviews": [
            {
                "review_id": rng.choice(
                    ["bulk", f"r{order_id}", f"r{order_id}-{seq_num}"]
                ),
                "order_id": order_id,
                "review_score": rng.choice([None, -1, 1, 2, 3, 4, 5, 9]),
                "review_comment_title": rng.choice(TEXTS),
                "review_comment_message": rng.choice([*TEXTS, "long " * 2000]),
                "review_answer_timestamp": _random_purchase_time(rng),
            }
            for order_id, seq_num in generate_child_keys()
        ],
    }


def _make_catalog_tables(rng: random.Random) -> dict[str, list[dict]]:
    int_cols = [
        name for name, dtype in TABLES["products"].columns.items() if dtype == "int"
    ]
    translations = {
        "toys": "play",
        "games": "play",
        "Toys": None,
        "caf\u00e9": "it's",
        "unused": "idle",
    }
    return {
        "products": [
            {
                "product_id": f"p{i}",
                "product_category_name": rng.choice([*CATEGORIES, None]),
                **{name: rng.choice([None, 0, 1, 7, 40, 2000]) for name in int_cols},
            }
            for i in (*range(40), *range(50, 70))
        ],
        "sellers": [
            {
                "seller_id": f"s{i}",
                "seller_zip_code_prefix": rng.choice(ZIPS),
                "seller_state": rng.choice(STATES),
            }
            for i in range(20)
        ],
        "category_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in translations.items()
        ],
    }


def _make_location_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_coordinate() -> float | None:
        return rng.choice(
            [
                *NULL_AND_NON_FINITE_VALUES,
                0.0,
                1.5,
                *(rng.uniform(-50, 5) for _ in range(9)),
            ]
        )

    coordinates_by_zip = {
        "1037": (-10.0, -40.0),
        "01037": (-23.5, -46.6),
        "2000": (23.5, 133.4),
        "30110": (-19.9, -43.9),
        "301100": (0.0, 0.0),
        "40020": (math.nan, -38.5),
        "55555": (-8.0, None),
        "0": (-3.1, -60.0),
    }
    return {
        "zip_lookup": [
            {"geolocation_zip_code_prefix": prefix, "lat": lat, "lng": lng}
            for prefix, (lat, lng) in coordinates_by_zip.items()
        ],
        "geolocation": [{"geolocation_zip_code_prefix": "77777"}]
        + [
            {
                "geolocation_zip_code_prefix": rng.choice(ZIPS + ["01037"] * 8),
                "geolocation_lat": random_coordinate(),
                "geolocation_lng": random_coordinate(),
                "geolocation_city": rng.choice(TEXTS),
                "geolocation_state": rng.choice(STATES),
            }
            for _ in range(5000)
        ],
    }


def _make_scoring_batch_row(rng: random.Random) -> dict:
    double_cols = [
        name
        for name, dtype in TABLES["scoring_batch"].columns.items()
        if dtype == "double"
    ]
    return {
        "customer_unique_id": f"x{rng.randrange(40)}",
        **{
            name: rng.choice([*NULL_AND_NON_FINITE_VALUES, *[0.0, 1.0, 2.0, 3.5] * 3])
            for name in double_cols
        },
        "promised_lead_days": rng.choice([None, 4, 20]),
        "recency_days": rng.choice([None, 0, 15, 300]),
        "top_category": rng.choice([None, "play", "PLAY", "never seen", "it's"]),
        "payment_type": rng.choice([None, "card", "card ", "voucher"]),
        "is_repeat": rng.choice([None, 0, 0, 1, 2]),
    }


def _make_score_log_row(rng: random.Random, customer_ids: Sequence[str]) -> dict:
    model_name = rng.choice(["fine"] * 100 + ["tied"] * 100 + ["Fine"])
    score = (
        rng.uniform(-0.5, 1.5) if model_name == "fine" else rng.choice([0.0, 0.5, 1.0])
    )
    return {
        "customer_unique_id": (
            "stranger" if model_name == "Fine" else rng.choice(customer_ids)
        ),
        "snapshot_date": rng.choice([*MONTH_ENDS[11:15], date(2017, 10, 15)]),
        "model_name": model_name,
        "score": (
            rng.choice(NULL_AND_NON_FINITE_VALUES) if rng.random() < 0.1 else score
        ),
    }
