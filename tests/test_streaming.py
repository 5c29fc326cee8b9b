"""Streaming results match batch results regardless of arrival order or restarts."""

import random

import pytest
from secondcart.statements import definition
from secondcart.streaming import queries
from tests.made_up import write_tables
from tests.support import assert_matches_sql


def test_each_run_reads_customers_and_items_that_arrive_with_new_orders(
    spark, odd_rows, odd_dir, store, tmp_path
):
    late_customers = {row["customer_id"] for row in odd_rows["shop_customers"][::2]}
    late_ids = late_customers | {
        row["order_id"]
        for row in odd_rows["shop_orders"]
        if row["customer_id"] in late_customers
    }
    keys = {
        "shop_orders": "order_id",
        "shop_customers": "customer_id",
        "order_items": "order_id",
    }
    for is_late in (False, True):
        batch = {
            name: [row for row in odd_rows[name] if (row[key] in late_ids) == is_late]
            for name, key in keys.items()
        }
        data_dir = write_tables(tmp_path / "data", batch)
        result = queries.stream_customer_activity(spark, data_dir, store=store.root)
    assert_matches_sql(result, definition("stream_customer_activity"), odd_dir)
