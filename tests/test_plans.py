"""Tests for order enrichment, snapshots and the panel, using small hand-computed cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from secondcart.config import (
    ANALYSIS_RULES,
    LABEL_COL,
    CUSTOMER_COL,
    PURCHASE_TS_COL,
    SNAPSHOT_COL,
    WAREHOUSE_RULES,
)
from secondcart.functions.dates import midnight
from secondcart.plans import order_parts, orders, published, queries, warehouse
from secondcart.plans.panel import build_panel_labels
from secondcart.plans.published import publish_panel
from secondcart.plans.sequences import label_first_orders
from secondcart.plans.snapshots import build_master_table
from secondcart.sources.scratch import materialize
from secondcart.sources.tables import ShopTables
from tests.made_up import make_purchase_histories, make_shop_tables, write_tables
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def buyers(spark):
    return make_shop_tables(
        spark,
        **make_purchase_histories(
            veteran=["2016-10-01"],
            punctual=["2017-01-31 00:00:00", "2017-05-01 00:00:00"],
            tardy=["2017-01-31 00:00:00", "2017-05-01 00:00:01"],
            late=["2017-01-31 00:00:01"],
            eager=["2017-03-05", "2017-03-20"],
            twin=["2017-03-05", "2017-03-05"],
            winter=["2018-02-10"],
            spring=["2018-04-10", "2018-04-30 10:00:00"],
            newcomer=["2018-08-01"],
        ),
    )


def item(item_id, product_id, price):
    return {
        "order_id": "o",
        "order_item_id": item_id,
        "product_id": product_id,
        "price": price,
    }


@pytest.mark.parametrize(
    ("rules", "early", "late", "category", "value", "n_orders"),
    [
        (ANALYSIS_RULES, -1, 0, "toys", Decimal(110), 3),
        (WAREHOUSE_RULES, 0, 1, None, None, 2),
    ],
)
def test_enrichment_differs_by_rule_set(
    spark, rules, early, late, category, value, n_orders
):
    def make_delivered_order(order_id, delivered_at):
        return {
            "order_id": order_id,
            "order_status": "delivered",
            "order_estimated_delivery_date": datetime(2018, 1, 10),
            "order_delivered_customer_date": delivered_at,
        }

    tables = make_shop_tables(
        spark,
        shop_orders=[
            make_delivered_order("o", datetime(2018, 1, 9, 23)),
            make_delivered_order("ten hours late", datetime(2018, 1, 10, 10)),
            {"order_id": "no status"},
            {"order_id": "void", "order_status": "unavailable"},
        ],
        order_items=[item(1, "nameless", Decimal(100)), item(3, "toy", Decimal(10))],
        products=[{"product_id": "toy", "product_category_name": "toys"}],
    )
    enriched = collect_by_key(orders.build_enriched_orders(tables, rules), "order_id")
    order = enriched["o"]
    assert (order.delay_days, order.top_category, order.order_value) == (
        early,
        category,
        value,
    )
    assert (order.n_items, enriched["ten hours late"].is_late, len(enriched)) == (
        3,
        late,
        n_orders,
    )


def test_main_payment_is_largest_single_payment(spark):
    payments_by_order = {
        "split": [("card", 60), ("voucher", 40), ("voucher", 40)],
        "tied": [("voucher", 50), ("card", 50), ("slip", None)],
    }
    rows = [
        {
            "order_id": order_id,
            "payment_sequential": i,
            "payment_type": method,
            "payment_value": value,
        }
        for order_id, payments in payments_by_order.items()
        for i, (method, value) in enumerate(payments)
    ]
    assert_same_rows(
        order_parts.summarize_payments(
            make_shop_tables(spark, order_payments=rows)
        ).collect(),
        [("split", 140, None, "card", 2, 1), ("tied", 100, None, "card", 3, 1)],
    )


def test_panel_includes_eligible_customers_at_each_snapshot(buyers):
    assert_same_rows(
        build_panel_labels(buyers)[
            CUSTOMER_COL, SNAPSHOT_COL, LABEL_COL, "split"
        ].collect(),
        [
            ("veteran", date(2017, 1, 31), 0, "train"),
            ("punctual", date(2017, 1, 31), 1, "train"),
            ("tardy", date(2017, 1, 31), 0, "train"),
            ("late", date(2017, 2, 28), 0, "train"),
            ("winter", date(2018, 2, 28), 0, "validation"),
            ("spring", date(2018, 4, 30), 1, "backtest"),
        ],
    )


def test_exploratory_label_counts_early_reorder_as_repeat(buyers):
    labels = collect_by_key(label_first_orders(buyers), CUSTOMER_COL)
    assert {customer for customer, row in labels.items() if row.is_repeat} == {
        "punctual",
        "tardy",
        "eager",
        "twin",
        "spring",
    }
    assert "newcomer" not in labels


def test_source_file_change_invalidates_published_table(
    spark, odd_rows, odd_dir, tmp_path
):
    initial_orders = odd_rows["shop_orders"][:500]
    new_orders = odd_rows["shop_orders"][500:]
    data_dir = write_tables(tmp_path, {**odd_rows, "shop_orders": initial_orders})
    for root in (data_dir, f"{data_dir}/apart"):
        queries.order_enrichment(spark, data_dir, store=root)
        assert ShopTables.at(spark, root).published("order_enrichment")
    write_tables(tmp_path, {"shop_orders": new_orders})
    assert ShopTables.at(spark, root).published("order_enrichment") is None
    actual, expected = (
        queries.customer_master_table(spark, path) for path in (data_dir, odd_dir)
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_orders_after_cutoff_do_not_leak_into_features(spark, odd_dir, store):
    cutoff = date(2017, 9, 30)
    label_cols = ("purchased_next_h", "is_churn", LABEL_COL)
    enriched = queries.order_enrichment(spark, odd_dir, store=store.root)
    full_df = queries.customer_master_table(spark, store.root, cutoff=cutoff)
    as_of_df = build_master_table(
        enriched.filter(F.col(PURCHASE_TS_COL) <= midnight(cutoff)), cutoff
    )
    assert_same_rows(
        full_df.drop(*label_cols).collect(), as_of_df.drop(*label_cols).collect()
    )


def test_snapshot_sql_function_respects_replaced_views_and_arguments(spark, buyers):
    warehouse.register_views(spark, make_shop_tables(spark))
    warehouse.register_views(spark, buyers)
    materialize(spark.table("order_enrichment"), "view").createOrReplaceTempView(
        "order_enrichment"
    )

    def get_labels(sql_args):
        df = spark.sql(
            f"SELECT {CUSTOMER_COL}, {LABEL_COL} FROM customer_snapshot({sql_args})"
        )
        return dict(df.collect())

    assert get_labels("DATE '2017-01-31'") == {"veteran": 0, "punctual": 1, "tardy": 0}
    assert get_labels("DATE '2017-01-31', 91") == {
        "veteran": 0,
        "punctual": 1,
        "tardy": 1,
    }
    assert spark.table("order_distance").count() == 0
