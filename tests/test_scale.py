"""Physical plan tests covering scans, shuffle counts and skew handling."""

import re
from datetime import date

import pytest

from secondcart.cli import discover_commands
from secondcart.plans import order_parts, orders
from secondcart.plans.panel import (
    build_panel,
    get_first_buyers_at_cutoffs,
    build_panel_labels,
)
from secondcart.sources.tables import ShopTables
from tests.made_up import write_tables
from tests.support import get_physical_plan, get_sample_dir, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale AQE skew join thresholds down to kilobytes to mimic a large cluster without forcing a split.
SMALL_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def tables(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield ShopTables.at(spark, get_sample_dir("sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "sql_master_table",
        "score_outcomes",
        "churn_by_horizon",
    ],
)
def test_plan_has_no_cross_joins_nested_loops_or_python_udfs(spark, tables, name):
    plan = get_physical_plan(
        discover_commands()[name](spark, get_sample_dir("sf0.001"))
    )
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_only_zip_and_category_lookups_are_broadcast(tables):
    join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)#", get_physical_plan(build_panel(tables))
    )
    assert set(join_keys) == {"zip", "product_category_name"}


def test_panel_scans_items_twice_and_sellers_once(tables):
    plan = get_physical_plan(build_panel(tables))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("price#" in scan for scan in scans) == 2
    assert sum("seller_id#" in scan for scan in scans) == 2
    assert plan.count("Exchange hashpartitioning") <= 18


def test_only_buyers_eligible_at_cutoff_are_enriched(tables):
    plan = get_physical_plan(
        get_first_buyers_at_cutoffs(tables, [date(2017, 3, 31)], 90)
    )
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning(order_id", 1)
    assert re.search(r"Filter .*second_purchase_ts#\d+ > 2017-03-31", pre_shuffle_plan)


def test_tables_are_prefiltered_by_batch_keys_before_shuffle(spark, tables, store):
    table = store.keyed_table("state", "id")
    for _ in range(2):
        table.upsert(spark.range(100))
    batch_tables = orders.filter_tables_for_batch(
        tables, tables["shop_orders"].limit(3)
    )
    for df in (
        table.read_around(spark.range(3)),
        order_parts.aggregate_item_totals(batch_tables),
    ):
        assert 0 < df.count() <= 3
        assert (
            "LeftSemi"
            in get_physical_plan(df).rpartition("Exchange hashpartitioning")[2]
        )


def test_unused_panel_columns_are_pruned(tables):
    plan = get_physical_plan(build_panel(tables).select("monetary", "is_repeat"))
    assert not re.search(
        "review_score|payment_value|product_weight_g|customer_city", plan
    )


def test_status_filter_is_pushed_down_to_scan(tables):
    plan = get_physical_plan(
        orders.filter_valid_orders(tables["shop_orders"]).select("order_id")
    )
    assert "PushedFilters: [Or(IsNull(order_status),Not(In(order_status" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_two_order_limit_is_applied_before_single_customer_shuffle(tables):
    _, pre_shuffle_plan = get_physical_plan(build_panel_labels(tables)).split(
        "Exchange hashpartitioning(customer_unique_id"
    )
    assert re.search(r"WindowGroupLimit .* 2, Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "summarise", [order_parts.product_summaries, orders.measured_distances]
)
def test_hot_product_or_seller_key_triggers_skew_join(
    spark, odd_rows, tmp_path, summarise
):
    write_tables(tmp_path, {**odd_rows, "order_items": []})
    for file_index in range(6):
        keys = [0 if i % 3 == 0 else i % 500 for i in range(3000)]
        items = [
            {
                "order_id": f"{file_index}-{i}",
                "product_id": f"p{key}",
                "seller_id": f"s{key}",
            }
            for i, key in enumerate(keys)
        ]
        write_tables(tmp_path, {"order_items": items})
    with settings(spark, SMALL_PARTITIONS_CONF):
        summary = summarise(ShopTables.at(spark, str(tmp_path)))
        summary.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(summary)


def test_payment_summary_uses_one_shuffle(tables):
    assert (
        get_physical_plan(order_parts.summarize_payments(tables)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_shipment_summary_collects_origins_once(tables):
    assert (
        get_physical_plan(order_parts.summarize_shipments(tables)).count(
            "partial_collect_list"
        )
        == 1
    )
