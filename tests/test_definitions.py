"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

import pytest

from secondcart.cli import discover_commands
from secondcart.operators import ordering
from secondcart.statements import PACKAGE, definition
from tests.support import assert_matches_sql, get_sample_dir

COMMANDS_WITH_SQL = sorted(
    {path.stem for path in PACKAGE.glob("*/sql/*.sql")} & set(discover_commands())
)
CORE_COMMANDS = [
    "order_enrichment",
    "customer_master_table",
    "first_buyer_panel",
    "score_metrics",
]


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, odd_dir, monkeypatch, name):
    # Lower the slice size so this small dataset exercises the code path for very large groups.
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 100)
    assert_matches_sql(
        discover_commands()[name](spark, odd_dir), definition(name), odd_dir
    )


@pytest.mark.parametrize("name", CORE_COMMANDS)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_sql(
        discover_commands()[name](spark, data_dir), definition(name), data_dir
    )
