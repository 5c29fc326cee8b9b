"""Tests that the CLI runs queries and forwards options to them."""

from datetime import date

from secondcart import cli
from tests.made_up import make_purchase_histories, write_tables


def test_forwards_options_to_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(
        tmp_path, make_purchase_histories(buyer=["2020-01-10", "2020-02-20"])
    )
    output_path = str(tmp_path / "labels")
    options = [
        "--horizon-days",
        "10",
        "--last-cutoff",
        "2020-01-31",
        "--output",
        output_path,
    ]
    cli.main(["first_buyer_labels", data_dir, *options])
    (row,) = spark.read.parquet(output_path).collect()
    assert (row.snapshot_date, row.is_repeat) == (date(2020, 1, 31), 0)
