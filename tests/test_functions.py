"""Tests for column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from secondcart.config import Timeline
from secondcart.functions import dates, geo, numbers
from secondcart.functions.lookups import map_lookup


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def at(iso_timestamp):
    return dates.timestamp_literal(datetime.fromisoformat(iso_timestamp))


def point(lat, lng):
    return F.struct(
        F.lit(lat).cast("double").alias("lat"), F.lit(lng).cast("double").alias("lng")
    )


@pytest.mark.parametrize(
    ("end", "floored", "cut"),
    [
        ("2017-10-14 23:00:00", -1, 0),
        ("2017-10-14 23:59:59.5", -1, 0),
        ("2017-10-14 00:00:00", -1, -1),
        ("2017-10-15 23:59:59", 0, 0),
        ("2017-10-16 00:00:00", 1, 1),
    ],
)
def test_days_between_with_start_in_dst_gap(evaluate, end, floored, cut):
    start = at("2017-10-15")
    day_diffs = dates.days_between(start, at(end)), dates.days_between(
        start, at(end), floor=False
    )
    assert evaluate(*day_diffs) == (floored, cut)


def test_purchase_after_midnight_on_month_end_maps_to_next_cutoff(evaluate):
    timestamps = ("2016-05-05", "2017-01-31 00:00:00", "2017-01-31 00:00:01")
    cutoffs = evaluate(
        *[dates.ceil_to_cutoff(at(ts), date(2017, 1, 31)) for ts in timestamps]
    )
    assert cutoffs == (date(2017, 1, 31), date(2017, 1, 31), date(2017, 2, 28))


def test_cutoffs_stop_at_last_complete_label_window():
    assert Timeline().cutoffs(datetime(2017, 5, 29)) == [
        date(2017, 1, 31),
        date(2017, 2, 28),
    ]
    assert Timeline().cutoffs(datetime(2017, 5, 28, 23, 59)) == [date(2017, 1, 31)]
    assert Timeline().cutoffs(None) == []
    assert (
        len(Timeline(last_cutoff=date(2018, 7, 31)).cutoffs(datetime(2017, 1, 1))) == 19
    )


def test_rejects_invalid_timelines():
    with pytest.raises(ValueError, match="horizon_days"):
        Timeline(horizon_days=0)
    with pytest.raises(ValueError, match="validation_end"):
        Timeline(validation_end=date(2017, 1, 1))


def test_pad_zip_prefix_does_not_truncate_or_trim(evaluate):
    padded = [
        geo.pad_zip_prefix(F.lit(prefix)) for prefix in ("1037", "", "123456", " 12")
    ]
    assert evaluate(*padded) == ("01037", "00000", "123456", "00 12")


def test_great_circle_distance(evaluate):
    one_degree, same_point, antipodal, missing = evaluate(
        geo.haversine_km(point(0, 0), point(0, 1)),
        geo.haversine_km(point(-23.5, -46.6), point(-23.5, -46.6)),
        geo.haversine_km(point(-23.5, -46.6), point(23.5, 133.4)),
        geo.haversine_km(point(None, 0), point(0, 1)),
    )
    assert (one_degree, antipodal) == pytest.approx((111.195, math.pi * 6371), abs=1e-3)
    assert (same_point, missing) == (0, None)


def test_state_to_region_requires_exact_match(evaluate):
    states = ("SE", "SP", "sp", "ZZ")
    assert evaluate(*[geo.state_to_region(F.lit(state)) for state in states]) == (
        "NE",
        "SE",
        None,
        None,
    )
    assert (
        len({state for states in geo.REGION_STATES.values() for state in states}) == 27
    )


def test_numeric_helpers_return_null_for_missing_or_invalid_input(evaluate):
    null_int = F.lit(None).cast("int")
    non_finite = [
        numbers.finite_or_null(F.lit(value))
        for value in (math.nan, math.inf, -math.inf)
    ]
    clipped = numbers.at_most(null_int, 6), numbers.clip_lower(null_int, 1)
    assert set(
        evaluate(*non_finite, *clipped, numbers.safe_divide(F.lit(1), F.lit(0)))
    ) == {None}


def test_map_lookup_accepts_arbitrary_string_keys(evaluate):
    mapping = {'quote " and \\': 0.1, "\U0001f600": 1e-300, "": -2.0}
    actual = evaluate(
        *[map_lookup(F.lit(key), mapping, "double") for key in (*mapping, "other")]
    )
    assert actual == (*mapping.values(), None)
    assert evaluate(map_lookup(F.lit("any"), {}, "int")) == (None,)
