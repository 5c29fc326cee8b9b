"""Configuration shared by all jobs: column names, the timeline, rule sets and features."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

CUSTOMER_COL = "customer_unique_id"
PURCHASE_TS_COL = "order_purchase_timestamp"
SNAPSHOT_COL = "snapshot_date"
LABEL_COL = "is_repeat"

TRAIN, VALIDATION, BACKTEST = SPLITS = ("train", "validation", "backtest")

# Orders with these statuses do not count as sales.
VOID_STATUSES = ("canceled", "unavailable")

HORIZON_DAYS = 90
REPORT_CUTOFF = date(2018, 5, 31)
DECISION_THRESHOLD = 0.5
SEED = 42


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class Timeline:
    """Snapshot cutoffs, label horizon and train/validation/backtest split boundaries.

    A cutoff is 00:00 on the last day of a month. Features use orders up to and including the
    cutoff; labels use the following ``horizon_days``. If ``last_cutoff`` is unset, cutoffs stop
    at the last one whose label window is fully covered by the data.
    """

    horizon_days: int = HORIZON_DAYS
    first_cutoff: date = date(2017, 1, 31)
    last_cutoff: date | None = None
    train_end: date = date(2017, 12, 31)
    validation_end: date = date(2018, 3, 31)

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError(f"horizon_days must be positive, not {self.horizon_days}")
        if self.validation_end < self.train_end:
            raise ValueError("validation_end must not precede train_end")

    def cutoffs(self, data_end: datetime | None) -> list[date]:
        """Return all cutoffs in date order, given the latest valid purchase time ``data_end``."""
        end_date = self.last_cutoff
        if end_date is None:
            if data_end is None:
                return []
            end_date = data_end.date() - timedelta(days=self.horizon_days)
        cutoff_dates = []
        cutoff = month_end(self.first_cutoff)
        while cutoff <= end_date:
            cutoff_dates.append(cutoff)
            cutoff = month_end(cutoff + timedelta(days=1))
        return cutoff_dates


DEFAULT_TIMELINE = Timeline()


@dataclass(frozen=True)
class RuleSet:
    """Business rules for orders that differ between the analysis tables and the SQL warehouse.

    Attributes:
        keep_null_status: treat orders with a null status as valid.
        floor_days: floor durations (an hour early is -1) instead of truncating toward zero.
        grace_day: count a delivery as late only if it is at least 24 hours past the estimate.
        zero_empty_sums: return 0 instead of null when all summed amounts are null.
        skip_uncategorised: exclude items without a category when selecting the top category.
    """

    keep_null_status: bool = True
    floor_days: bool = True
    grace_day: bool = True
    zero_empty_sums: bool = True
    skip_uncategorised: bool = True


ANALYSIS_RULES = RuleSet()
WAREHOUSE_RULES = RuleSet(
    keep_null_status=False,
    floor_days=False,
    grace_day=False,
    zero_empty_sums=False,
    skip_uncategorised=False,
)


@dataclass(frozen=True)
class Features:
    """An ordered set of numeric and categorical model features."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, with numeric features first."""
        return self.numeric + self.categorical

    def only(self, names: Iterable[str]) -> Features:
        """Return the subset of features listed in ``names``, preserving this set's order."""
        selected = set(names)
        return Features(
            tuple(name for name in self.numeric if name in selected),
            tuple(name for name in self.categorical if name in selected),
        )


# Candidates for feature selection. Their order breaks ties during pruning.
CANDIDATE_FEATURES = Features(
    numeric=(
        "recency_days",
        "tenure_days",
        "frequency",
        "monetary",
        "avg_items",
        "avg_order_value",
        "avg_freight_value",
        "max_installments",
        "avg_distance_km",
        "freight_ratio",
        "avg_item_price",
        "promised_lead_days",
        "n_categories",
        "avg_photos_qty",
        "avg_description_len",
        "avg_product_weight_g",
        "avg_product_volume_cm3",
        "n_payment_types",
        "used_voucher",
        "same_state_seller",
        "purchase_month",
        "purchase_dow",
        "purchase_hour",
        "is_high_season",
    ),
    categorical=("customer_state", "customer_region", "top_category", "payment_type"),
)

# Only available after the purchase: reported with scores, but never selected as model inputs.
CONTROL_FEATURES = ("avg_review_score", "avg_delay_days", "pct_late_deliveries")

# Features used by the campaign scoring model.
PRODUCTION_FEATURES = Features(
    numeric=(
        "recency_days",
        "avg_items",
        "avg_freight_value",
        "max_installments",
        "avg_distance_km",
        "avg_item_price",
        "promised_lead_days",
        "n_categories",
        "avg_photos_qty",
        "n_payment_types",
        "used_voucher",
    ),
    categorical=("top_category", "payment_type"),
)


def get_features_by_name(names: Iterable[str]) -> Features:
    """Return the named candidate and control features in declaration order."""
    available = Features(
        CANDIDATE_FEATURES.numeric + CONTROL_FEATURES, CANDIDATE_FEATURES.categorical
    )
    if unknown := set(names) - set(available.names):
        raise ValueError(f"the panel has no feature {', '.join(sorted(unknown))}")
    return available.only(names)
