"""Schemas, primary keys and foreign keys of the marketplace extracts."""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    """An extract's column types, required (non-null) columns and primary key."""

    columns: dict[str, str]
    required: tuple[str, ...]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def time_columns(self) -> tuple[str, ...]:
        """The names of the timestamp columns."""
        return tuple(
            name for name, dtype in self.columns.items() if dtype == TIMESTAMP_TYPE
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the parent table's column of the same name."""

    child: str
    column: str
    parent: str


TABLES = {
    "shop_orders": TableSpec(
        columns={
            "order_id": "string",
            "customer_id": "string",
            "order_status": "string",
            "order_purchase_timestamp": TIMESTAMP_TYPE,
            "order_approved_at": TIMESTAMP_TYPE,
            "order_delivered_carrier_date": TIMESTAMP_TYPE,
            "order_delivered_customer_date": TIMESTAMP_TYPE,
            "order_estimated_delivery_date": TIMESTAMP_TYPE,
        },
        required=("order_id", "customer_id"),
        key=("order_id",),
    ),
    "shop_customers": TableSpec(
        columns={
            "customer_id": "string",
            "customer_unique_id": "string",
            "customer_zip_code_prefix": "string",
            "customer_city": "string",
            "customer_state": "string",
        },
        required=("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
        key=("customer_id",),
    ),
    "order_items": TableSpec(
        columns={
            "order_id": "string",
            "order_item_id": "int",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": TIMESTAMP_TYPE,
            "price": AMOUNT_TYPE,
            "freight_value": AMOUNT_TYPE,
        },
        required=("order_id", "order_item_id", "product_id", "seller_id"),
        key=("order_id", "order_item_id"),
    ),
    "order_payments": TableSpec(
        columns={
            "order_id": "string",
            "payment_sequential": "int",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_value": AMOUNT_TYPE,
        },
        required=("order_id", "payment_sequential"),
        key=("order_id", "payment_sequential"),
    ),
    "order_reviews": TableSpec(
        columns={
            "review_id": "string",
            "order_id": "string",
            "review_score": "int",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": TIMESTAMP_TYPE,
            "review_answer_timestamp": TIMESTAMP_TYPE,
        },
        required=("review_id", "order_id"),
        key=("review_id", "order_id"),
    ),
    "products": TableSpec(
        columns={
            "product_id": "string",
            "product_category_name": "string",
            # These two column names are misspelled in the source extract.
            "product_name_lenght": "int",
            "product_description_lenght": "int",
            "product_photos_qty": "int",
            "product_weight_g": "int",
            "product_length_cm": "int",
            "product_height_cm": "int",
            "product_width_cm": "int",
        },
        required=("product_id",),
        key=("product_id",),
    ),
    "sellers": TableSpec(
        columns={
            "seller_id": "string",
            "seller_zip_code_prefix": "string",
            "seller_city": "string",
            "seller_state": "string",
        },
        required=("seller_id", "seller_zip_code_prefix"),
        key=("seller_id",),
    ),
    "category_translation": TableSpec(
        columns={
            "product_category_name": "string",
            "product_category_name_english": "string",
        },
        required=("product_category_name",),
        key=("product_category_name",),
    ),
    "zip_lookup": TableSpec(
        columns={
            "geolocation_zip_code_prefix": "string",
            "lat": "double",
            "lng": "double",
            "state": "string",
            "city": "string",
        },
        required=("geolocation_zip_code_prefix",),
        key=("geolocation_zip_code_prefix",),
    ),
    "geolocation": TableSpec(
        columns={
            "geolocation_zip_code_prefix": "string",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        },
        required=("geolocation_zip_code_prefix",),
    ),
    "scoring_batch": TableSpec(
        columns={
            "customer_unique_id": "string",
            "avg_item_price": "double",
            "avg_photos_qty": "double",
            "promised_lead_days": "int",
            "max_installments": "double",
            "recency_days": "int",
            "avg_freight_value": "double",
            "n_categories": "double",
            "avg_items": "double",
            "avg_distance_km": "double",
            "n_payment_types": "double",
            "used_voucher": "double",
            "top_category": "string",
            "payment_type": "string",
            "avg_review_score": "double",
            "avg_delay_days": "double",
            "pct_late_deliveries": "double",
            "is_repeat": "int",
        },
        required=("customer_unique_id",),
    ),
    "score_log": TableSpec(
        columns={
            "customer_unique_id": "string",
            "snapshot_date": "date",
            "model_name": "string",
            "score": "double",
        },
        required=("customer_unique_id", "snapshot_date", "model_name"),
    ),
}

# The nine source tables used to build orders, customers and models.
ANALYSIS_TABLES = tuple(name for name, spec in TABLES.items() if spec.key)

# A full delivery also includes the raw geolocation data that the zip lookup is derived from.
EXTRACT_TABLES = (*ANALYSIS_TABLES, "geolocation")

CORE_FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", "shop_customers"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("order_payments", "order_id", "shop_orders"),
    ForeignKey("order_reviews", "order_id", "shop_orders"),
)

# Enforced for new products only; existing products may violate this constraint.
CATEGORY_FOREIGN_KEY = ForeignKey(
    "products", "product_category_name", "category_translation"
)
