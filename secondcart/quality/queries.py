"""Entry points for the data quality checks. Source tables are never modified."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.config import ANALYSIS_RULES, CUSTOMER_COL, WAREHOUSE_RULES, RuleSet
from secondcart.operators.joins import left_join_summaries
from secondcart.operators.reshape import union_by_name
from secondcart.plans import order_parts, orders
from secondcart.quality.catalog import (
    ProductCatalog,
    append_products,
    patch_translations,
)
from secondcart.sources.schemas import (
    CATEGORY_FOREIGN_KEY,
    CORE_FOREIGN_KEYS,
    EXTRACT_TABLES,
)
from secondcart.sources.stored import Store
from secondcart.sources.tables import ShopTables

logger = logging.getLogger(__name__)

ZIP_COLUMNS = {
    "shop_customers": "customer_zip_code_prefix",
    "sellers": "seller_zip_code_prefix",
}

# Enriched order columns whose values depend on the rule set.
RULE_DEPENDENT_FIELDS = (
    "delivery_days",
    "delay_days",
    "is_late",
    "top_category",
    "order_value",
    "payment_value",
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each extract as a quick completeness check."""
    tables = ShopTables.at(spark, data_dir)
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(tables[name].columns)).alias("n_columns"),
        )
        for name in EXTRACT_TABLES
    )


def translation_patch(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Add the untranslated product categories to the stored lookup, and revalidate the products."""
    tables = ShopTables.at(spark, data_dir)
    lookup = Store(spark, store).table("patched_translation")
    return patch_translations(
        tables["products"], tables["category_translation"], lookup
    )


def append_to_catalog(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Append incoming products to the stored catalog, rejecting untranslated categories.

    The first load into a store initializes its catalog without validation.
    """
    tables = ShopTables.at(spark, data_dir)
    catalog = ProductCatalog(Store(spark, store))
    if not catalog.products.exists():
        catalog.start(tables["products"])
    return append_products(catalog, tables["products"], tables["category_translation"])
