"""Referential integrity between products and their category translations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.concurrency import run_concurrently
from secondcart.functions.numbers import zero_if_null
from secondcart.operators.joins import broadcast_if_small, flag_orphan_keys
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store, StoredTable

CATEGORY_COL = "product_category_name"
ENGLISH_CATEGORY_COL = "product_category_name_english"


class UntranslatedCategoriesError(ValueError):
    """Raised when products reference categories missing from the translation lookup."""


def patch_translations(
    products: DataFrame, incoming: DataFrame, table: StoredTable
) -> DataFrame:
    """Write the translation lookup, adding missing categories with their own name as a fallback.

    ``incoming`` translations are kept unchanged and override earlier patches. Other existing rows
    are retained. The new lookup is published only after validating that it covers every product
    category.
    """
    translations = incoming.select(
        CATEGORY_COL, ENGLISH_CATEGORY_COL, F.lit(False).alias("added")
    )
    if table.exists():
        retained = table.read().join(incoming, CATEGORY_COL, "left_anti")
        translations = translations.unionByName(retained.select(*translations.columns))
    category_counts = (
        products.filter(F.col(CATEGORY_COL).isNotNull()).groupBy(CATEGORY_COL).count()
    )
    is_new = F.col("added").isNull()
    patched = translations.join(category_counts, CATEGORY_COL, "full").select(
        CATEGORY_COL,
        F.when(is_new, F.col(CATEGORY_COL))
        .otherwise(F.col(ENGLISH_CATEGORY_COL))
        .alias(ENGLISH_CATEGORY_COL),
        (is_new | F.col("added")).alias("added"),
        zero_if_null("count").alias("n_products"),
    )

    def validate_coverage(lookup: DataFrame) -> None:
        missing_sample = category_counts.join(lookup, CATEGORY_COL, "left_anti").take(5)
        if missing_sample:
            raise UntranslatedCategoriesError(
                ", ".join(row[CATEGORY_COL] for row in missing_sample)
            )

    return table.replace(patched, check=validate_coverage)


class ProductCatalog:
    """A product table and a quarantine table for rejected products."""

    def __init__(self, store: Store) -> None:
        self.products = store.table("catalog")
        self.rejected = store.table("catalog_rejected")

    def start(self, products: DataFrame) -> None:
        """Initialize the catalog without validation, keeping any untranslated categories."""
        self.products.replace(products)

    def append(self, batch: DataFrame, translations: DataFrame) -> None:
        """Append new products from a batch, quarantining those with an untranslated category.

        Existing products are skipped, so reprocessing a batch is idempotent.
        """
        new_products = _filter_new_products(self.products, batch)
        lookup = broadcast_if_small(translations)
        flagged = materialize(
            flag_orphan_keys(new_products, lookup, CATEGORY_COL, "untranslated"),
            "products",
        )
        accepted = flagged.filter(~F.col("untranslated")).select(*batch.columns)
        rejected = flagged.filter("untranslated").select(
            *batch.columns, F.lit("category has no translation").alias("reason")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.products.append(accepted),
            lambda: self.rejected.append(_filter_new_products(self.rejected, rejected)),
        )

    def outcomes(self, baseline: DataFrame, translations: DataFrame) -> DataFrame:
        """Classify products as ``existing`` in ``baseline``, ``appended`` since, or still ``rejected``."""
        current = flag_orphan_keys(
            self.products.read(), baseline, "product_id", "is_new"
        )
        outcome = F.when(F.col("is_new"), "appended").otherwise("existing")
        rejected = _filter_new_products(self.products, self.rejected.read())
        combined = current.select(
            "product_id", CATEGORY_COL, outcome.alias("outcome")
        ).unionByName(
            rejected.select(
                "product_id", CATEGORY_COL, F.lit("rejected").alias("outcome")
            )
        )
        flagged = flag_orphan_keys(
            combined, broadcast_if_small(translations), CATEGORY_COL, "untranslated"
        )
        return flagged.select("product_id", CATEGORY_COL, "untranslated", "outcome")


def append_products(
    catalog: ProductCatalog, batch: DataFrame, translations: DataFrame
) -> DataFrame:
    """Validate a batch, append it to an initialized catalog and return each product's outcome."""
    baseline = catalog.products.read()
    catalog.append(batch, translations)
    return catalog.outcomes(baseline, translations)


def _filter_new_products(table: StoredTable, products: DataFrame) -> DataFrame:
    return (
        products.join(table.read(), "product_id", "left_anti")
        if table.exists()
        else products
    )
