"""Injected data quality errors are detected, and the catalog jobs are idempotent."""

from secondcart.quality import queries
from secondcart.quality.catalog import (
    CATEGORY_COL,
    ENGLISH_CATEGORY_COL,
    ProductCatalog,
    append_products,
    patch_translations,
)
from tests.made_up import make_shop_tables
from tests.support import collect_by_key


def products(spark, **categories):
    rows = [{"product_id": key, CATEGORY_COL: name} for key, name in categories.items()]
    return make_shop_tables(spark, products=rows)["products"]


def make_translation_df(spark, **translations):
    rows = [
        {CATEGORY_COL: name, ENGLISH_CATEGORY_COL: english}
        for name, english in translations.items()
    ]
    return make_shop_tables(spark, category_translation=rows)["category_translation"]


def test_patch_translations_is_idempotent_and_prefers_source_translation(spark, store):
    catalog = products(spark, a="toys", b="games", c="games", d=None)
    table = store.table("lookup")
    for _ in range(2):
        patched = patch_translations(
            catalog, make_translation_df(spark, toys=None), table
        )
        assert sorted(patched.collect()) == [
            ("games", "games", True, 2),
            ("toys", None, False, 1),
        ]
    patched = patch_translations(
        catalog, make_translation_df(spark, games="play"), table
    )
    assert sorted(patched.collect()) == [
        ("games", "play", False, 2),
        ("toys", None, False, 1),
    ]


def test_rejected_product_is_appended_once_category_is_translated(spark, store):
    catalog = ProductCatalog(store)
    catalog.start(products(spark, old="games"))
    batch = products(spark, good="toys", plain=None, bad="games")

    def append_batch(**translations):
        outcomes = append_products(
            catalog, batch, make_translation_df(spark, **translations)
        )
        return {
            key: row.outcome
            for key, row in collect_by_key(outcomes, "product_id").items()
        }

    first_outcomes = {
        "old": "existing",
        "good": "appended",
        "plain": "appended",
        "bad": "rejected",
    }
    existing_outcomes = dict.fromkeys(("old", "good", "plain"), "existing")
    assert append_batch(toys=None) == first_outcomes
    assert append_batch(toys=None) == {**existing_outcomes, "bad": "rejected"}
    assert [row.reason for row in catalog.rejected.read().collect()] == [
        "category has no translation"
    ]
    assert append_batch(toys=None, games="play") == {
        **existing_outcomes,
        "bad": "appended",
    }
