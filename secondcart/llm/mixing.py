"""Sample a corpus to target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight.
Any budget a child cannot fill within the epoch limit is redistributed to its siblings, and only
goes to the parent's siblings once they are all at capacity. Each leaf then samples its documents
epoch by epoch, with a separate seeded order per epoch, until its budget is met.

Only ids and token counts are shuffled. A null language or source is treated as a regular node with
the default weight. Documents with no tokens are never sampled. Rows with a null ``doc_id`` are
dropped, the rest are deduplicated by ``doc_id``, and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.config import SEED
from secondcart.functions.lookups import map_lookup
from secondcart.functions.numbers import zero_if_null
from secondcart.llm.corpus import deduplicate_by_id, materialize_lookup, join_on_ids
from secondcart.operators.sampling import uniform
from secondcart.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and token budget of a mixture.

    Attributes:
        domains: mapping from source to domain. Unmapped sources use ``default_domain``.
        weights: node weights relative to siblings, keyed by path (``web/de``) or by name (``de``)
            to match anywhere in the hierarchy. The default weight is 1, and 0 excludes a node.
        total_tokens: the token budget. Defaults to ``corpus_share`` times the corpus token count.
        max_epochs: maximum number of passes over a leaf. If the budget cannot be met within this
            limit, every leaf is sampled up to the limit.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        amounts = [*self.weights.values(), self.total_tokens or 0, self.corpus_share]
        if min(*amounts, self.max_epochs) < 0:
            raise ValueError("weights, budgets and epochs must not be negative")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the given 1-based depth on the path to ``leaf``."""
        names = [
            F.coalesce(F.col("leaf")[level], F.lit("")) for level in LEVELS[:depth]
        ]
        weights = {name: float(weight) for name, weight in self.weights.items()}
        lookups = [
            map_lookup(key, weights, "double")
            for key in (F.concat_ws("/", *names), names[-1])
        ]
        return F.coalesce(*lookups, F.lit(1.0))


@dataclass(frozen=True)
class Mixture:
    """The budget allocation and sampled documents of a mixture.

    Attributes:
        budgets: ``n_docs``, ``supply`` and ``budget`` for each ``leaf`` that can supply tokens.
        draws: one row per sampled document and 0-based ``epoch``, with the leaf's fields. Each
            epoch is ordered by ascending ``place``. ``n_taken`` is the number of tokens within the
            budget, which equals ``n_tokens`` except where a leaf's last document is truncated.
    """

    budgets: DataFrame
    draws: DataFrame


def build_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> Mixture:
    """Allocate budgets and sample documents. ``n_tokens`` defaults to a document's word count."""
    return _build_mixture(deduplicate_by_id(docs), config, n_tokens)


def sample_mixture_documents(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents, untruncated and with all columns, once per sampled epoch."""
    docs = deduplicate_by_id(docs)
    return join_on_ids(
        docs, _build_mixture(docs, config, n_tokens).draws.select("doc_id"), "inner"
    )


def _build_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None
) -> Mixture:
    size = F.regexp_count("text", F.lit(r"\S+")) if n_tokens is None else n_tokens
    domain = map_lookup(F.col("source"), dict(config.domains), "string")
    leaf = F.struct(
        F.coalesce(domain, F.lit(config.default_domain)).alias("domain"), *LEVELS[1:]
    )
    all_sizes = docs.select(
        "doc_id", leaf.alias("leaf"), size.cast("long").alias("n_tokens")
    )
    doc_sizes = materialize(all_sizes, "sizes").filter("n_tokens > 0")

    totals = F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    leaves = materialize(doc_sizes.groupBy("leaf").agg(*totals), "leaves")
    budgets = materialize(_leaf_budgets(leaves, config), "budgets")
    return Mixture(budgets, _sample_to_budget(doc_sizes, budgets, config.seed))


def _leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    total = config.total_tokens
    if total is None:
        total = round(
            config.corpus_share * leaves.agg(zero_if_null(F.sum("supply"))).first()[0]
        )
    depths = range(1, len(LEVELS) + 1)
    active_leaves = leaves.filter(F.least(*map(config.weight, depths)) > 0)
    capacity = F.sum(F.floor(F.col("supply") * config.max_epochs)).alias("capacity")

    def node_path(depth: int) -> Column:
        return F.array(*[F.col("leaf")[name] for name in LEVELS[:depth]]).cast(
            "array<string>"
        )

    def nodes_at(depth: int) -> DataFrame:
        keys = node_path(depth - 1).alias("parent"), node_path(depth).alias("node")
        return active_leaves.groupBy(*keys, config.weight(depth).alias("weight")).agg(
            capacity
        )

    budgets = _allocate_budget(nodes_at(1).withColumn("parent_budget", F.lit(total)))
    for depth in depths[1:]:
        budgets = _allocate_budget(
            nodes_at(depth).join(budgets.toDF("parent", "parent_budget"), "parent")
        )
    return active_leaves.join(budgets, node_path(len(LEVELS)) == F.col("node")).drop(
        "node"
    )


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: a node gets min(capacity, level * weight).

    Siblings saturate in order of capacity / weight. Each node yields a candidate level by assuming
    that only the preceding siblings are saturated, and the true level is the maximum candidate.
    Rounding the running totals then gives integer budgets that sum exactly.
    """
    siblings = Window.partitionBy("parent")
    ascending = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    cumulative = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    descending = siblings.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("node")
    )
    remaining = (
        F.col("parent_budget") - F.sum("capacity").over(cumulative) + F.col("capacity")
    )
    share = F.least("capacity", F.max("level").over(siblings) * F.col("weight"))
    return (
        nodes.withColumn("level", remaining / F.sum("weight").over(descending))
        .withColumn("share", share)
        .withColumn("used", F.floor(F.sum("share").over(cumulative) + 0.5))
        .select(
            "node",
            (F.col("used") - F.lag("used", 1, 0).over(ascending)).alias("budget"),
        )
    )


def _sample_to_budget(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Sample each leaf's documents until its token budget is met.

    Full epochs include every document, so only the last epoch needs running totals. Its sort order
    is split into sqrt(``n_docs``) buckets. This keeps both the documents per bucket and the buckets
    per leaf small, however skewed the leaf sizes are.
    """
    last_epoch_key = uniform(seed, "full_epochs", "doc_id")
    bucketed = (
        doc_sizes.join(materialize_lookup(budgets.filter("budget > 0")), "leaf")
        .withColumn("full_epochs", F.expr("budget div supply"))
        .withColumn("bucket", F.floor(last_epoch_key * F.ceil(F.sqrt("n_docs"))))
    )

    def preceding_tokens(
        partition_cols: list[str], *order_cols: str | Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return zero_if_null(
            F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_keys = ["leaf", "bucket"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = totals.select(
        *bucket_keys, preceding_tokens(["leaf"], "bucket").alias("offset")
    )
    doc_offset = F.col("offset") + preceding_tokens(
        bucket_keys, last_epoch_key, "doc_id"
    )
    n_epochs = F.col("full_epochs") + (F.col("room") > 0).cast("long")
    last_epoch_limit = F.when(F.col("epoch") == F.col("full_epochs"), F.col("room"))
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn("room", F.col("budget") % F.col("supply") - doc_offset)
        .filter(n_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .select(
            "doc_id",
            "leaf.*",
            "epoch",
            uniform(seed, "epoch", "doc_id").alias("place"),
            "n_tokens",
            F.least("n_tokens", last_epoch_limit).alias("n_taken"),
        )
    )
