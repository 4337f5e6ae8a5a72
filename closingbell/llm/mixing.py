"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget is handed down the tree by weight. A child that cannot use its share, because
even the allowed number of epochs of its documents is smaller, takes what it can and its siblings
share the rest by weight; only when all of them are full does the shortage reach the level above.
Every leaf then takes whole epochs of its documents and, for the rest of its quota, a prefix of
one more epoch in a seeded random order of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.common import small
from closingbell.sources.tables import stage

LEVELS = ("domain", "lang", "source")
BUCKETS = 4096


@dataclass(frozen=True)
class Mixture:
    """What to mix.

    ``weights`` holds, per level, the weight of each named child relative to its siblings; a
    child without an entry weighs its share of its siblings' tokens. ``budget`` is the number of
    tokens wanted, as a multiple of all tokens there are; None asks for the smallest with which
    every document is used at least once. ``max_epochs`` bounds how often one may be used.
    """

    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    budget: float | None = 1.0
    max_epochs: int = 4
    seed: int = 17


def word_count(text: Column) -> Column:
    """Tokens of a text for budgeting: its words between white space; a null text has none."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.translate(trimmed, " ", "")) + 1).cast("long")


def length_domain(tokens: Column) -> Column:
    """A domain for tables that have none: long documents apart from short ones."""
    return F.when(tokens >= 1000, "long-form").otherwise("short-form")


def _share(nodes: DataFrame, parents: list[str], quota: str) -> DataFrame:
    """Divide each parent's ``quota`` among its ``nodes`` by ``weight``, none above its ``room``.

    Siblings are ordered by how soon they fill up (room per weight); a node is full if, after
    all that fill up before it, the share by weight still reaches its room.
    """
    by = [F.col(p) for p in parents] or [F.lit(0)]
    order = Window.partitionBy(*by).orderBy(F.col("room") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col(quota) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = nodes.withColumn("_level", F.greatest(F.lit(0.0), rest) / weight)
    full = F.col("_level") * F.col("weight") >= F.col("room")
    # from the first node with room to spare on, this only falls, so its largest value is that node's
    first_open = F.max(F.when(~full, F.col("_level"))).over(Window.partitionBy(*by))
    return level.withColumn(
        "_quota", F.when(full, F.col("room")).otherwise(F.least(F.col("room"), first_open * F.col("weight")))
    ).drop("_level", quota)


def leaf_quotas(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """The tokens that each leaf is to give: ``leaves`` (levels and ``tokens``) with ``quota``."""
    if mixture.budget is None:
        free = leaf_quotas(leaves, replace(mixture, budget=1.0, max_epochs=10**9))
        budget = free.agg(F.max(F.col("tokens") / F.col("quota"))).first()[0] or 1.0
        mixture = replace(mixture, budget=budget * (1 + 1e-9))
    total = leaves.agg((F.sum("tokens") * mixture.budget).cast("double").alias("quota"))
    quotas = total
    for depth, level in enumerate(LEVELS):
        parents = list(LEVELS[:depth])
        named = mixture.weights.get(level, {})
        weight = F.col("tokens").cast("double")
        for name, value in named.items():
            if value <= 0:
                raise ValueError(f"the weight of {level} {name} must be positive")
        nodes = leaves.groupBy(*LEVELS[: depth + 1]).agg(F.sum("tokens").alias("tokens"))
        siblings = Window.partitionBy(*([F.col(p) for p in parents] or [F.lit(0)]))
        for name, value in named.items():
            # a named child's weight is a share of its siblings' tokens
            weight = F.when(F.col(level) == name, F.lit(float(value)) * F.sum("tokens").over(siblings)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight).withColumn("room", F.col("tokens") * F.lit(float(mixture.max_epochs)))
        nodes = nodes.withColumn("node", F.col(level))
        nodes = nodes.join(quotas, parents) if parents else nodes.crossJoin(F.broadcast(quotas))  # the one-row total
        quotas = _share(nodes, parents, "quota").select(*LEVELS[: depth + 1], F.col("_quota").alias("quota"))
    return leaves.join(quotas, list(LEVELS))


def mix(docs: DataFrame, mixture: Mixture, domain: Column | None = None) -> DataFrame:
    """The documents of the mixture: columns of ``docs`` and ``mix_domain, mix_tokens, mix_epoch``.

    A document comes once per epoch it is part of, numbered from 0. The partial last epoch holds
    the first documents of a leaf, in the epoch's random order, up to the quota, to the nearest
    document. Null languages and sources are leaves of their own; documents without tokens cost
    nothing and are kept in every whole epoch and in the first one always. ``docs`` needs unique
    ``doc_id`` values; rows that repeat one share its place in the order.
    """
    tokens = word_count(F.col("text"))
    domain = length_domain(F.col("mix_tokens")) if domain is None else domain
    keyed = docs.withColumn("mix_tokens", tokens).withColumn("mix_domain", F.coalesce(domain, F.lit("")))
    leaf = [F.col("mix_domain").alias("domain"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in LEVELS[1:])]
    narrow = stage(keyed.select("doc_id", *leaf, F.col("mix_tokens").alias("tokens")), "mix-tokens")
    leaves = narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    quotas = stage(leaf_quotas(leaves.where("tokens > 0"), mixture), "mix-quotas").withColumn(
        "epochs", F.floor(F.col("quota") / F.col("tokens") + F.lit(1e-9)).cast("int")
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("epochs") * F.col("tokens")))

    # The order within an epoch is that of a hash, so its leading part names a bucket: whole buckets
    # are added up first, and only the one in which the quota ends is looked at by document.
    def place(epoch: str, doc_id: str = "doc_id") -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), F.col(epoch), F.col(doc_id)), 1)

    width = 2**63 // BUCKETS
    ordered = (
        narrow.join(small(quotas.select(*LEVELS, "epochs", "rest")), list(LEVELS))
        .withColumn("place", place("epochs"))
        .withColumn("bucket", F.floor(F.col("place") / F.lit(width)).cast("int"))
    )
    sums = ordered.groupBy(*LEVELS, "bucket", "rest").agg(F.sum("tokens").alias("in_bucket"))
    through = F.sum("in_bucket").over(Window.partitionBy(*LEVELS).orderBy("bucket"))
    cut = (
        sums.withColumn("through", through).where("through > rest")
        .groupBy(*LEVELS).agg(F.min_by(F.struct("bucket", (F.col("through") - F.col("in_bucket")).alias("before")), "bucket").alias("cut"))
        .select(*LEVELS, "cut.*")
    )
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place", "doc_id"))
    last = (
        ordered.join(small(stage(cut, "mix-cuts")), [*LEVELS, "bucket"])
        .withColumn("running", F.col("before") + running)
        .where("running > rest").groupBy(*LEVELS)
        # the document in which the quota ends is in if at least half of it fits
        .agg(F.min_by(F.col("place") + (F.col("running") - F.col("tokens") / 2 <= F.col("rest")).cast("long"), F.struct("place", "doc_id")).alias("limit"))
    )
    plan = stage(quotas.join(last, list(LEVELS), "left").select(*LEVELS, "epochs", "limit"), "mix-plan")
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in (*LEVELS, "epochs", "limit")))
    match = (
        (F.col("mix_domain") == F.col("_domain"))
        & (F.coalesce(F.col("lang"), F.lit("")) == F.col("_lang"))
        & (F.coalesce(F.col("source"), F.lit("")) == F.col("_source"))
    )
    whole = F.coalesce(F.col("_epochs"), F.lit(1))
    partial = F.coalesce(place("_epochs") < F.col("_limit"), F.lit(False)) | ((F.col("mix_tokens") == 0) & (whole == 0))
    copies = whole + partial.cast("int")
    return (
        keyed.join(small(plan), match, "left")
        .withColumn("mix_epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>"))))
        .select(*docs.columns, "mix_domain", "mix_tokens", "mix_epoch")
    )
