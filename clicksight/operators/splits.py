"""Seeded stratified splits and folds that do not depend on partitioning.

Rows are ordered inside each (group, class) by a seeded 64-bit hash of
their key (ties broken by the key), ranked with bucketed running counts,
and cut at exact class quotas. Quotas share a part's size among classes by
largest remainder, computed on the small table of class counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.operators.features import ENTITY_KEYS
from clicksight.operators.ordered import prefix_sums


def seeded_rank(
    df: DataFrame, group: Sequence[str], keys: Sequence[str] = ENTITY_KEYS, seed: int = 42, salt: str = "", rank_col: str = "__rank"
) -> DataFrame:
    """1-based rank of each row in a seeded pseudo-random order within ``group``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) for k in keys])
    tagged = df.withColumn("__h", h).withColumn("__one", F.lit(1))
    ranked = prefix_sums(tagged, group, ["__h", *keys], ["__one"], uniform_hash=True)
    return ranked.withColumnRenamed("__one_cum", rank_col).drop("__h", "__one")


def _frac(x: float) -> Fraction:
    return Fraction(x).limit_denominator(1_000_000)


def class_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Share ``ceil(fraction * n)`` among classes: floors first, the rest by
    largest remainder, ties to the lower label."""
    f = _frac(fraction)
    n = sum(counts.values())
    total = math.ceil(f * n)
    floors = {c: math.floor(f * m) for c, m in counts.items()}
    rem = sorted(counts, key=lambda c: (-(f * counts[c] - floors[c]), c))
    extra = total - sum(floors.values())
    for c in rem[: max(extra, 0)]:
        floors[c] += 1
    return floors


def stratified_parts(
    spark: SparkSession,
    df: DataFrame,
    parts: Sequence[tuple[str, float]] = (("test", 0.2),),
    rest: str = "train",
    group: Sequence[str] = ("cutoff",),
    label: str = "label",
    keys: Sequence[str] = ENTITY_KEYS,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Assign each row to a named part; parts are taken in order, each as a
    fraction of the rows not yet assigned, with exact class quotas.

    ``(("test", 0.2),)`` is an 80/20 split; ``(("test", 0.2), ("validation", 0.25))``
    is 60/20/20.
    """
    group = list(group)
    ranked = seeded_rank(df, group + [label], keys, seed)
    # One row per group and class: small enough to plan the quotas locally.
    counts = df.groupBy(*group, label).count().collect()
    by_group: dict[tuple, dict[int, int]] = {}
    for r in counts:
        by_group.setdefault(tuple(r[g] for g in group), {})[r[label]] = r["count"]
    rows = []
    for gkey, cls in by_group.items():
        for c in sorted(cls):
            rows.append([*gkey, c] + _cumulative(cls, parts, c))
    dtypes = dict(df.dtypes)
    fields = [f"{g} {dtypes[g]}" for g in group] + [f"{label} {dtypes[label]}"]
    fields += [f"__b{i} bigint" for i in range(len(parts))]
    plan = spark.createDataFrame([tuple(r) for r in rows], ", ".join(fields))
    part = F.lit(rest)
    for i in reversed(range(len(parts))):
        part = F.when(F.col("__rank") <= F.col(f"__b{i}"), F.lit(parts[i][0])).otherwise(part)
    # ``plan`` has one row per group and class, built here, so its size is known.
    return (
        ranked.join(F.broadcast(plan), group + [label], "left")
        .withColumn(split_col, part)
        .drop("__rank", *[f"__b{i}" for i in range(len(parts))])
    )


def _cumulative(counts: dict[int, int], parts: Sequence[tuple[str, float]], c: int) -> list[int]:
    """Cumulative rank bounds of class ``c`` for each part in order."""
    remaining = dict(counts)
    out, total = [], 0
    for _, fraction in parts:
        q = class_quotas(remaining, fraction)
        total += q[c]
        out.append(total)
        for k in remaining:
            remaining[k] -= q[k]
    return out


def stratified_folds(
    df: DataFrame,
    k: int = 5,
    group: Sequence[str] = ("cutoff",),
    label: str = "label",
    keys: Sequence[str] = ENTITY_KEYS,
    seed: int = 42,
    fold_col: str = "fold",
    salt: str = "folds",
) -> DataFrame:
    """Fold ``(rank - 1) mod k`` within each group and class: sizes differ by at
    most one, larger folds first."""
    ranked = seeded_rank(df, list(group) + [label], keys, seed, salt)
    return ranked.withColumn(fold_col, ((F.col("__rank") - 1) % k).cast("int")).drop("__rank")
