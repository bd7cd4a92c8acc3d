"""Running sums in a global order, without a single-task window.

A window partitioned only by a model or a class would put that whole group
on one task. Instead rows are cut into range buckets at approximate
quantiles of the order value (ties always share a bucket), each bucket is
totalled, the small table of bucket totals is accumulated, and a window runs
only inside each bucket, starting from its bucket's offset.

The quantile and offset tables have one row per group and bucket. They are
joined back without a broadcast hint: adaptive execution sees their actual
size once they are computed and broadcasts them when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
GROUP_PLACEHOLDER = "__all"


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
    suffix: str = "_cum",
    uniform_hash: bool = False,
) -> DataFrame:
    """Add ``<value><suffix>``: the inclusive running sum of each value column
    within each group, in ascending order of ``order_cols``.

    The first order column must be numeric; it decides the bucket. Later
    order columns only break ties inside a bucket, so the running sums are
    row-wise: give a total order when ties must not share a position.

    With ``uniform_hash`` the first order column is a uniform 64-bit hash,
    and its top bits give equal-sized range buckets without a quantile pass.
    """
    group_cols = list(group_cols)
    drop_group = False
    if not group_cols:
        df = df.withColumn(GROUP_PLACEHOLDER, F.lit(0))
        group_cols = [GROUP_PLACEHOLDER]
        drop_group = True
    lead = order_cols[0]
    if uniform_hash:
        bits = max(1, (n_buckets - 1).bit_length())
        # Arithmetic shift keeps the order of signed hashes; buckets 0 .. 2^bits - 1.
        tagged = df.withColumn("__bucket", F.shiftright(F.col(lead), 64 - bits) + F.lit(1 << (bits - 1)))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = df.groupBy(*group_cols).agg(
            F.percentile_approx(F.col(lead).cast("double"), probs, 10_000).alias("__bounds")
        )
        tagged = df.join(bounds, group_cols, "inner").withColumn(
            "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col(lead).cast("double")))
        ).drop("__bounds")

    totals = tagged.groupBy(*group_cols, "__bucket").agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    # One row per group and bucket: a small table, however large the input.
    wb = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "__bucket",
        *[F.coalesce(F.sum(f"__tot_{v}").over(wb), F.lit(0)).alias(f"__off_{v}") for v in value_cols],
    )
    wr = Window.partitionBy(*group_cols, "__bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(offsets, group_cols + ["__bucket"], "inner").select(
        *df.columns,
        *[(F.col(f"__off_{v}") + F.sum(v).over(wr)).alias(f"{v}{suffix}") for v in value_cols],
    )
    if drop_group:
        out = out.drop(GROUP_PLACEHOLDER)
    return out
