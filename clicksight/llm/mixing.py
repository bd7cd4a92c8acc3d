"""Mixing sources to target weights with the cube method.

Each source has a target number of words. The ratio of target to size gives
every document of the source the same expected number of copies. Its whole part
is taken outright; its fraction is an inclusion probability. The cube method
turns the fractions into zeros and ones without disturbing the totals: it
repeatedly moves the probabilities of three documents along the direction that
keeps both their expected number of documents and their expected number of
words, until one of them reaches zero or one. Blocks of a source do this in
parallel and pass their few undecided documents on, until so few are left that
the landing can try all their subsets and take the one nearest to the totals.

The draw is seeded by document content, so reruns agree. Null texts have size
zero. Repeated rows are drawn one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksight.llm.common import free_name, n_words, row_key, saved

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEAT = 3.0
BLOCK = 4_000
LANDING = 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Words to take per source, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes. No target exceeds ``max_repeat`` times its source's
    size; what is above goes to the other sources by weight. In order of
    capacity per weight, a source is at its limit if its share of what earlier
    ones left would exceed it. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    weighted = weighted.withColumn("limit", F.col("source_size") * max_repeat)
    by_capacity = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = by_capacity.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = weighted.withColumn("share", left / weight_left).withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
    # The first source below its limit has the final share per weight.
    share = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(everything)["share"]
    return shares.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(share * F.col("weight")).alias("target"))


def flight(p: np.ndarray, size: np.ndarray, draw: np.ndarray, keep: int) -> None:
    """Decide all but ``keep`` of the probabilities ``p``, in place and in order."""
    window: list[int] = []
    for unit in range(len(p) - max(0, keep - 2)):
        if not 0.0 < p[unit] < 1.0:
            continue
        window.append(unit)
        if len(window) < 3:
            continue
        a, b, c = (size[i] for i in window)
        direction = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(window, direction) if u)
        down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(window, direction) if u)
        step = up if draw[unit] * (up + down) < down else -down
        for i, u in zip(window, direction):
            moved = p[i] + step * u
            p[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        window = [i for i in window if 0.0 < p[i] < 1.0]


def land(p: np.ndarray, size: np.ndarray) -> None:
    """Decide the last few probabilities: the subset nearest in words, then in documents."""
    units = np.flatnonzero((p > 0) & (p < 1))
    subsets = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    words = np.abs(subsets @ size[units] - p[units] @ size[units])
    documents = np.abs(subsets.sum(1) - p[units].sum())
    p[units] = subsets[np.lexsort((documents, words))[0]]


def decide(rows: pa.Table, last: bool) -> pa.Table:
    """One block's rows with ``p`` decided, but for a few unless this is the ``last`` block of its source."""
    rows = rows.sort_by("draw")
    p = rows["p"].to_numpy().copy()
    size = rows["size"].to_numpy().astype(float)
    flight(p, size, rows["draw"].to_numpy().view(np.uint64) / 2.0**64, LANDING)
    if last:
        land(p, size)
    return rows.set_column(rows.column_names.index("p"), "p", pa.array(p))


def balanced_copies(docs: DataFrame, **options) -> DataFrame:
    """Copies of each document in the mix.

    Returns (row_key, source, size, source_size, target, copies), one row per input
    row. Documents without words have nothing to balance and are taken once.
    """
    sizes = saved(docs.select(row_key(docs).alias("row_key"), "source", n_words(docs["text"]).alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, **options), "mix-targets").withColumnRenamed("source", "of")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64(F.lit("mix"), "row_key"))
    )
    decided, undecided = rows.where("p = 0"), rows.where("p > 0")
    largest = undecided.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    blocks = -(-largest // BLOCK)
    while blocks > 1:
        passed = saved(_by_block(undecided, blocks), "mix-flight")
        decided = decided.unionByName(passed.where("p = 0 or p = 1"))
        undecided = passed.where("p > 0 and p < 1")
        blocks = -(-blocks * LANDING // BLOCK)
    copies = (F.col("whole") + F.round("p")).cast("int").alias("copies")
    return decided.unionByName(_by_block(undecided, 1)).select("row_key", "source", "size", "source_size", "target", copies)


def _by_block(rows: DataFrame, blocks: int) -> DataFrame:
    block = F.pmod(F.xxhash64("draw"), F.lit(blocks))

    def decide_block(table: pa.Table) -> pa.Table:
        return decide(table, last=blocks == 1)

    return rows.groupBy("source", block).applyInArrow(decide_block, rows.schema)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    key, copies, turn = (free_name(docs, name) for name in ("row_key", "mix_copies", "mix_turn"))
    own = F.struct("row_key", "source")
    taken = balanced_copies(docs, **options).groupBy(own.alias(key)).agg(F.collect_list("copies").alias(copies))
    # Rows of one source with the same id and text share a key; each takes its own entry of the list.
    keyed = docs.withColumn(key, F.struct(row_key(docs).alias("row_key"), docs["source"])).join(taken, key)
    keyed = keyed.withColumn(turn, F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1))))
    repeats = F.array_repeat(F.lit(1), F.element_at(copies, F.col(turn)))
    return keyed.withColumn(turn, F.explode(repeats)).select(*(docs[c] for c in docs.columns))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    rows = balanced_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select("row_key.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
