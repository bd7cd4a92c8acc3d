"""Near-duplicate documents by SimHash, compared exactly in tiles.

Each text becomes a 64-bit fingerprint: a bit is set when more than half of the
hashes of its word shingles have it set. Equal fingerprints collapse to one
before any comparison. The distinct ones are sorted into tiles by the
population counts of their four 16-bit words. Fingerprints within a radius
have counts whose differences add up to at most that radius, so all other tile
pairs are skipped without loss. What remains is compared in full with numpy:
exclusive or, then a bit count.

Null texts and texts without words have fingerprint zero and link like others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicksight.llm.common import byte_values, free_name, row_key, saved
from clicksight.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
TILE = 4096
WORDS = 4
HASHES_AT_ONCE = 1 << 16


def fingerprint_text(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of one text over its lower-case word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in islice(shingles, HASHES_AT_ONCE)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        if n <= HASHES_AT_ONCE:
            break
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text, width: int = SHINGLE_WORDS):
    """Fingerprint column (signed 64-bit) of a text column."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_text(t, width) for t in byte_values(texts)), pa.int64())

    return simhash(text)


def population(fp) -> list:
    """Bit counts of the fingerprint's 16-bit words."""
    return [F.bit_count(F.shiftrightunsigned(fp, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(WORDS)]


def close_pairs(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (a, b), a < b, of distinct values ``fp`` that differ in 1 to ``radius`` bits."""
    counts = F.array(*population(F.col("fp")))
    cells = fingerprints.select("fp", counts.alias("cell"))
    sizes = cells.groupBy("cell").count()
    part = F.pmod(F.xxhash64("fp"), F.ceil(F.col("count") / TILE)).alias("part")
    tiles = saved(
        cells.join(sizes, "cell").select("fp", "cell", part).groupBy("cell", "part").agg(F.collect_list("fp").alias("fps")),
        "simhash-tiles",
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=WORDS) if sum(map(abs, s)) <= radius and s >= (0,) * WORDS]
    near = F.explode(F.array(*(F.array(*(F.col("cell")[i] + s[i] for i in range(WORDS))) for s in steps)))
    left = tiles.select(F.col("fps").alias("left"), F.col("part").alias("left_part"), F.col("cell").alias("left_cell"), near.alias("cell"))
    pairs = left.join(tiles, "cell").where("left_cell <> cell or left_part <= part").select("left", "fps")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["fps"]):
                a, b = (np.asarray(side.values, np.int64) for side in (left, right))
                for start in range(0, len(a), 256):
                    block = a[start : start + 256]
                    i, j = np.nonzero(np.bitwise_count((block[:, None] ^ b[None, :]).view(np.uint64)) <= radius)
                    x, y = block[i], b[j]
                    if (differ := x != y).any():
                        x, y = x[differ], y[differ]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every row: (row_key, fp, root, component_id).

    ``component_id`` is the smallest ``doc_id`` of the component, null only if
    all its rows lack one. ``root`` names the component and is never null.
    """
    rows = saved(docs.select(row_key(docs).alias("row_key"), fingerprint(docs["text"], width).alias("fp")), "simhash")
    groups = saved(rows.groupBy("fp").agg(F.min("row_key.doc_id").alias("first_id")), "simhash-groups")
    roots = connected_components(close_pairs(groups.select("fp"), radius))
    rooted = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.select("fp", "root").join(component, "root"), "fp")


def one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest ``doc_id``.

    Rows that share this ``doc_id`` are told apart by their text; fully repeated rows count once.
    """
    key, order = free_name(docs, "row_key"), free_name(docs, "row_order")
    found = near_duplicates(docs, width, radius).where(F.col("row_key.doc_id").eqNullSafe(F.col("component_id")))
    kept = saved(found.groupBy("root").agg(F.min("row_key").alias(key)), "simhash-kept").select(key)
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1)))
    return docs.withColumn(key, row_key(docs)).join(kept, key, "left_semi").withColumn(order, rank).where(F.col(order) == 1).drop(key, order)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("row_key.doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
