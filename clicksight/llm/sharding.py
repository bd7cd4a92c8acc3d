"""Shards of bounded size by extendible hashing.

A shard is a prefix of the documents' hash bits. All documents start in one
shard; a shard that exceeds the byte limit splits on its next bit, others stay
as they are. So shards keep their name and content when data elsewhere grows.

The directory is found without moving any text: bytes are summed per prefix,
for several prefix lengths at once, and a shard is the shortest prefix that
fits. Prefixes that are still too large at the end of a step are refined in
the next. A document that alone exceeds the limit gets a shard of its own.
Fully repeated rows agree in the first 64 bits; further bits come from their
position in the input, so even they split. Null texts have no bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.llm.common import free_name, row_key, saved

SHARD_BYTES = 64 << 20
HASH_BITS = 128
STEP_BITS = 6


def hash_bits(docs: DataFrame) -> Column:
    """The hash of each row as a string of zeros and ones."""
    words = (F.xxhash64(row_key(docs)), F.xxhash64(F.monotonically_increasing_id()))
    return F.concat(*(F.lpad(F.bin(word), 64, "0") for word in words))


def shard_directory(sizes: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shards for rows of (bits, bytes): (shard, shard_bytes, shard_docs)."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    start, end = 0, math.ceil(math.log2(max(total / max_bytes, 1))) + STEP_BITS
    directory, still_large = None, None
    while True:
        length = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("length")
        cells = sizes.groupBy(F.substring("bits", 1, end).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"))
        if still_large is not None:
            cells = cells.join(still_large, F.substring("cell", 1, start - 1) == F.col("large"), "left_semi")
        prefix = F.substring(F.col("cell"), F.lit(1), F.col("length")).alias("shard")
        sums = cells.select("*", length).groupBy(prefix, "length").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | (F.col("length") == HASH_BITS)
        sums = saved(sums.withColumn("fits", fits), "shard-sums")
        split = sums.where("not fits").select(F.col("shard").alias("parent"))
        parent = F.substring(F.col("shard"), F.lit(1), F.col("length") - 1)
        leaves = sums.where("fits").withColumn("parent", parent)
        first, later = leaves.where(F.col("length") == start), leaves.where(F.col("length") > start)
        leaves = first.unionByName(later.join(split, "parent", "left_semi")).select("shard", "shard_bytes", "shard_docs")
        directory = leaves if directory is None else directory.unionByName(leaves)
        still_large = sums.where((F.col("length") == end) & ~F.col("fits")).select(F.col("shard").alias("large"))
        if still_large.isEmpty():
            return directory
        start, end = end + 1, min(end + STEP_BITS, HASH_BITS)


def sharded(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the columns shard (a bit prefix), shard_bytes and shard_docs."""
    bits = free_name(docs, "hash_bits")
    # Stored once: a second run of the plan could number repeated rows in another way.
    keyed = saved(docs.withColumn(bits, hash_bits(docs)), "shard-documents")
    sizes = keyed.select(F.col(bits).alias("bits"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    directory = saved(shard_directory(sizes, max_bytes), "shard-directory")
    # Shards share at least their shortest length of bits with the documents in them.
    shortest = directory.agg(F.min(F.length("shard"))).first()[0] or 0
    names = {c: free_name(docs, c) for c in directory.columns}
    directory = directory.withColumnsRenamed(names)
    shard = F.col(names["shard"])
    cell = F.substring(F.col(bits), 1, shortest) == F.substring(shard, 1, shortest)
    return keyed.join(directory, cell & F.startswith(F.col(bits), shard)).drop(bits)


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return sharded(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "shard", "shard_bytes", "shard_docs")
