"""Exact removal of long byte strings that occur more than once in a corpus.

Strings of ``LENGTH`` bytes meet by their anchors (see ``anchors``), which are grams of
64 bytes: long enough that unrelated texts rarely share one. Only segments with a
common anchor can share a string:

* A segment whose whole content occurs again is repeated as it stands.
* Other segments with a common anchor meet in one task, each content once. There
  a run-length index decides: the segments' Burrows-Wheeler transform is
  run-compressed, match lengths are sampled at the ends of its runs, and
  streaming over the text fills in the rest, because between two samples the
  match of each position is one shorter than that of the position before.
* An anchor with very many different contents, such as the edge of a passage that
  a large share of all texts quote, is split over tasks: its strings are counted by a
  128-bit digest.

Texts are taken as UTF-8; null texts are empty. Fully repeated rows repeat each
other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest, xxh64_intdigest

from clicksight.llm.anchors import anchored_segments, covered_spans, gram_hashes
from clicksight.llm.common import byte_values, row_key, saved, struct_type

LENGTH = 200
GRAM = 64
INDEX_BYTES = 1 << 21
MAX_CONTENTS = 5_000
# No byte of valid UTF-8 has this value.
SEPARATOR = b"\xff"


def packed(data: np.ndarray, width: int = 8) -> np.ndarray:
    """The ``width`` (a power of two) bytes from each position on as one number; zeros follow the end."""
    value, done = data.astype(np.uint64), 1
    while done < width:
        value = value << np.uint64(8 * done) | np.append(value[done:], np.zeros(min(done, len(value)), np.uint64))
        done *= 2
    return value


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor hash of each segment."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    eights = packed(np.frombuffer(text, np.uint8))[:-7]
    return anchored_segments(gram_hashes(eights, 8, GRAM), LENGTH - GRAM + 1)


SEGMENTS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("strings", T.IntegerType()), T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType())]))


@F.arrow_udf(SEGMENTS)
def text_segments(texts: pa.Array) -> pa.Array:
    columns, offsets = [[np.zeros(0, np.int64)] for _ in range(4)], [0]
    for text in byte_values(texts):
        starts, strings, anchors = segments(text)
        contents = [signed(xxh64_intdigest(text[s : s + n + LENGTH - 1])) for s, n in zip(starts.tolist(), strings.tolist())]
        for column, values in zip(columns, (starts, strings, anchors, np.array(contents, np.int64))):
            column.append(values)
        offsets.append(offsets[-1] + len(starts))
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
    fields = [pa.array(np.concatenate(column)).cast(kind) for column, kind in zip(columns, kinds)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "strings", "anchor", "content"]))


def match_lengths(text: np.ndarray) -> np.ndarray:
    """Length of the longest match that each position of ``text`` has elsewhere in it, exact up to 2 * LENGTH."""
    n = len(text)
    ranks, depth = [], 8
    key = packed(text)
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        ranks.append((depth, rank))
        if depth > 2 * LENGTH or rank[order[-1]] == n - 1:
            break
        key = rank << 32 | np.append(rank[depth:] + 1, np.zeros(min(depth, n), np.int64))
        depth *= 2
    suffixes = np.argsort(ranks[-1][1] << 32 | np.arange(n))
    before = np.where(suffixes > 0, text[suffixes - 1].astype(int), -1)
    run = np.flatnonzero(before[1:] != before[:-1])
    last, first = suffixes[run], suffixes[run + 1]
    # Match length of the neighbours at each boundary between two runs.
    common = np.zeros(len(run), np.int64)
    for depth, rank in reversed(ranks):
        a, b = last + common, first + common
        inside = np.maximum(a, b) < n
        common += depth * (inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)]))
    going = np.ones(len(run), bool)
    for _ in range(7):
        a, b = last + common, first + common
        going &= (np.maximum(a, b) < n) & (text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)])
        common += going
    result, places = np.zeros(n, np.int64), np.arange(n)
    for sampled, end in ((first, suffixes[0]), (last, suffixes[-1])):
        lengths, known = np.zeros(n, np.int64), np.zeros(n, bool)
        lengths[sampled], known[sampled], known[end] = common, True, True
        nearest = np.maximum.accumulate(np.where(known, places, 0))
        result = np.maximum(result, lengths[nearest] - (places - nearest))
    return result


def repeated_strings(contents: list[bytes]) -> list[np.ndarray]:
    """For each content, whether each of its strings of LENGTH bytes occurs in another one."""
    lengths = match_lengths(np.frombuffer(SEPARATOR.join(contents) + SEPARATOR, np.uint8))
    start, found = 0, []
    for content in contents:
        found.append(lengths[start : start + len(content) - LENGTH + 1] >= LENGTH)
        start += len(content) + 1
    return found


def runs(flags: np.ndarray, offset: int) -> list[tuple[int, int]]:
    """(start, count) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a) + offset, int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """Repeated strings among pieces (key, row_key, start, content): rows (row_key, start, strings).

    Pieces with equal keys meet in one partition.
    """
    ordered = pieces.repartition("key").sortWithinPartitions("key")
    fields = ordered.select("row_key").schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def decided(rows: list[tuple]) -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                for (_, row, start, _), flags in zip(rows, repeated_strings([content for *_, content in rows])):
                    found += [(row, *run) for run in runs(flags, start)]
            columns = list(zip(*found)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (schema, pa.int32(), pa.int32()))], ["row_key", "start", "strings"])

        rows, size, previous = [], 0, None
        for batch in batches:
            schema = batch.schema.field("row_key").type
            for row in zip(*(batch[name].to_pylist() for name in ("key", "row_key", "start", "content"))):
                if row[0] != previous and size >= INDEX_BYTES:
                    yield decided(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3]) + 64
                previous = row[0]
        if rows:
            yield decided(rows)

    return ordered.mapInArrow(compare, T.StructType([*fields, T.StructField("start", T.IntegerType()), T.StructField("strings", T.IntegerType())]))


def compare_digests(strings: DataFrame) -> DataFrame:
    """Strings (row_key, start, digest) whose digest occurs again: rows (row_key, start, strings).

    Digests are counted in part before the shuffle and joined back row by row, so a
    string that very many texts hold is never gathered in one place.
    """
    again = strings.groupBy("digest").count().where("count > 1").select("digest")
    return strings.join(again, "digest").select("row_key", "start", F.lit(1).alias("strings"))


@F.arrow_udf(T.ArrayType(struct_type(key=T.LongType(), start=T.IntegerType(), content=T.BinaryType())))
def cut_pieces(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The contents of the wanted segments."""
    kind = pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int32()), ("content", pa.binary())]))
    return pa.array(([{"key": s["anchor"], "start": s["start"], "content": text[s["start"] : s["start"] + s["strings"] + LENGTH - 1]} for s in own] for text, own in zip(byte_values(texts), wanted.to_pylist())), kind)


@F.arrow_udf(T.ArrayType(struct_type(start=T.IntegerType(), digest=T.BinaryType())))
def string_digests(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """A digest of each single string of the wanted segments."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("digest", pa.binary())]))
    return pa.array(([{"start": i, "digest": xxh3_128_digest(text[i : i + LENGTH])} for s in own for i in range(s["start"], s["start"] + s["strings"])] for text, own in zip(byte_values(texts), wanted.to_pylist())), kind)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(row_key, found): the runs of repeated strings of each text that has any, as (start, strings)."""
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    parts = saved(texts.select("row_key", F.explode(text_segments("text")).alias("s")).select("row_key", "s.*"), "repeat-segments")
    contents = parts.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "start")).alias("first"))
    contents = saved(contents, "repeat-contents")
    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_contents"), F.sum("n").alias("members")).where("members > 1")
    shared = saved(contents.join(anchors, "anchor").drop("members"), "repeat-anchors")
    known = saved(parts.join(shared, ["anchor", "content"]), "repeat-known")
    whole = known.where("n > 1").select("row_key", "start", "strings")
    # Each content goes to the index once, those that occur again as partners for the others.
    listed = known.where((F.col("n_contents") > 1) & (F.struct("row_key", "start") == F.col("first")))
    split = F.col("n_contents") > MAX_CONTENTS

    def cut(some: DataFrame, udf) -> DataFrame:
        wanted = some.groupBy("row_key").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
        return texts.join(wanted, "row_key").select("row_key", F.explode(udf("text", "wanted")).alias("p")).select("row_key", "p.*")

    partial = saved(compare_pieces(cut(listed.where(~split), cut_pieces)), "repeat-partial")
    if not shared.where(split).isEmpty():
        strings = saved(cut(listed.where(split), string_digests), "repeat-strings")
        partial = partial.unionByName(compare_digests(strings))
    return whole.unionByName(partial).groupBy("row_key").agg(F.collect_set(F.struct("start", "strings")).alias("found"))


@F.arrow_udf(T.StructType([T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))), T.StructField("kept", T.BinaryType())]))
def cut_repeats(texts: pa.Array, found: pa.Array) -> pa.Array:
    spans, kept = [], []
    for text, own in zip(byte_values(texts), found):
        spans.append(covered_spans(((run["start"], run["strings"]) for run in own.as_py() or []), LENGTH))
        ends = [0, *(end for _, end in spans[-1])]
        kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans[-1]), len(text)])))
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())], ["spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(row_key, n_bytes, spans, kept): the removed byte spans and the remaining bytes of every row."""
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    cut = texts.join(repeated_runs(docs), "row_key", "left").select("row_key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut_repeats("text", "found").alias("cut"))
    return cut.select("row_key", "n_bytes", "cut.*")


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans that removal takes from every document, and a digest of what remains."""
    rows = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select(
        "row_key.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
