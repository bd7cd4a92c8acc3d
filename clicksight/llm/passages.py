"""Removal of word passages that an earlier document holds already.

A window is 50 consecutive words of one document. It is a repeat if its words also
start in a document with a smaller id, so the first document keeps every passage.

Documents are factored against reference blocks by relative Lempel-Ziv parsing.
Anchors (see ``anchors``) choose the blocks: a segment of windows goes to the block
that holds all other segments with its anchor, and those are the only places where
its windows can occur again.

* A segment whose whole content an earlier document holds is repeated as it stands,
  so copies never reach a block.
* A block indexes the suffixes of its segments. Every segment is cut greedily into
  the longest factors that segments of earlier documents hold. Windows inside a
  factor of 50 words or more are repeats; windows that cross the end of a factor are
  looked up on their own.
* An anchor with very many contents, such as the edge of a passage that a large
  share of all documents quote, is split over tasks: its windows are grouped by a
  128-bit digest of their words, where the earliest document of each is known.

Null texts have no words. A null id counts as later than all others, and rows with
the same id do not affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh64_intdigest

from clicksight.llm.anchors import anchored_segments, covered_spans, gram_hashes
from clicksight.llm.common import byte_values, row_key, saved, struct_type

WINDOW = 50
GRAM = 16
BLOCK_WORDS = 1 << 17
MAX_CONTENTS = 5_000
LAST = (1 << 63) - 1
INT, LONG = T.IntegerType(), T.LongType()


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, text.split()), np.uint64)


def list_array(counts: list[int], columns: dict[str, pa.Array]) -> pa.Array:
    """A list of structs per row, from flat columns and the number of entries of each row."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


@F.arrow_udf(T.ArrayType(struct_type(start=INT, windows=INT, anchor=LONG, content=LONG)))
def text_segments(texts: pa.Array) -> pa.Array:
    parts, contents, counts = [[np.zeros(0, np.int64)] for _ in range(3)], [], []
    for text in byte_values(texts):
        words = word_hashes(text)
        found = anchored_segments(gram_hashes(words, 1, GRAM), WINDOW - GRAM + 1) if len(words) >= WINDOW else (parts[0][0],) * 3
        for column, values in zip(parts, found):
            column.append(values)
        contents += [xxh3_64_intdigest(words[s : s + n + WINDOW - 1]) for s, n in zip(found[0].tolist(), found[1].tolist())]
        counts.append(len(found[0]))
    start, windows, anchor = map(np.concatenate, parts)
    return list_array(counts, {"start": pa.array(start.astype(np.int32)), "windows": pa.array(windows.astype(np.int32)), "anchor": pa.array(anchor), "content": pa.array(np.array(contents, np.uint64).view(np.int64))})


@F.arrow_udf(T.ArrayType(struct_type(anchor=LONG, starts=T.ArrayType(INT), words=T.ArrayType(LONG))))
def segment_words(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The word hashes of the wanted segments, each different content once with all its places in the text."""
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("starts", pa.list_(pa.int32())), ("words", pa.list_(pa.int64()))]))
    rows = []
    for text, segments in zip(byte_values(texts), wanted.to_pylist()):
        words, pieces = word_hashes(text).view(np.int64), {}
        for s in segments:
            content = words[s["start"] : s["start"] + s["windows"] + WINDOW - 1]
            pieces.setdefault((s["anchor"], s["content"]), {"anchor": s["anchor"], "starts": [], "words": content})["starts"].append(s["start"])
        rows.append(list(pieces.values()))
    return pa.array(rows, kind)


@F.arrow_udf(T.ArrayType(struct_type(digest=T.BinaryType(), start=INT)))
def window_digests(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """A digest of each window of the wanted segments."""
    digests, starts, counts = [], [], []
    for text, segments in zip(byte_values(texts), wanted.to_pylist()):
        words = word_hashes(text)
        own = [i for s in segments for i in range(s["start"], s["start"] + s["windows"])]
        digests += [xxh3_128_digest(words[i : i + WINDOW]) for i in own]
        starts += own
        counts.append(len(own))
    return list_array(counts, {"digest": pa.array(digests, pa.binary()), "start": pa.array(starts, pa.int32())})


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier entry with a smaller value; -1 if there is none."""
    minima, width = [values], 1
    while width < len(values):
        wider = minima[-1].copy()
        wider[width:] = np.minimum(wider[width:], minima[-1][:-width])
        minima.append(wider)
        width *= 2
    at = np.arange(len(values)) - 1
    for level in reversed(range(len(minima))):
        at = np.where((at >= 0) & (minima[level][np.maximum(at, 0)] >= values), at - (1 << level), at)
    return np.maximum(at, -1)


class ReferenceBlock:
    """Suffix index over word sequences that tells how far each position is held by an earlier document."""

    def __init__(self, contents: list[np.ndarray], documents: np.ndarray):
        sizes = np.array([len(c) for c in contents])
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.windows = sizes - WINDOW + 1
        _, words = np.unique(np.concatenate(contents), return_inverse=True)
        # A different separator after each sequence, so that no match runs past an end.
        text = np.insert(words, np.cumsum(sizes), words.max() + 1 + np.arange(len(sizes)))
        self.classes, width = [text], 1
        while width < sizes.max():
            following = np.append(self.classes[-1][width:] + 1, np.zeros(min(width, len(text)), np.int64))
            self.classes.append(np.unique(self.classes[-1] * (len(text) + len(words) + 2) + following, return_inverse=True)[1])
            width *= 2
        order = np.argsort(self.classes[-1], kind="stable")
        owners = np.repeat(documents, sizes + 1)[order]
        self.before, self.after = np.full(len(text), -1), np.full(len(text), -1)
        found = nearest_smaller(owners)
        self.before[order] = np.where(found >= 0, order[found], -1)
        found = nearest_smaller(owners[::-1])[::-1]
        self.after[order] = np.where(found >= 0, order[::-1][found], -1)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that the positions ``a`` and ``b`` have in common; 0 where ``b`` is -1."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.classes))):
            classes = self.classes[level]
            length += ((b >= 0) & (classes[a + length] == classes[b + length])).astype(np.int64) << level
        return length

    def factor_lengths(self, at: np.ndarray) -> np.ndarray:
        """Length of the longest factor from each position on that an earlier document holds."""
        return np.maximum(self.common(at, self.before[at]), self.common(at, self.after[at]))

    def repeated(self) -> list[np.ndarray]:
        """For each sequence, which of its windows an earlier document holds."""
        flags = np.zeros(len(self.before), bool)
        at, last, crossing = self.starts, self.starts + self.windows, [np.zeros(0, np.int64)]
        while len(at):
            lengths = self.factor_lengths(at)
            ends = at + np.maximum(lengths, 1)
            inside = np.maximum(lengths - WINDOW + 1, 0)
            flags[np.repeat(at, inside) + np.arange(inside.sum()) - np.repeat(np.cumsum(inside) - inside, inside)] = True
            near = ends[:, None] - np.arange(1, WINDOW)
            crossing.append(near[(near > at[:, None]) & (near < last[:, None])])
            going = ends < last
            at, last = ends[going], last[going]
        crossing = np.unique(np.concatenate(crossing))
        crossing = crossing[~flags[crossing]]
        flags[crossing] = self.factor_lengths(crossing) >= WINDOW
        return [flags[s : s + n] for s, n in zip(self.starts.tolist(), self.windows.tolist())]


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(start, count) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def parse_blocks(pieces: DataFrame) -> DataFrame:
    """Repeated windows among pieces (anchor, row_key, document, starts, words): rows (row_key, start, windows)."""
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    key = pieces.schema["row_key"].dataType

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def factored(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            found = []
            block = ReferenceBlock([words for *_, words in rows], np.array([row[2] for row in rows]))
            for (_, row, _, starts, _), flags in zip(rows, block.repeated()):
                found += [(row, start + first, n) for first, n in runs(flags) for start in starts]
            columns = list(zip(*found)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (kind, pa.int32(), pa.int32()))], ["row_key", "start", "windows"])

        rows, size, kind = [], 0, None
        for batch in batches:
            kind = batch.schema.field("row_key").type
            lists = batch["words"]
            words, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, row in enumerate(zip(*(batch[name].to_pylist() for name in ("anchor", "row_key", "document", "starts")))):
                if size >= BLOCK_WORDS and row[0] != rows[-1][0]:
                    yield factored(rows, kind)
                    rows, size = [], 0
                rows.append((*row, words[offsets[i] : offsets[i + 1]].copy()))
                size += len(rows[-1][-1])
        if rows:
            yield factored(rows, kind)

    return ordered.mapInArrow(parse, struct_type(row_key=key, start=INT, windows=INT))


def document(key: str = "row_key") -> Column:
    """Orders documents by id, null last."""
    return F.coalesce(F.col(f"{key}.doc_id").cast("long"), F.lit(LAST))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(row_key, start, windows): runs of windows that an earlier document holds."""
    parts = saved(texts.select("row_key", F.explode(text_segments("text")).alias("s")).select("row_key", "s.*"), "passage-segments")
    contents = parts.groupBy("anchor", "content").agg(F.min(document()).alias("first"), F.max(document()).alias("last"))
    contents = saved(contents, "passage-contents")
    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_contents")).where("n_contents > 1")
    shared = contents.join(anchors, "anchor", "left").where("n_contents > 1 or first < last")
    known = saved(parts.join(shared, ["anchor", "content"]), "passage-known")
    whole = known.where(document() > F.col("first")).select("row_key", "start", "windows")
    # The first document of each content goes on: it may share windows with other contents.
    listed = known.where((F.col("n_contents") > 1) & (document() == F.col("first")))

    def cut(some: DataFrame, udf) -> DataFrame:
        wanted = some.groupBy("row_key").agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("wanted"))
        return texts.join(wanted, "row_key").select("row_key", F.explode(udf("text", "wanted")).alias("p")).select("row_key", document().alias("document"), "p.*")

    split = F.col("n_contents") > MAX_CONTENTS
    found = whole.unionByName(parse_blocks(cut(listed.where(~split), segment_words)))
    if not shared.where(split).isEmpty():
        digests = saved(cut(listed.where(split), window_digests), "passage-digests")
        firsts = digests.groupBy("digest").agg(F.min("document").alias("first"), F.max("document").alias("last")).where("first < last")
        late = digests.join(firsts, "digest").where("document > first")
        found = found.unionByName(late.select("row_key", "start", F.lit(1).alias("windows")))
    return found


@F.arrow_udf(struct_type(n_words=LONG, spans=T.ArrayType(T.ArrayType(INT)), kept=T.StringType()))
def cut_words(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Word spans covered by the found windows, and the other words joined by one space."""
    counts, spans, kept = [], [], []
    for text, own in zip(byte_values(texts), found.to_pylist()):
        words = text.split()
        removed = covered_spans(((run["start"], run["windows"]) for run in own or []), WINDOW)
        ends = [0, *(end for _, end in removed)]
        left = [word for a, b in zip(ends, [*(start for start, _ in removed), len(words)]) for word in words[a:b]]
        counts.append(len(words))
        spans.append(removed)
        kept.append(b" ".join(left))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(row_key, n_words, spans, kept): the removed word spans and the remaining words of every row."""
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    found = repeated_windows(texts).groupBy("row_key").agg(F.collect_set(F.struct("start", "windows")).alias("found"))
    return texts.join(found, "row_key", "left").select("row_key", cut_words("text", "found").alias("cut")).select("row_key", "cut.*")


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that removal takes from every document, and a digest of those that stay."""
    rows = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return rows.select("row_key.doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
