"""Documents that contain benchmark items, found by latent semantic retrieval.

Benchmark items and documents are cut into passages of equal length, weighted by
TF-IDF with document frequencies counted over the whole corpus, and compared in
the latent space of a randomised singular value decomposition of the items'
passages. Directions are added to it until every item passage keeps nearly all
its length there, so that exact copies stay close. A passage of a document is a candidate for an item when its cosine to
one of the item's passages is high enough. Candidates are confirmed on the words
themselves: item and surrounding text must share a long common subsequence, and
most of the item's answer must be there too. So items with some words changed,
dropped or inserted are still found.

Texts are cut into words once; what later steps read is each word's number, one of
2^17 hash buckets. Words that no item uses only lengthen a passage's vector. The
share of its length that item words hold bounds its cosine, so most passages are
settled before any projection, without loss. Items are broadcast in blocks of
bounded size, with one scan of the numbers for each block.

Null and empty texts contain nothing. An item without words is never found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh32_intdigest

from clicksight.llm.common import free_name, saved

PASSAGE = 24
STEP = 8
RANK = 400
MIN_KEPT = 0.95
MIN_COSINE = 0.5
MIN_COMMON = 0.7
MIN_ANSWER = 0.5
BLOCK_PASSAGES = 800
BUCKETS = 1 << 17
CACHE_WORDS = 500_000
WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def bucket(word: str) -> int:
    return xxh32_intdigest(word) % BUCKETS


def passage_starts(n: int) -> np.ndarray:
    """Starts of overlapping passages that cover ``n`` words."""
    last = max(n - PASSAGE, 0)
    return np.append(np.arange(0, last, STEP), last)


class Buckets(dict):
    """The bucket of each of the words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = bucket(word)
        return value


@F.arrow_udf(T.ArrayType(T.IntegerType(), False))
def word_numbers(texts: pa.Array) -> pa.Array:
    buckets, numbers, ends = Buckets(), [np.zeros(0, np.int32)], [0]
    for text in texts:
        words = words_of(text.as_py())
        numbers.append(np.fromiter(map(buckets.__getitem__, words), np.int32, len(words)))
        ends.append(ends[-1] + len(words))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(numbers)))


def rows_of(lists: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets, offsets[1:]))


def inverse_frequencies(numbers: DataFrame) -> np.ndarray:
    """IDF of each word bucket, from the word numbers of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, first = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for own in rows_of(batch.column(0)):
                # Each bucket counts where it comes first in the text.
                places = np.arange(len(own))
                first[own[::-1]] = places[::-1]
                totals[own[first[own] == places]] += 1
            totals[-1] += len(batch)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = numbers.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS + 1)
    counts[rows["bucket"]] = rows["n"]
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32) + 0.1


@dataclass(frozen=True)
class Items:
    """A block of benchmark items, ready for retrieval.

    ``terms`` has the place of each bucket among those that the items use, or -1.
    ``scores`` has what one occurrence of each of these adds to the product with each
    of the items' passages in the latent space; ``owner`` tells which item a passage
    belongs to. ``weights`` has the IDF of each bucket.
    """

    ids: list
    words: list[list[str]]
    answers: list[list[str]]
    terms: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    owner: np.ndarray


def latent_space(vectors: np.ndarray) -> np.ndarray:
    """Basis (terms in rows) of the latent space of a block's passages, given as TF-IDF vectors.

    Randomised subspace iteration finds the leading singular vectors. Directions
    are added for passages that keep less than MIN_KEPT of their length there.
    """
    basis = np.random.default_rng(7).standard_normal((vectors.shape[1], min(RANK, *vectors.shape))).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(vectors.T @ (vectors @ basis))[0]
    short = vectors[np.linalg.norm(vectors @ basis, axis=1) < MIN_KEPT * np.linalg.norm(vectors, axis=1)]
    if len(short):
        basis = np.linalg.qr(np.hstack([basis, (short - short @ basis @ basis.T).T]))[0]
    return basis


def prepare(items: list[tuple], idf: np.ndarray) -> Items | None:
    """Index a block of (item_id, text, answer); without an answer, the last sentence counts as such."""
    words = [words_of(text) for _, text, _ in items]
    answers = [words_of(answer) or words_of(re.split(r"[.!?\n]+\s*", (text or "").rstrip(" .!?\n"))[-1]) for _, text, answer in items]
    numbers = [np.array([bucket(word) for word in own], np.int64) for own in words]
    used = np.unique(np.concatenate(numbers))
    if not len(used):
        return None
    terms = np.full(BUCKETS, -1)
    terms[used] = np.arange(len(used))
    passages = [(item, own[start : start + PASSAGE]) for item, own in enumerate(numbers) if len(own) for start in passage_starts(len(own))]
    vectors = np.zeros((len(passages), len(used)), np.float32)
    for vector, (_, passage) in zip(vectors, passages):
        np.add.at(vector, terms[passage], idf[passage])
    latent = latent_space(vectors)
    queries = vectors @ latent
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    return Items([item_id for item_id, _, _ in items], words, answers, terms, idf, idf[used, None] * (latent @ queries.T), np.array([item for item, _ in passages]))


def blocks(items: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Items in blocks of at most BLOCK_PASSAGES passages; a longer item has its own block."""
    block, size = [], 0
    for item in items:
        n = len(passage_starts(len(words_of(item[1]))))
        if block and size + n > BLOCK_PASSAGES:
            yield block
            block, size = [], 0
        block.append(item)
        size += n
    if block:
        yield block


def common_words(item: list[str], text: list[str]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    everything = missing = (1 << len(item)) - 1
    for word in text:
        if found := missing & places.get(word, 0):
            missing = ((missing + found) | (missing - found)) & everything
    return len(item) - missing.bit_count()


def candidates(numbers: np.ndarray, items: Items) -> Iterator[tuple[int, int, float]]:
    """(start word, item, cosine) of each passage of a text that is close to an item."""
    starts = passage_starts(len(numbers))
    ends = np.minimum(starts + PASSAGE, len(numbers))
    terms = items.terms[numbers]
    known, squares = terms >= 0, np.zeros((2, len(numbers) + 1))
    weights = items.weights[numbers].astype(float) ** 2
    np.cumsum(weights * known, out=squares[0, 1:])
    np.cumsum(weights, out=squares[1, 1:])
    inside, total = squares[:, ends] - squares[:, starts]
    close = np.flatnonzero(inside >= MIN_COSINE**2 * total)
    for some in np.array_split(close, len(close) // 512 + 1):
        if not len(some):
            continue
        cosines = np.empty((len(some), len(items.owner)), np.float32)
        for row, passage in enumerate(some):
            own = slice(starts[passage], ends[passage])
            items.scores[terms[own][known[own]]].sum(0, out=cosines[row])
        cosines /= np.sqrt(total[some])[:, None]
        for row, query in zip(*np.nonzero(cosines >= MIN_COSINE)):
            yield int(starts[some[row]]), int(items.owner[query]), min(float(cosines[row, query]), 1.0)


def confirmed(text: pa.Scalar, numbers: np.ndarray, items: Items) -> list[dict]:
    """The items that a text contains, each once with its best match."""
    close = list(candidates(numbers, items)) if len(numbers) else []
    words = words_of(text.as_py()) if close else []
    found: dict[int, tuple[float, ...]] = {}
    for start, item, cosine in close:
        own, answer = items.words[item], items.answers[item]
        around = words[max(0, start - len(own)) : start + PASSAGE + len(own)]
        if sum(map(set(around).__contains__, own)) < MIN_COMMON * len(own):
            continue
        common = common_words(own, around) / len(own)
        answered = common_words(answer, around) / len(answer) if answer else 1.0
        if common >= MIN_COMMON and answered >= MIN_ANSWER and (common, cosine) > found.get(item, (0.0,)):
            found[item] = (common, cosine, answered)
    return [{"item_id": items.ids[i], "cosine": cosine, "common": common, "answered": answered} for i, (common, cosine, answered) in found.items()]


def item_search(shared: Broadcast, kind: str):
    """Function from texts and their word numbers to the items of one block that each text contains."""

    @F.arrow_udf(kind)
    def search(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        items = shared.value
        fields = [("item_id", pa.array(items.ids).type), ("cosine", pa.float64()), ("common", pa.float64()), ("answered", pa.float64())]
        return pa.array((confirmed(text, own, items) for text, own in zip(texts, rows_of(numbers))), pa.list_(pa.struct(fields)))

    return search


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``docs`` with a new array column of the benchmark items that each document contains."""
    numbers = free_name(docs, "word_numbers")
    docs = saved(docs.withColumn(numbers, word_numbers("text")), "numbered-documents")
    idf = inverse_frequencies(docs.select(numbers))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{id_type},cosine:double,common:double,answered:double>>"
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    found = [F.array().cast(kind)]
    rows = benchmark.select("item_id", "text", answer).toLocalIterator()
    for block in blocks(map(tuple, rows)):
        items = prepare(block, idf)
        if items is not None:
            found.append(item_search(docs.sparkSession.sparkContext.broadcast(items), kind)("text", numbers))
    return docs.withColumn(name, F.concat(*found)).drop(numbers)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    name = free_name(docs, "leaks")
    return with_leaks(docs, benchmark, name).where(F.size(name) == 0).drop(name)


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the evidence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return with_leaks(docs, benchmark, "leaks").select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
