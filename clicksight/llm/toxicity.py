"""Toxic spans and document scores from a linear-chain conditional random field.

Training data are documents labelled as a whole. Words and word beginnings that
are much more frequent in toxic documents label the tokens. A chain with two
states (clean, toxic) is trained on the labelled sentences; its weights are one
value per hashed word or stem and four transitions. Forward-backward gives each
token of every document its probability of being toxic. Tokens more likely
toxic than not are the offending spans. The sum of the probabilities, without
the faint ones that only add up in long texts, is calibrated against all
training labels and gives the document's score.

Null and empty texts have no tokens and get the score of a text without toxic
words. Without any labelled toxic document all scores are low.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.llm.common import row_key, saved

BUCKETS = 1 << 16
TRAIN_DOCUMENTS = 1_500
STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_PROBABILITY = 0.1
TOKEN = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]")
TOKENS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Model:
    """Toxic word stems, weights per word bucket (the last one is the bias) and state transitions."""

    stems: set[str]
    weights: np.ndarray
    transitions: np.ndarray


def bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % BUCKETS


def chain_odds(unary: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state for chains in columns, steps in rows.

    Padding has a unary value of minus infinity after the end of a chain.
    """
    t = np.exp(transitions)
    own = np.exp(unary)
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[0] = own[0]
    for i in range(1, len(own)):
        forward[i] = own[i] * (t[0, 1] + t[1, 1] * forward[i - 1]) / (t[0, 0] + t[1, 0] * forward[i - 1])
    for i in range(len(own) - 2, -1, -1):
        after = own[i + 1] * backward[i + 1]
        backward[i] = np.where(np.isneginf(unary[i + 1]), 1.0, (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after))
    return forward, backward


def by_length(lengths: np.ndarray):
    """Chains in groups of similar length: (chains, index matrix into the tokens, padding mask)."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    while len(order):
        order = order[lengths[order] > 0]
        if not len(order):
            return
        take = max(1, int(np.searchsorted(lengths[order], max(8, 1.5 * lengths[order[0]]), "right")))
        take = min(take, max(1, TOKENS_AT_ONCE // int(lengths[order[take - 1]])))
        chains, order = order[:take], order[take:]
        steps = np.arange(lengths[chains[-1]])[:, None]
        outside = steps >= lengths[chains]
        yield chains, np.where(outside, 0, starts[chains] + steps), outside


def token_probabilities(unary: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each token of consecutive chains."""
    result = np.zeros(len(unary))
    for _, index, outside in by_length(lengths):
        forward, backward = chain_odds(np.where(outside, -np.inf, unary[index]), transitions)
        odds = forward * backward
        result[index[~outside]] = (odds / (1 + odds))[~outside]
    return result


def train_chain(words: np.ndarray, toxic: np.ndarray, lengths: np.ndarray, rounds: int = 15, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights per word bucket (the last one is the bias) and transitions.

    Starts from the log odds of each word on its own, then climbs the chain's
    likelihood (Adagrad).
    """
    bad, total = np.bincount(words, toxic, BUCKETS), np.bincount(words, minlength=BUCKETS)
    prior = (bad.sum() + 0.5) / (total.sum() + 100)
    theta = np.zeros(BUCKETS + 5)
    theta[BUCKETS] = np.log(prior)
    theta[:BUCKETS] = np.log((bad + 0.5) / (total - bad + 0.5 / prior)) - theta[BUCKETS]
    squares = np.full_like(theta, 1e-8)
    used, place = np.unique(words, return_inverse=True)
    groups = list(by_length(lengths))
    for _ in range(rounds):
        gradient = np.zeros_like(theta)
        transitions = theta[-4:].reshape(2, 2)
        unary = theta[used][place] + theta[BUCKETS]
        residual = toxic.astype(float)
        for _, index, outside in groups:
            own = np.where(outside, -np.inf, unary[index])
            forward, backward = chain_odds(own, transitions)
            odds = forward * backward
            residual[index[~outside]] -= (odds / (1 + odds))[~outside]
            before, after, inside = forward[:-1], np.exp(own[1:]) * backward[1:], ~outside[1:]
            joint = np.exp(transitions)[:, :, None, None] * np.array([[np.ones_like(before), after], [before, before * after]])
            joint /= joint.sum((0, 1))
            seen = 2 * toxic[index[:-1]] + toxic[index[1:]]
            gradient[-4:] += np.bincount(seen[inside], minlength=4) - joint[:, :, inside].sum(2).ravel()
        gradient[used] += np.bincount(place, residual, len(used))
        gradient[BUCKETS] += residual.sum()
        squares += gradient**2
        theta += rate * gradient / np.sqrt(squares)
    return theta[: BUCKETS + 1], theta[-4:].reshape(2, 2)


def toxic_stems(documents: list[tuple[int, list[list[str]]]], min_share: float = 0.02, min_docs: int = 3, min_lift: float = 10.0) -> set[str]:
    """Words and word beginnings that are much more frequent in toxic documents.

    A stem must occur in ``min_share`` of the toxic documents, and its share of
    their tokens must be ``min_lift`` times its share of the clean ones'.
    """
    tokens, found_in, totals = (Counter(), Counter()), Counter(), [1, 1]
    for toxic, sentences in documents:
        words = Counter(word for sentence in sentences for word in sentence)
        totals[toxic] += words.total()
        stems = Counter()
        for word, n in words.items():
            for stem in {word, *(word[:length] for length in STEM_LENGTHS if length < len(word))}:
                stems[stem] += n
        tokens[toxic].update(stems)
        if toxic:
            found_in.update(stems.keys())
    least = max(min_docs, min_share * sum(toxic for toxic, _ in documents))
    rate = min_lift * totals[1] / totals[0]
    return {stem for stem, n in found_in.items() if n >= least and len(stem) > 2 and tokens[1][stem] >= rate * (tokens[0][stem] + 1)}


def feature(word: str, stems: set[str]) -> int:
    """Bucket of the word's shortest toxic stem, or of the word itself."""
    for length in STEM_LENGTHS:
        if word[:length] in stems:
            return bucket(word[:length])
    return bucket(word)


def sentences_of(text: str) -> list[list[str]]:
    """Lower-case tokens of each sentence. The text is cut as it stands: lower case may be longer, which would shift places."""
    return [list(map(str.lower, TOKEN.findall(sentence))) for sentence in SENTENCE_END.split(text)]


def training_rows(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCUMENTS) -> DataFrame:
    """(text, toxic) of at most ``max_docs`` toxic documents and twice as many clean ones, in hash order.

    They are chosen by id and hash, so no other texts are moved. Repeated rows count once.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    known = keyed.select("doc_id", "text_hash").join(labels, "doc_id").distinct()
    toxic, clean = (known.where(F.col("toxic") == label).orderBy("text_hash", "doc_id").limit(n) for label, n in ((1, max_docs), (0, 2 * max_docs)))
    chosen = F.broadcast(saved(toxic.unionByName(clean), "toxic-sample"))
    rows = keyed.join(chosen, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    return rows.orderBy(F.desc("toxic"), "text_hash", "doc_id").select("text", "toxic")


def train(labelled: DataFrame) -> Model:
    """Fit the chain on a bounded number of rows of (text, toxic)."""
    rows = labelled.collect()
    # Interned words keep one copy of each; the texts themselves are let go.
    documents = [(row.toxic, [list(map(intern, sentence)) for sentence in sentences_of(row.text or "")]) for row in rows]
    rows.clear()
    stems = toxic_stems(documents)
    marked = {bucket(stem) for stem in stems}
    sentences = [(toxic, sentence) for toxic, own in documents for sentence in own if sentence]
    lengths = np.array([len(sentence) for _, sentence in sentences], int)
    words = np.fromiter((feature(word, stems) for _, sentence in sentences for word in sentence), int, lengths.sum())
    toxic = np.repeat(np.array([label for label, _ in sentences], int), lengths) * np.isin(words, list(marked))
    documents.clear()
    sentences.clear()
    return Model(stems, *train_chain(words, toxic, lengths))


def tag_texts(texts: list[str], model: Model, cache: dict[str, float]) -> tuple[list[float], list[list[tuple[int, int]]]]:
    """Expected number of toxic tokens and toxic spans (character offsets) of each text."""

    def weight(word: str) -> float:
        if word not in cache:
            if len(cache) > 500_000:
                cache.clear()
            cache[word] = model.weights[feature(word, model.stems)] + model.weights[-1]
        return cache[word]

    unary, lengths, sizes = [], [], []
    for text in texts:
        before = len(unary)
        for words in sentences_of(text):
            unary += map(weight, words)
            lengths.append(len(words))
        sizes.append(len(unary) - before)
    p = token_probabilities(np.array(unary, float), np.array(lengths, int), model.transitions)
    expected, spans, end = [], [], 0
    for text, size in zip(texts, sizes):
        own, end = p[end : end + size], end + size
        expected.append(float(own[own >= MIN_PROBABILITY].sum()))
        found: list[tuple[int, int]] = []
        if size and own.max() >= 0.5:
            places = (m.span() for m in TOKEN.finditer(text))
            found = [place for place, likely in zip(places, own >= 0.5) if likely]
        spans.append(found)
    return expected, spans


def tagged(docs: DataFrame, model: Model) -> DataFrame:
    """(row_key, expected, spans) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected:double,spans:array<struct<start:int,end:int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        cache: dict[str, float] = {}
        expected, spans = [], []
        for start in range(0, len(texts), 500):
            found = tag_texts([t or "" for t in texts[start : start + 500].to_pylist()], shared.value, cache)
            expected += found[0]
            spans += [[{"start": a, "end": b} for a, b in places] for places in found[1]]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(expected, pa.float64()), pa.array(spans, kind)], ["expected", "spans"])

    return docs.select(row_key(docs).alias("row_key"), tag("text").alias("tag")).select("row_key", "tag.*")


def calibrate(counts: list[tuple[float, int, int]], rounds: int = 50) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + expected), from (value, toxic, total) counts."""
    x, bad, n = (np.array(c, float) for c in zip(*(counts or [(0.0, 0, 1)])))
    features = np.column_stack([np.ones_like(x), x])
    theta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-features @ theta))
        hessian = features.T @ (features * (n * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        theta += np.linalg.solve(hessian, features.T @ (bad - n * p) - 0.1 * theta)
    return float(theta[0]), float(theta[1])


def toxicity_scores(docs: DataFrame, labelled_ids: DataFrame) -> DataFrame:
    """Score every document after training on ``labelled_ids`` (doc_id, toxic).

    Returns (row_key, score, expected, spans).
    """
    labels = labelled_ids.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    tags = saved(tagged(docs, train(training_rows(docs, labels))), "toxic-tags")
    value = F.round(F.log1p("expected"), 2)
    counts = tags.join(labels, F.col("row_key.doc_id") == F.col("doc_id")).groupBy(value.alias("x")).agg(F.sum("toxic"), F.count("toxic"))
    bias, slope = calibrate([tuple(row) for row in counts.collect()])
    return tags.withColumn("score", 1 / (1 + F.exp(-(F.lit(bias) + F.lit(slope) * F.log1p("expected")))))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels training never sees.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = toxicity_scores(docs, labels).select("row_key.doc_id", "score", F.size("spans").cast("long").alias("n_spans"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_spans")
