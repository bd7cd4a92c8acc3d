"""Repeated passages against brute force. All texts here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksight.llm import passages

SCHEMA = "doc_id bigint, text string, row_key string, document int, found int"


def prose(rng, n, vocabulary=2000):
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents with quotes, near copies, copies, repeated rows, missing values, short and long texts."""
    rng = random.Random(3)
    quote, long = prose(rng, 70), prose(rng, 3000)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [f"{prose(rng, rng.randint(0, 60))} {quote} {prose(rng, rng.randint(0, 60))}" for _ in range(20)]
    near = long.split()
    for i in range(0, len(near), 130):
        near[i] = f"changed{i}"
    texts += [long, " \n".join(near), texts[4], f"{texts[5]} {texts[6]} {texts[5]}", None, "", "\t\n ", "a " * 300, "b a " + "a " * 200, " ".join(quote.split()[:49]), " ".join(quote.split()[:50])]
    order = list(range(len(texts)))
    rng.shuffle(order)
    found = [(doc_id, text, "x", 1, None) for doc_id, text in zip(order, texts)]
    return [*found, found[0], found[35], (None, texts[8], None, None, 1), (None, quote, None, None, 1), (order[9], texts[10], "", 0, 0)]


def expected(rows):
    firsts = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            place = float("inf") if doc_id is None else doc_id
            firsts[window] = min(place, firsts.get(window, place))
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 49):
            if firsts[tuple(words[i : i + 50])] < (float("inf") if doc_id is None else doc_id):
                gone[i : i + 50] = True
        yield doc_id, len(words), int(gone.sum()), " ".join(w for w, out in zip(words, gone) if not out)


def found(docs):
    removed = F.aggregate("spans", F.lit(0), lambda total, span: total + span[1] - span[0])
    return [tuple(r) for r in passages.without_repeated_passages(docs).select("row_key.doc_id", "n_words", removed, "kept").collect()]


@pytest.mark.parametrize("limit", [passages.MAX_CONTENTS, 3])
def test_passages_match_brute_force(spark, rows, monkeypatch, limit):
    """Also where anchors are split: the result may not depend on how many contents share one."""
    monkeypatch.setattr(passages, "MAX_CONTENTS", limit)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(found(docs), key=repr) == sorted(expected(rows), key=repr)


def test_no_documents(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_block_finds_windows_across_factor_ends():
    """A window that crosses two factors may be held by a third document."""
    a, b = np.arange(100, 160), np.arange(200, 260)
    third = np.concatenate([a[-30:], b[:30]])
    query = np.concatenate([a, b])
    flags = passages.ReferenceBlock([a, b, third, query], np.array([1, 2, 3, 4])).repeated()[3]
    held = {tuple(x[i : i + 50]) for x in (a, b, third) for i in range(len(x) - 49)}
    assert flags.tolist() == [tuple(query[i : i + 50]) in held for i in range(len(query) - 49)]


def test_job_columns(spark, rows, tmp_path):
    data = [(i, text) for i, (_, text, *_) in enumerate(rows)]
    spark.createDataFrame(data, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = passages.passages_job(spark, str(tmp_path)).collect()
    import hashlib

    assert sorted(map(tuple, got)) == sorted((i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in expected(data))
