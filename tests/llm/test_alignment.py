"""Token alignment against a plain merge. All texts here are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicksight.llm import alignment

TEXTS = [
    "Hello world, it's 12345 o'clock!", "", None, " ", "  two  spaces \n\t tabs ", "naïve café über 東京タワー 🙂🙃", "a▁b",
    "<|endoftext|> and <s> are plain </s> text", "\x00\x01 odd ​ bytes", "x" * 3000, "word " * 500, "Hello world, it's 12345 o'clock!",
]


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_common_ends_at_every_piece_size(work):
    rng = np.random.default_rng(1)
    for sizes in [(0, 0), (0, 5), (5, 0), (40, 60), (60, 5)]:
        a, b = (np.sort(rng.choice(100, n, replace=False)) for n in sizes)
        i, j = alignment.common_ends(a, b, work)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def plain(texts):
    """Groups and links of each text, one byte position at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = alignment.BYTE_OF
    rows, links = [], Counter()
    for text in texts:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        values = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if text and any(b"".join(v) != f" {text}".encode() for v in values):
            ids, values = ([], []), ([], [])
        ends = [dict(zip(np.cumsum([len(x) for x in v]).tolist(), range(1, len(v) + 1))) for v in values]
        groups, own, before = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, side[p:n])) for side, p, n in zip(ids, before, now)))
            own.append((ids[0][now[0] - 1], ids[1][now[1] - 1]))
            before = now
        links.update(own)
        rows.append((len(ids[0]), len(ids[1]), ";".join(groups), own))
    return rows, links


def expected(texts):
    rows, links = plain(texts)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    for i, (n_a, n_b, groups, own) in enumerate(rows):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield i, n_a, n_b, len(own), len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), digest


def job(spark, texts, path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return sorted(map(tuple, alignment.alignment_job(spark, str(path)).collect()))


def test_job_matches_plain_merge(spark, tmp_path):
    assert job(spark, TEXTS, tmp_path) == list(expected(TEXTS))


def test_words_give_the_tokens_of_whole_texts(monkeypatch):
    """Words that end in all kinds of white space and signs; the kept words are dropped now and then."""
    monkeypatch.setattr(alignment, "CACHED_TOKENS", 500)
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        words = alignment.WordTokens(alignment.ByteLevelTokens(a.read()), alignment.PieceTokens(b.read()))
    rng = random.Random(4)
    for _ in range(60):
        texts = ["".join(rng.choice("ab  é1 .,'s\n\t\x1c\xa0\u3000東") for _ in range(rng.randint(0, 60))) for _ in range(10)]
        (a_ids, a_counts), (b_ids, b_counts) = words.tokens(texts)
        whole = [[tokens.encode(text) if text else [] for text in texts] for tokens in words.tokenizers]
        assert [a_ids.tolist(), b_ids.tolist()] == [sum(own, []) for own in whole]
        assert [a_counts.tolist(), b_counts.tolist()] == [list(map(len, own)) for own in whole]


def test_no_documents_and_clashing_columns(spark, tmp_path):
    assert job(spark, [], tmp_path) == []
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([("x", "some text")], "alignment string, text string")
    rows = alignment.aligned(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert rows.columns == ["alignment", "text", "_alignment"]
    assert rows.first().alignment == "x"
