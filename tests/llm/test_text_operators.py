"""The text operators against brute force, exact libraries and planted cases.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicksight.llm import (
    decontamination,
    html_text,
    licences,
    mixing,
    quality_rules,
    repeats,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from clicksight.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, row_key string, shard int"


def prose(rng, n, vocabulary=3000):
    """``n`` invented words."""
    return " ".join("w" + format(int(rng.random() ** 2 * vocabulary), "x") + "o" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents with copies, repeated rows, nulls, empty and long texts; extra columns clash with internal names."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " end", prose(rng, 20_000), None, "", " \n\t ", "é" * 700, "ab" * 300]
    shared = prose(rng, 80)
    texts += [f"{prose(rng, 30)} {shared} {prose(rng, 30)}" for _ in range(8)]
    found = [(i, text, "abc"[i % 3] if i % 7 else None, "x", 1) for i, text in enumerate(texts)]
    return [*found, found[0], found[0], (None, texts[5], "a", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, no_docs, rows):
    texts = [(row[1] or "").encode() for row in rows]
    seen = Counter(text[i : i + 200] for text in texts for i in range(len(text) - 199))
    expected = []
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(c for c, out in zip(text, gone) if not out)
        expected.append((row[0], int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = repeats.without_repeats(docs).select("row_key.doc_id", "n_bytes", "kept").collect()
    got = [(r.doc_id, r.n_bytes - len(r.kept), hashlib.sha256(r.kept).hexdigest()) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert repeats.without_repeats(no_docs).count() == 0


def test_split_anchors_give_the_same_repeats(docs, monkeypatch):
    def removed():
        return sorted((r.text_hash, r.spans) for r in repeats.without_repeats(docs).select("row_key.text_hash", "spans").collect())

    usual = removed()
    monkeypatch.setattr(repeats, "MAX_CONTENTS", 1)
    assert removed() == usual


def test_a_string_in_very_many_texts_is_found_row_by_row(spark):
    strings = spark.range(50_000).select(F.when(F.col("id") % 100 > 0, 7).otherwise(F.col("id") + 100).alias("digest"), F.struct("id").alias("row_key"), F.lit(3).alias("start"))
    found = repeats.compare_digests(strings)
    assert found.where("start = 3 and strings = 1 and row_key.id % 100 > 0").count() == found.count() == 49_500
    assert "InArrow" not in found._jdf.queryExecution().toString()


def test_simhash_groups_match_brute_force(docs, no_docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    smallest = {g: min((row[0] for row, own in zip(rows, group) if own == g and row[0] is not None), default=None) for g in group}
    expected = [(row[0], fp, smallest[g]) for row, fp, g in zip(rows, prints, group)]
    found = simhash.near_duplicates(docs).select("row_key.doc_id", "fp", "component_id").collect()
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in found), key=repr) == sorted(expected, key=repr)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    assert simhash.one_per_group(no_docs).count() == 0


def test_fingerprints_of_very_long_texts():
    # One more of the first shingles than of all others decides the bits.
    for n in range(70_000, 70_006):
        words = [b"a"] * 70_003 + [b"b"] * n
        shingles = Counter(zip(words, words[1:], words[2:]))
        hashes = {xxhash.xxh64_intdigest(b" ".join(s), 42): count for s, count in shingles.items()}
        expected = sum(1 << bit for bit in range(64) if 2 * sum(c for h, c in hashes.items() if h >> bit & 1) > len(words) - 2)
        assert simhash.fingerprint_text(b" ".join(words)) % (1 << 64) == expected


def test_close_pairs_lose_no_link(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(300)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)[:100]}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 2}
    frame = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    assert {tuple(r) for r in simhash.close_pairs(frame).collect()} == expected


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101)]
    roots = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert roots == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_token_counts_match_the_tokenizer(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    pieces = [" ", "  ", "\n", "\t", " ", "　", "a", "It's", "12", "é", "中", "!?", "<|endoftext|>", "\U0001f600", "\x85"]
    texts = [row[1] for row in rows] + ["".join(rng.choices(pieces, k=9)) for _ in range(2000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, n in frame.select("text", token_count_column(spark, path)).collect():
        assert n == len(tokenizer.encode(text or "", add_special_tokens=False).ids), repr(text)


def token_count_column(spark, path):
    return token_counts.token_count(spark, F.col("text"), path).alias("n")


def test_rule_measurements_and_policies(spark, docs, no_docs):
    text = b"a b c d e x a b c d e\nline\n line\nline\n\n"
    measured = dict(zip(quality_rules.MEASURES, quality_rules.measure_text(text)))
    assert measured == {"n_words": 14, "word_chars": 23, "n_symbols": 0, "n_lines": 4, "n_dup_lines": 1, "n_repeat_words": 10, "n_capital_words": 0}
    assert quality_rules.repeated_words([b"x"] * 9) == 9
    ledger = quality_rules.rule_ledger(docs).cache()
    reports = {r.rule: r for r in quality_rules.ablations(ledger, quality_rules.STANDARD).collect()}
    few = ledger.where("measures.n_words < 10").count()
    assert reports["few_words"].n_failed == few > 0
    kept = quality_rules.accepted(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where("failed_rules = 0").count()
    assert quality_rules.accepted(no_docs).count() == 0


def test_mixture_meets_targets(docs, no_docs, rows):
    found = mixing.balanced_copies(docs).select("row_key.doc_id", "size", "source_size", "target", "copies").toPandas()
    assert len(found) == len(rows)
    assert found["copies"].between(0, 3).all()
    found["taken"] = found["size"] * found["copies"]
    for (size, target), own in found.groupby(["source_size", "target"]):
        assert target <= 3 * size
        # One source holds a text of 20,000 words, which is taken or not.
        assert abs(own["taken"].sum() - target) <= own["size"].max() / 2 + 5
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == found["copies"].sum()
    assert mixing.mixed(no_docs).count() == 0


def test_targets_reshare_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; the other 270 words are shared 2 : 1 : 5.
    assert targets == pytest.approx({"a": 30, "b": 67.5, "c": 33.75, None: 168.75})


def test_shards_fit_and_hold_every_row(docs, no_docs, rows):
    sharded = sharding.sharded(docs, 20_000)
    assert sharded.columns[: len(docs.columns)] == docs.columns
    name = sharded.columns[len(docs.columns)]
    shards = sharded.groupBy(name).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in shards) == len(rows)
    assert all(r.bytes <= 20_000 or r.n == 1 for r in shards)
    prefixes = sorted(r[0] for r in shards)
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))
    assert sharding.sharded(no_docs).count() == 0


def test_repeated_rows_split_over_shards(spark):
    same = spark.range(200).select(F.lit(1).cast("long").alias("doc_id"), F.lit("t" * 1000).alias("text"))
    sizes = sharding.sharded(same, 30_000).groupBy("shard").count().collect()
    assert sum(r["count"] for r in sizes) == 200
    assert max(r["count"] for r in sizes) <= 30


def test_paraphrased_benchmark_items_are_found(spark, no_docs):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randint(20, 60), 50_000)) for i in range(30)]
    documents, expected = [], set()
    for i, (item, text) in enumerate(items):
        words = text.split()
        words[5] = "changed"
        del words[9]
        documents.append((i, f"{prose(rng, 200, 50_000)} {' '.join(words)} {prose(rng, 200, 50_000)}"))
        expected.add((i, item))
    documents += [(100 + i, prose(rng, 400, 50_000)) for i in range(40)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id bigint, text string")
    found = decontamination.with_leaks(docs, benchmark, "found").select("doc_id", F.explode("found").alias("leak"))
    assert {(r.doc_id, r.leak.item_id) for r in found.collect()} == expected
    assert decontamination.without_leaks(docs, benchmark).count() == 42
    assert decontamination.without_leaks(no_docs, benchmark).count() == 0


def test_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(20, 60), 50_000)) for i in range(1_200)]
    documents = []
    for i, text in items:
        words = text.split()
        if i % 2:
            words[5] = "changed"
            del words[9]
        documents.append((i, f"{prose(rng, 30, 50_000)} {' '.join(words)} {prose(rng, 30, 50_000)}"))
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.with_leaks(docs, benchmark, "found").select("doc_id", F.explode("found").alias("leak"))
    assert {(r.doc_id, r.leak.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_chain_probabilities_match_enumeration():
    rng = np.random.default_rng(4)
    unary, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
    weights, total = np.zeros(6), 0.0
    for code in range(64):
        states = np.array([code >> i & 1 for i in range(6)])
        weight = np.exp(unary @ states + transitions[states[:-1], states[1:]].sum())
        total, weights = total + weight, weights + weight * states
    assert toxicity.token_probabilities(unary, np.array([6]), transitions) == pytest.approx(weights / total)


def test_toxicity_on_held_out_documents(spark, sf001):
    found = toxicity.toxicity_job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    bad, good = found.score[found.toxic == 1], found.score[found.toxic == 0]
    auc = np.mean([(b > good).mean() + (b == good).mean() / 2 for b in bad])
    assert auc > 0.8
    assert found.predicted[found.toxic == 0].mean() < 0.05


def test_main_text_of_pages(spark):
    def page(i, body):
        return f"<html><head><title>t</title><script>var a='</p>';</script></head><body><div class=\"top\"><a>Site</a> menu</div>{body}<div>Reach us</div></body></html>"

    pages = [(i, "http://h.example/p", page(i, f"<div><h1>Title {i}</h1><p>One &amp;\n two {i}<p>More<br>text {i}</div>")) for i in range(12)]
    article = "<nav>m</nav><article><p>Kept</p><div class='comments'><p>reader</p></div><form>f</form><p>Kept</p></article><footer>x</footer>"
    pages += [(20, "http://other.example/", article), (21, None, None), (22, "bad", "")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(frame).collect()}
    assert all(found[i] == f"Title {i}\nOne & two {i}\nMore text {i}" for i in range(12))
    assert (found[20], found[21], found[22]) == ("Kept\nKept", "", "")


def test_main_text_without_notices_inside_articles(spark):
    notice = "<p>Read our <b>offer</b> today</p><ul><li>Join us</li></ul>"
    pages = [(i, "http://h.example/p", f"<article><h1>Title {i}</h1>{notice}<p>Text {i}</p></article>") for i in range(12)]
    # One article under many addresses is no template.
    pages += [(20 + i, "http://copies.example/p", f"<nav>{i}</nav><article><p>Same text</p></article>") for i in range(12)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(frame).collect()}
    assert found == {i: f"Title {i}\nText {i}" for i in range(12)} | {20 + i: "Same text" for i in range(12)}


def test_main_text_keeps_what_articles_share(spark):
    advert = '<div class="box">Spring sale</div>'
    # Every third article quotes the same paragraph, and one has the advert's words as its heading.
    bodies = [f"<h1>{'Spring sale' if i == 1 else 'News'}</h1><p>Text {i}</p>" + "<p>As we said before</p>" * (i % 3 == 0) for i in range(18)]
    bodies.append("<h1>News</h1>")
    pages = [(i, "http://h.example/p", f"{advert}<article>{body}</article><div>Reach us</div>", "old") for i, body in enumerate(bodies)]
    # Articles that hold a notice only are still read.
    pages += [(100 + i, "http://n.example/p", f"<article><p>Moved to the archive</p>{f'<p>{i}</p>' * (i > 0)}</article><div>x {i}</div>", None) for i in range(8)]
    found = {r.page_id: r for r in html_text.with_main_text(spark.createDataFrame(pages, "page_id int, url string, html string, text string")).collect()}
    expected = {i: re.sub("<[^>]*>", "", body.replace("><", ">\n<")) for i, body in enumerate(bodies)}
    expected = {i: re.sub(r"\n+", "\n", text).strip() for i, text in expected.items()}
    assert {i: r._text for i, r in found.items()} == expected | {100: "Moved to the archive"} | {100 + i: str(i) for i in range(1, 8)}
    assert found[0].text == "old"


def test_main_text_of_no_pages(spark):
    assert html_text.with_main_text(spark.createDataFrame([], "page_id int, url string, html string")).collect() == []


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content has-sidebar"><p>Kept</p></div>',
        '<div class="elementor-widget-text-editor"><p>Kept</p></div>',
        '<form id="page"><div class="widget"><article><p>Kept</p></article></div></form>',
        '<main><p>Kept</p><div class="post comments"><article><p>reader</p></article></div></main>',
        '<div class="wide sidebar"><p>menu</p></div><p>Kept</p>',
    ],
)
def test_containers_of_the_main_text_stay(page):
    assert html_text.Page(page).content() == ["Kept"]


def test_licence_notices(spark, no_docs):
    plain = [(i, f"ordinary line number {i} about the works of version and use") for i in range(30)]
    texts = [(100, "Intro\nReleased under the MIT License.\nmore"), (101, "This work is licensed under the GNU General Public License, version 2."), (102, None)]
    frame = spark.createDataFrame(plain + texts, "doc_id bigint, text string")
    found = {(r.doc_id, r.notice.family, r.notice.start) for r in licences.licence_notices(frame).collect()}
    assert found == {(100, "mit", 6), (101, "gpl", 0)}
    assert licences.licence_notices(no_docs).count() == 0


def test_wrapped_licence_headers():
    weights = licences.train([f"ordinary line number {i} about the works of version and use" for i in range(30)])
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    headers = {"gpl": gnu.format(""), "lgpl": gnu.format("Lesser "), "agpl": gnu.format("Affero "), "bsd": bsd}
    for family, header in headers.items():
        for width in (40, 60, 72, 80):
            for mark in ("", "# ", " * "):
                text = "int x;\n\n" + textwrap.fill(header, width, initial_indent=mark, subsequent_indent=mark) + "\n\nint y;"
                found = licences.notices_in(text, weights)
                assert [n["family"] for n in found] == [family], (family, width, mark)
                assert 8 <= found[0]["start"] < found[0]["end"] <= len(text) - 8


def test_a_mix_keeps_equal_documents_of_two_sources_apart(spark):
    """The same made-up texts under both sources: each source meets its own target."""
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(20, 60)) for _ in range(120)]
    docs = spark.createDataFrame([(i, text, source) for source in "ab" for i, text in enumerate(texts)], "doc_id bigint, text string, source string")
    targets = {r.source: r.target for r in mixing.balanced_copies(docs).select("source", "target").distinct().collect()}
    taken = {r.source: r.n for r in mixing.mixed(docs).groupBy("source").agg(F.sum(mixing.n_words(F.col("text"))).alias("n")).collect()}
    assert all(abs(taken[source] - target) < 60 for source, target in targets.items()) and targets["a"] > 2 * targets["b"]


def test_toxic_spans_fit_letters_that_grow_in_lower_case():
    """A capital I with a dot is two characters in lower case; made-up words."""
    text = "İİİ fine. Nasty word"
    weights = np.full(toxicity.BUCKETS + 1, -5.0)
    weights[-1] = 0
    weights[toxicity.bucket("nasty")] = 5
    _, spans = toxicity.tag_texts([text], toxicity.Model({"nasty"}, weights, np.zeros((2, 2))), {})
    assert [text[a:b] for a, b in spans[0]] == ["Nasty"]


def test_shards_hold_every_repeated_row(spark):
    docs = spark.createDataFrame([(1, "same text")] * 300, "doc_id bigint, text string").repartition(7)
    rows = sharding.sharded(docs, max_bytes=100).collect()
    assert len(rows) == 300 and max(r.shard_bytes for r in rows) <= 100
