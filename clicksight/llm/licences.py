"""Licence notices found by a trained paragraph classifier.

A sparse logistic regression over hashed word n-grams tells the licence family
of a paragraph. It is trained here on short public notices of each family, whole
and with words left out, and on a bounded sample of ordinary paragraphs, which
form the class ``unknown``. A prediction counts only if it beats that class and
the paragraph contains most of a notice, in order; the most complete notice
settles between families of similar wording. Notices are often wrapped, so neighbouring lines are read together, as
far as a notice can reach; comment marks do not count.

Null and empty texts have no paragraphs and give no rows.
"""

from __future__ import annotations

import re
import zlib
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksight.llm.common import free_name

BUCKETS = 1 << 14
UNKNOWN = "unknown"
BACKGROUND = 1_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE = 0.7
WORD = re.compile(r"[^\W_]+")

# Short notices by which works state their licence, by family.
NOTICES = {
    "agpl": ("licensed under the GNU Affero General Public License version 3", "This program is free software under the terms of the GNU Affero General Public License", "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    "apache": ("Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "Released under the BSD License", "SPDX-License-Identifier: BSD-3-Clause"),
    "cc-by": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "lgpl": ("licensed under the GNU Lesser General Public License version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    "mit": ("Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"),
    "proprietary": ("All rights reserved. No part of this work may be reproduced without permission", "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential"),
}
FAMILIES = (UNKNOWN, *NOTICES)


def words_of(paragraph: str) -> list[str]:
    return [w for w in WORD.findall(paragraph.lower()) if not w.isdigit()]


NOTICE_WORDS = {family: [words_of(notice) for notice in notices] for family, notices in NOTICES.items()}
ALL_NOTICES = [words for notices in NOTICE_WORDS.values() for words in notices]
VOCABULARY = frozenset(word for words in ALL_NOTICES for word in words)
LONGEST = max(map(len, ALL_NOTICES))


def features(words: list[str]) -> list[int]:
    """Hashed n-grams of one to three words, each once."""
    grams = {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    return sorted({zlib.crc32(gram.encode()) % BUCKETS for gram in grams})


def train(background: list[str], rounds: int = 60, rate: float = 0.5) -> np.ndarray:
    """Weights (bucket, family), the last row being the bias, by gradient ascent (Adagrad)."""
    examples = [(features(words_of(paragraph)), 0) for paragraph in background]
    for family, notices in NOTICE_WORDS.items():
        for words in notices:
            drops = [words, *(words[:i] + words[i + 1 :] for i in range(len(words)))]
            examples += [(features(kept), FAMILIES.index(family)) for kept in drops]
    rows = np.repeat(np.arange(len(examples)), [len(grams) + 1 for grams, _ in examples])
    columns = np.array([gram for grams, _ in examples for gram in (*grams, BUCKETS)])
    used, place = np.unique(columns, return_inverse=True)
    label = np.array([family for _, family in examples])
    theta = np.zeros((len(used), len(FAMILIES)))
    squares = np.full_like(theta, 1e-6)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    by_gram = np.argsort(place, kind="stable")
    gram_starts = np.flatnonzero(np.diff(place[by_gram], prepend=-1))
    for _ in range(rounds):
        residual = -probabilities(np.add.reduceat(theta[place], starts))
        residual[np.arange(len(label)), label] += 1
        gradient = np.add.reduceat(residual[rows[by_gram]], gram_starts) - 1e-3 * theta
        squares += gradient**2
        theta += rate * gradient / np.sqrt(squares)
    weights = np.zeros((BUCKETS + 1, len(FAMILIES)))
    weights[used] = theta
    return weights


def probabilities(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def template_share(words: list[str], family: str) -> tuple[float, int]:
    """Largest share of a notice's words that the paragraph contains in order, and their number."""

    def share(notice: list[str]) -> tuple[float, int]:
        size = sum(match.size for match in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks())
        return size / len(notice), size

    return max(map(share, NOTICE_WORDS[family]))


def classify(words: list[str], weights: np.ndarray) -> tuple[str, float, float]:
    """Family, its probability and the template share of one paragraph."""
    p = probabilities(weights[features(words)].sum(0) + weights[-1])
    best = int(p.argmax())
    if best == 0 or 1 - p[0] < MIN_PROBABILITY:
        return UNKNOWN, float(p[0]), 0.0
    # Some notices differ in one word only, so the most complete one names the family, the longest if there are several.
    shares = {family: (*template_share(words, family), p[i]) for i, family in enumerate(FAMILIES) if i}
    family = max(shares, key=shares.get)
    share = shares[family][0]
    return (family if share >= MIN_TEMPLATE else UNKNOWN), float(p[FAMILIES.index(family)]), share


def may_hold_notice(present: set[str]) -> bool:
    """Whether a paragraph with these words can contain enough of any notice."""
    return len(present) > 1 and any(sum(map(present.__contains__, notice)) >= MIN_TEMPLATE * len(notice) for notice in ALL_NOTICES)


def notices_in(text: str, weights: np.ndarray) -> list[dict]:
    """The licence notices of a text, each with the offsets of its lines."""
    lines, start = [], 0
    for line in text.split("\n"):
        words = words_of(line)
        lines.append((start, start + len(line), words, VOCABULARY.intersection(words)))
        start += len(line) + 1

    def judged(first: int, last: int) -> tuple[str, float, float]:
        return classify([word for line in lines[first : last + 1] for word in line[2]], weights)

    found, free, last = [], 0, 0
    while last < len(lines):
        first, present, inner = last, set(), 0
        # Go back over the lines of the paragraph in which a notice that ends here can begin.
        while first >= free and lines[first][2] and inner < LONGEST:
            present |= lines[first][3]
            if lines[first][3] and may_hold_notice(present) and (best := judged(first, last))[0] != UNKNOWN:
                # The notice reaches as far as neighbouring lines complete it.
                while best[2] < 1:
                    wider = [(a, b) for a, b in ((first - 1, last), (first, last + 1)) if a >= free and b < len(lines) and lines[a][2] and lines[b][2]]
                    better = [(found_in, a, b) for a, b in wider if (found_in := judged(a, b))[0] != UNKNOWN and found_in[2] > best[2]]
                    if not better:
                        break
                    best, first, last = max(better, key=lambda option: option[0][2])
                found.append({"family": best[0], "probability": best[1], "template_share": best[2], "start": lines[first][0], "end": lines[last][1]})
                free = last + 1
                break
            inner += len(lines[first][2]) if first < last else 0
            first -= 1
        last += 1
    return found


def licence_notices(docs: DataFrame, output: str = "notice", background: int = BACKGROUND) -> DataFrame:
    """``docs`` with one row per licence notice: a struct of family, probability, template share and offsets.

    ``background`` bounds the ordinary paragraphs used for training, taken in
    hash order; those that speak of licences are left out.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") > 20)
    plain = lines.where(~F.lower("line").rlike("licen[cs]e|copyright|permission")).select(F.substring("line", 1, 400).alias("line"))
    sample = [row.line for row in plain.orderBy(F.xxhash64("line"), "line").limit(background).collect()]
    weights = docs.sparkSession.sparkContext.broadcast(train(sample))

    @F.arrow_udf("array<struct<family:string,probability:double,template_share:double,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("family", pa.string()), ("probability", pa.float64()), ("template_share", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array((notices_in(t.as_py() or "", weights.value) for t in texts), pa.list_(kind))

    found = free_name(docs, "licence_notices")
    return docs.withColumn(found, scan("text")).withColumn(output, F.explode(found)).drop(found)


def licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return licence_notices(docs).select("doc_id", "notice.*")
