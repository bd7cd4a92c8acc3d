"""Quality rules kept as a ledger of failure bits.

Every text is measured once. Each rule sets one bit of ``failed_rules`` when a
text breaks it, and the measurements stay beside the bits. A policy is a named
version of the set of rules that count. Changing the policy, or asking what a
rule contributes, then takes bit operations on the ledger and never reads the
texts again.

Null texts have no words and fail ``few_words``. Repeated rows are judged one
by one and alike.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.llm.common import byte_values, free_name

WINDOW = 5
SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words")
MEASURES_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words covered by a window of ``width`` words that occurs more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def measure_text(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
    )


@F.arrow_udf(MEASURES_TYPE)
def measure(texts: pa.Array) -> pa.Array:
    columns = zip(*map(measure_text, byte_values(texts)))
    arrays = [pa.array(column, pa.int64()) for column in columns] or [pa.array([], pa.int64())] * len(MEASURES)
    return pa.StructArray.from_arrays(arrays, list(MEASURES))


def rule_conditions(m: Column) -> dict[str, Column]:
    """Rules in bit order, each with the condition under which a text fails.

    New rules go to the end, so the bits of stored ledgers keep their meaning.
    """
    words = m["n_words"]
    return {
        "few_words": words < 10,
        "repeated_windows": 100 * m["n_repeat_words"] > 20 * words,
        "many_symbols": 10 * m["n_symbols"] > 3 * words,
        "duplicate_lines": 10 * m["n_dup_lines"] > 3 * m["n_lines"],
        "odd_word_length": (m["word_chars"] < 2 * words) | (m["word_chars"] > 20 * words),
        "shouting": 2 * m["n_capital_words"] > words,
    }


@dataclass(frozen=True)
class Policy:
    """A version of the set of rules that reject a text."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        order = list(rule_conditions(F.lit(None)))
        return sum(1 << order.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", (*BASE.rules, "many_symbols", "duplicate_lines", "odd_word_length", "shouting"))


def rejects(policy: Policy, failed_rules: Column) -> Column:
    """True where a text breaks at least one rule of the policy."""
    return failed_rules.bitwiseAND(F.lit(policy.mask())) != 0


def rule_ledger(docs: DataFrame, text: str = "text", measures: str = "measures", failed: str = "failed_rules") -> DataFrame:
    """``docs`` with a struct of measurements and the bits of the rules each text fails."""
    measured = docs.withColumn(measures, measure(F.col(text)))
    bits = [F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(rule_conditions(F.col(measures)).values())]
    return measured.withColumn(failed, sum(bits[1:], bits[0]).cast("long"))


def ablations(ledger: DataFrame, policy: Policy, failed: str = "failed_rules") -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule rejects."""
    counted = F.col(failed).bitwiseAND(F.lit(policy.mask()))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask()).alias("bit")) for r in policy.rules)))
    return (
        ledger.groupBy(counted.alias("bits"))
        .count()
        .select("bits", "count", rules.alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def accepted(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass ``policy``, with their own columns."""
    measures, failed = free_name(docs, "measures"), free_name(docs, "failed_rules")
    ledger = rule_ledger(docs, measures=measures, failed=failed)
    return ledger.where(~rejects(policy, F.col(failed))).drop(measures, failed)


def quality_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the standard policy."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    m, failed = F.col("measures"), F.col("failed_rules")
    return ledger.select(
        "doc_id",
        *(m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        rejects(BASE, failed).alias("base_failed"),
        (~rejects(STANDARD, failed)).alias("kept"),
        "failed_rules",
    )
