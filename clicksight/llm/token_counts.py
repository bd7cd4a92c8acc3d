"""Token counts of whole texts through two tiers of known pre-token lengths.

A byte-level BPE tokenizer encodes each pre-token (a word with its leading
space, a number, a run of punctuation or white space) on its own, so a text's
count is the sum of its pre-tokens' counts. The first tier is a broadcast hash
table of the most frequent pre-tokens, which are those the vocabulary itself
was built from; the vocabulary bounds its size. Pre-tokens outside it are
encoded once per worker and kept in that worker's cache. Pre-tokens are never
shuffled. Texts that hold the string of a special token go to the tokenizer
whole, because such strings are cut out before pre-tokens are formed.
"""

from __future__ import annotations

import os

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE_ENTRIES = 400_000

_counters: dict[int, TokenCounter] = {}


class TokenCounter(dict):
    """Length in tokens of each pre-token: the broadcast tier first, then the tokenizer.

    A full cache is emptied and starts anew; counts do not depend on it.
    """

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__()
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, pre_token: str) -> int:
        n = self.frequent.get(pre_token)
        if n is None:
            n = self.encoded(pre_token)
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[pre_token] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(token in text for token in self.special):
            return self.encoded(text)
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))


def tokenizer_definition(path: str) -> str:
    """The tokenizer file without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def frequent_lengths(definition: str) -> dict[str, int]:
    """Lengths of the pre-tokens that the vocabulary holds as entries."""
    counter = TokenCounter(definition, {})
    entries = (counter.tokenizer.decode([i]) for i in range(counter.tokenizer.get_vocab_size()))
    return {e: counter.encoded(e) for e in entries if e not in counter.special and PRE_TOKENS.fullmatch(e)}


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text, without added special tokens; 0 for null or empty texts."""
    definition = tokenizer_definition(tokenizer_path)
    tables = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        key = hash(tables.value[0])
        if key not in _counters:
            _counters[key] = TokenCounter(*tables.value)
        counter = _counters[key]
        return pa.array((counter.count(t.as_py()) for t in texts), pa.int64())

    return count_tokens(text)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
