"""Alignment of the tokens that two tokenizers give for the same texts.

Both tokenizers cut a text into runs of bytes. A group ends wherever a token of A
and a token of B end at the same byte, so groups are the smallest pieces that both
see alike; the two tokens that end there are linked.

The token ends of many texts form two sorted lists. Merge-path partitioning cuts
their merge into pieces of equal work: a binary search along each diagonal of the
merge grid finds where the path crosses it, so that pieces start anywhere without
a look at the ones before, however long a text is. Each piece finds its common
ends; an end whose two tokens fall on either side of a cut is stitched.

A starts each text with a space, as B does by itself. Both always start a new token
at a space that follows another character, so texts are encoded word by word and each
worker keeps the tokens of the words it has seen.
Null texts, empty texts and texts that either tokenizer does not give back byte by
byte have no tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicksight.llm.common import free_name, saved, struct_type

PIECE_WORK = 1 << 16
TEXTS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 13
CACHED_TOKENS = 1 << 21
B_ID = (1 << 32) - 1
WORD_START = re.compile(r"(?s)(?<=\S) (?=.)")
ENDS_WELL = re.compile(r"(?s).*\S\Z").match
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
FIELDS = ("a_ids", "b_ids", "a_ends", "b_ends")
INTS = T.ArrayType(T.IntegerType())


class ByteLevelTokens:
    """A byte-level tokenizer file: ids of a text that starts with a space, and the bytes of each id."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.values = [bytes(BYTE_OF[c] for c in self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())]

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(" " + text, add_special_tokens=False).ids


class PieceTokens:
    """A sentence-piece model that puts a space before each text, and the bytes of each id."""

    def __init__(self, definition: bytes):
        self.model = SentencePieceProcessor(model_proto=definition)
        self.values = [self.value(i) for i in range(self.model.get_piece_size())]

    def value(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class WordTokens(dict):
    """Number of each word seen, and the tokens of all of them in both tokenizers.

    A word here is a text's part up to the next space that starts tokens; that space
    is left out, because tokenizers add it again.
    """

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        super().__init__()
        self.tokenizers = a, b
        self.lengths = [np.array([len(value) for value in tokens.values]) for tokens in self.tokenizers]
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.starts, self.whole = (array("i"), array("i")), (array("q", [0]), array("q", [0])), array("b")

    def learn(self, words: list[str]) -> None:
        """Encode new words, all at once where possible: joined by spaces they keep their tokens.

        Not so words that end in white space or that a tokenizer does not give back.
        """
        text = " ".join(words)
        ids = [tokens.encode(text) for tokens in self.tokenizers]
        whole = all(b"".join(map(tokens.values.__getitem__, own)) == b" " + text.encode() for tokens, own in zip(self.tokenizers, ids))
        if len(words) > 1 and not (whole and all(map(ENDS_WELL, words))):
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
            return
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        for own, lengths, kept, starts in zip(ids, self.lengths, self.ids, self.starts):
            counts = np.searchsorted(np.cumsum(lengths[own]), ends, side="right") if whole else np.full(len(words), len(own))
            starts.extend((len(kept) + counts).tolist())
            kept.extend(own)
        self.whole.extend([whole] * len(words))
        self.update(zip(words, range(len(self), len(self) + len(words))))

    def tokens(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For A and then B, the ids of all texts and the number of ids of each text."""
        if sum(map(len, self.ids)) > CACHED_TOKENS:
            self.clear()
        split = [WORD_START.split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[i : i + WORDS_AT_ONCE])
        words = [np.fromiter(map(self.__getitem__, own), np.int64, len(own)) for own in split]
        whole = np.array(self.whole, bool)
        words = [own if whole[own].all() else own[:0] for own in words]
        ends, words = np.cumsum([len(own) for own in words]), np.concatenate(words)
        for ids, starts in zip(self.ids, self.starts):
            starts = np.array(starts)
            sizes = (starts[1:] - starts[:-1])[words]
            before = np.append(0, np.cumsum(sizes))
            places = np.arange(before[-1]) + np.repeat(starts[words] - before[:-1], sizes)
            yield np.array(ids, np.int32)[places], np.diff(before[ends], prepend=0)


@cache
def word_tokens(a: str, b: bytes) -> WordTokens:
    """The tokens of the two tokenizer files, once per worker."""
    return WordTokens(ByteLevelTokens(a), PieceTokens(b))


def path_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge path of two sorted arrays crosses every ``work``-th diagonal: items taken of ``a`` and of ``b``.

    Equal values are taken from ``a`` first.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_.copy()
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the values that both sorted arrays hold; neither may hold a value twice."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    cuts = list(zip(*path_cuts(a, b, work)))
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            # The piece before took this end from ``a``, this one takes it from ``b``.
            in_a.append(np.array([a0 - 1]))
            in_b.append(np.array([b0]))
        _, i, j = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        in_a.append(i + a0)
        in_b.append(j + b0)
    return np.concatenate(in_a), np.concatenate(in_b)


def aligned_texts(texts: list[str | None], words: WordTokens) -> pa.Array:
    """For each text the ids of A and B, and how many of each come before every group's end."""
    (a_ids, a_counts), (b_ids, b_counts) = words.tokens(texts)
    ends = common_ends(np.cumsum(words.lengths[0][a_ids]), np.cumsum(words.lengths[1][b_ids]))
    firsts = [np.append(0, np.cumsum(counts)) for counts in (a_counts, b_counts)]
    groups = np.searchsorted(ends[0], firsts[0])
    columns = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids)) for first, ids in zip(firsts, (a_ids, b_ids))]
    for end, first in zip(ends, firsts):
        within = end + 1 - np.repeat(first[:-1], np.diff(groups))
        columns.append(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(within.astype(np.int32))))
    return pa.StructArray.from_arrays(columns, FIELDS)


def with_alignments(docs: DataFrame, a_path: str, b_path: str, name: str, function: Callable[[pa.Array], pa.Array], kind: T.DataType) -> DataFrame:
    """``docs`` with a new column of what ``function`` makes of the alignments of some texts at a time.

    An existing column called ``name`` stays; the new one then gets an underscore in front.
    """
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        definitions = docs.sparkSession.sparkContext.broadcast((a_file.read(), b_file.read()))
    schema = T.StructType([*docs.schema.fields, T.StructField(free_name(docs, name), kind)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(*definitions.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            # Tokens take several times the room of their text, so they leave in small batches.
            cuts = np.unique([0, *np.flatnonzero(np.diff(np.cumsum(sizes) // TEXTS_AT_ONCE)) + 1, len(batch)])
            for start, end in pairwise(cuts.tolist()):
                part = batch.slice(start, end - start)
                found = function(aligned_texts(part["text"].to_pylist(), words))
                yield pa.RecordBatch.from_arrays([*part.columns, found], schema.names)

    return docs.mapInArrow(align, schema)


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``docs`` with the text's ``alignment``: ``a_ids``, ``b_ids``, ``a_ends`` and ``b_ends``.

    Group g holds the ids from ``ends[g - 1]`` up to ``ends[g]`` on both sides.
    """
    return with_alignments(docs, a_path, b_path, "alignment", lambda alignments: alignments, struct_type(**dict.fromkeys(FIELDS, INTS)))


def link_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of linked ids."""
    return a.astype(np.int64) << 32 | b


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, names: np.ndarray) -> bytes:
    """The groups as text: ``a1,a2|b1;a3|b2,b3``. ``names`` holds each id with each mark that may follow it."""
    a_places = np.arange(len(a_ids)) + np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))
    b_places = np.arange(len(b_ids)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
    marks = np.zeros(len(a_ids) + len(b_ids), np.int64)
    marks[a_places], marks[b_places] = 3 * a_ids, 3 * b_ids
    marks[a_places[a_ends - 1]] += 1
    marks[b_places[b_ends - 1]] += 2
    return b"".join(names[marks].tolist())[:-1]


@cache
def marked_names(ids: int) -> np.ndarray:
    return np.array([b"%d%c" % (i, mark) for i in range(ids) for mark in b",|;"], object)


DESCRIPTION = struct_type(n_a=T.LongType(), n_b=T.LongType(), links=T.ArrayType(T.LongType()), groups_sha256=T.StringType())


def described(alignments: pa.Array) -> pa.Array:
    """Numbers of tokens, links and a digest of the groups of each alignment."""
    columns = [(alignments.field(i).values.to_numpy(), alignments.field(i).offsets.to_numpy()) for i in range(len(FIELDS))]
    highest = max((int(values.max(initial=0)) for values, _ in columns[:2]), default=0)
    names = marked_names(1 << highest.bit_length())
    links, digests = [np.zeros(0, np.int64)], []
    for row in range(len(alignments)):
        a_ids, b_ids, a_ends, b_ends = own = [values[offsets[row] : offsets[row + 1]] for values, offsets in columns]
        links.append(link_codes(a_ids[a_ends - 1], b_ids[b_ends - 1]))
        digests.append(sha256(written_groups(*own, names)).hexdigest() if len(a_ids) else "")
    sizes = [pa.array(np.diff(offsets).astype(np.int64)) for _, offsets in columns[:2]]
    linked = pa.ListArray.from_arrays(pa.array(columns[2][1] - columns[2][1][0]), pa.array(np.concatenate(links)))
    return pa.StructArray.from_arrays([*sizes, linked, pa.array(digests, pa.string())], ["n_a", "n_b", "links", "groups_sha256"])


def typical_links(links: DataFrame) -> DataFrame:
    """For each ``row`` of (row, link): how many links are their B id's most frequent one (``n_best``), and the sum of all links' counts.

    Linked tokens end at the same byte, so the shorter one is the end of the longer
    one. A token has no more ends than bytes: the bytes of both vocabularies bound the
    number of different links, whatever the size of the corpus, so their counts are
    broadcast.
    """
    counted = saved(links.groupBy("link").agg(F.count(F.lit(1)).alias("n")), "link-counts")
    b_id = F.col("link").bitwiseAND(F.lit(B_ID))
    highest = counted.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    counts = counted.withColumn("b_id", b_id).join(highest, "b_id").select("link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    return links.join(F.broadcast(counts), "link").groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))


def alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document, how its tokens align and how typical its links are of the whole corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = with_alignments(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), "found", described, DESCRIPTION)
    # Row numbers are stored, so that they stay the same wherever they are read.
    rows = saved(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"), "alignments")
    typical = typical_links(rows.select("row", F.explode("links").alias("link")))
    groups = F.size("links").cast("long")
    counts = rows.select("row", "doc_id", "n_a", "n_b", groups.alias("n_groups"), groups.alias("n_links"), "groups_sha256").join(typical, "row", "left")
    return counts.fillna(0, ["n_best", "count_sum"]).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
