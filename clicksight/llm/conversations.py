"""Repair of damaged conversations by weighted interval parsing.

A conversation is sound if its roles read: an optional system turn, then one or more
pairs of a user and an assistant turn; or nothing at all. Damaged turns are edited
until that holds, at the least cost:

* keep a turn (no cost, 5 more if its text is cut off),
* give it the role user or assistant (1, likewise 5 more if cut off),
* delete it (2); blank turns and turns said before must go,
* insert an empty user or assistant turn anywhere (5).

The grammar is in Chomsky normal form. Its symbols name spans of turns by the first
and last role that the repair gives them, and every rule joins two neighbouring
spans. A cell holds, for one span of turns, the cheapest edits for each symbol: cost
first, then the edits' letters in ASCII order. Cells of single turns are closed under
insertion, and longer spans are combined from shorter ones by length. Joining is
associative and the cheapest edits of two parts make the cheapest of the whole, so
one cut per span gives the same cell as all of them.

Turns are taken in the order of ``turn``, nulls first, then role and a digest of the
text. A conversation may hold any share of all turns: its turns are parsed in pieces
that Spark deals out by range, and only the cells of pieces meet.

Null texts are blank. Null roles count as one space, which is no role of a sound
conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksight.llm.common import WORD, arrow_schema, in_batches, row_values, saved

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5
FOLLOWS = {"su", "ua", "au"}
SOUND = ("", "ua", "sa")
ORDER = ["conv_id", "turn", "role", "text_id"]
SHORT = 16
ROLE_OF = {"u": "user", "a": "assistant"}

# For each symbol, the cheapest (cost, edits). A symbol is the first and last role of a span; "" is a span without turns.
Cell = dict[str, tuple[int, str]]
INSERTIONS: Cell = {"uu": (COST[INSERT], INSERT), "aa": (COST[INSERT], INSERT)}


def joined(left: Cell, right: Cell) -> Cell:
    """All spans that a span of ``left`` and the next one of ``right`` make."""
    cell: Cell = {}
    for a, (a_cost, a_edits) in left.items():
        for b, (b_cost, b_edits) in right.items():
            if a and b and a[1] + b[0] not in FOLLOWS:
                continue
            symbol = a[0] + b[1] if a and b else a or b
            made = (a_cost + b_cost, a_edits + b_edits)
            cell[symbol] = min(cell.get(symbol, made), made)
    return cell


def cheapest(*cells: Cell) -> Cell:
    return {symbol: min(cell[symbol] for cell in cells if symbol in cell) for symbol in sorted(set().union(*cells))}


def turn_cell(letter: str) -> Cell:
    """Cell of one turn: its role's initial, in upper case if the text is cut off; ``-`` if it must go."""
    cell: Cell = {"": (COST[DELETE], DELETE)}
    if letter != "-":
        more, role = CUT_OFF * letter.isupper(), letter.lower()
        for new in "ua":
            cell[new + new] = (COST[RELABEL] + more, RELABEL)
        if role in "sua":
            cell[role + role] = (COST[KEEP] + more, KEEP)
    while (closed := cheapest(cell, joined(INSERTIONS, cell), joined(cell, INSERTIONS))) != cell:
        cell = closed
    return cell


def whole_cell(cells: list[Cell]) -> Cell:
    """Cell of all neighbouring spans in ``cells``, combined bottom-up by span length."""
    while len(cells) > 1:
        cells = [joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=1 << 14)
def short_cell(letters: str) -> Cell:
    """Cell of a short span; most conversations share theirs with many others."""
    return whole_cell([turn_cell(letter) for letter in letters])


def span_cell(letters: str) -> Cell:
    return whole_cell([short_cell(letters[i : i + SHORT]) for i in range(0, len(letters), SHORT)])


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; null roles and texts become one space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.unhex(F.md5(text)).alias("text_id"), text.alias("text"))


def judged(turns: DataFrame) -> DataFrame:
    """One row per different turn: its ``copies``, and whether it is ``blank``, ``truncated`` or said before (``late``)."""
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = in_order(turns).select(*ORDER, (~F.col("text").rlike(WORD)).alias("blank"), (~ending.isin(".", "!", "?")).alias("truncated"))
    rows = rows.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("copies"), F.first("blank").alias("blank"), F.first("truncated").alias("truncated"))
    # Structs compare equal where both hold null. Nulls come first in the order of turns, as false does.
    rows = rows.withColumns({"said": F.struct("conv_id", "role", "text_id"), "at": F.struct(F.col("turn").isNotNull(), "turn")})
    again = rows.groupBy("said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(again, "said", "left").select(*ORDER, "copies", "blank", "truncated", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("late"))


def parsed_piece(turns: list[tuple]) -> tuple:
    """Counts, ends and cell of neighbouring turns (turn, role's initial, copies, blank, truncated, late) of one conversation."""
    letters, blanks, duplicates, truncations, illegal = [], 0, 0, 0, 0
    for place, (_, role, copies, blank, truncated, late) in enumerate(turns):
        if blank:
            blanks += copies
        else:
            duplicates += copies - 1 + late
            truncations += truncated and not late
        illegal += copies - 1 + (place > 0 and turns[place - 1][1] + role not in FOLLOWS)
        letter = role if role in {"s", "u", "a"} else "x"
        letters.append(("-" if blank or late else letter.upper() if truncated else letter) + "-" * (copies - 1))
    known = [turn for turn, *_ in turns if turn is not None]
    cell = span_cell("".join(letters))
    return (
        (blanks, duplicates, truncations, illegal),
        (len(set(known)), min(known, default=None), max(known, default=None)),
        (turns[0][1], turns[-1][1]),
        [(symbol, *best) for symbol, best in cell.items()],
    )


def combined_pieces(pieces: list[tuple]) -> tuple:
    """Gaps, counts of faults, cost and edits of a conversation from its pieces in order."""
    counts = [sum(column) for column in zip(*(piece[0].values() for piece in pieces))]
    counts[3] += sum(a[2]["last"] + b[2]["first"] not in FOLLOWS for a, b in zip(pieces, pieces[1:]))
    known = [piece[1] for piece in pieces if piece[1]["n"]]
    # Turns with one number may fall into two neighbouring pieces.
    numbers = sum(k["n"] for k in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
    gaps = known[-1]["high"] - known[0]["low"] + 1 - numbers if known else 0
    cell = whole_cell([{entry["symbol"]: (entry["cost"], entry["edits"]) for entry in piece[3]} for piece in pieces])
    return (gaps, *counts, *min(cell[symbol] for symbol in SOUND if symbol in cell))


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of its repair and the edits: a letter for each turn and insertion (``audit``).

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    piece = (
        f"conv_id {id_type}, place int, counts struct<blank:bigint, duplicate:bigint, truncated:bigint, illegal:bigint>, "
        "numbers struct<n:bigint, low:bigint, high:bigint>, roles struct<first:string, last:string>, "
        "cell array<struct<symbol:string, cost:bigint, edits:string>>"
    )
    report = f"conv_id {id_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    piece_batch, report_batch = (arrow_schema(turns.sparkSession, schema) for schema in (piece, report))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = groupby(row_values(batches), itemgetter(0, 1))
        return in_batches(((*key, *parsed_piece([row[2:] for row in rows])) for key, rows in own), piece_batch)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = groupby(row_values(batches), itemgetter(0))
        return in_batches(((key, *combined_pieces([row[2:] for row in rows])) for key, rows in own), report_batch)

    rows = judged(turns).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    rows = rows.select("conv_id", F.spark_partition_id().alias("place"), "turn", F.substring("role", 1, 1).alias("role"), "copies", "blank", "truncated", "late")
    return rows.mapInArrow(parse, piece).repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(combine, report)


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns that remain after the edits in ``found`` (see ``repairs``), numbered from 0.

    Rows come in order, each conversation in one partition. They stream through it, so
    a long conversation takes no more memory than a short one but for its edits.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn bigint, role string, text string"
    batch = arrow_schema(turns.sparkSession, schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
            # The first row of each conversation holds its edits.
            conv_id, _, _, edits = next(rows)
            before, place = "", 0
            for letter in edits:
                _, _, role, text = next(rows) if letter != INSERT else (None, None, None, "")
                if letter == DELETE:
                    continue
                if letter != KEEP:
                    role = ROLE_OF["a" if before == "u" else "u"]
                yield conv_id, place, role, text
                before, place = role[0], place + 1

        return in_batches((row for _, rows in groupby(row_values(batches), itemgetter(0)) for row in edited(rows)), batch)

    rows = in_order(turns).withColumn("part", F.lit(1))
    edits = found.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("part"))
    both = rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "part", *ORDER[1:]).select("conv_id", "part", "role", "text").mapInArrow(edit, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """``repairs`` with a digest of each repaired conversation: its ``role:text`` lines, joined by line feeds."""
    found = saved(repairs(turns), "conversation-repairs")
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    batch = arrow_schema(turns.sparkSession, schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(row_values(batches), itemgetter(0)):
                value = sha256()
                for _, turn, role, text in rows:
                    value.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
                yield conv_id, value.hexdigest()

        return in_batches(digests(), batch)

    # No shuffle comes between, so each conversation's turns are still together and in order.
    digests = repaired(turns, found).mapInArrow(digest, schema)
    rows = found.alias("found").join(digests, found["conv_id"].eqNullSafe(digests["conv_id"]), "left")
    return rows.select("found.*", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
