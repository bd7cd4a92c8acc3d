"""Helpers shared by the text operators.

A *word* is a run of characters other than space and the control characters
tab to carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these
characters, so operators that work in Python take the text as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksight.session import new_output_dir

WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Cuts the lineage, survives lost executors and gives the planner the
    table's size, so that it broadcasts small tables only.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_values(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def n_words(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(docs: DataFrame) -> Column:
    """Identifies a row by ``doc_id`` and a hash of its text.

    Structs compare equal when both hold null in a field, so rows without an id
    join and group like all others. Only fully repeated rows share a key.
    """
    return F.struct(docs["doc_id"], F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_hash"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def struct_type(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow form of a table schema, for functions that return record batches."""
    return spark.createDataFrame([], schema).toArrow().schema


def row_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches. A struct may be given as a tuple of its fields."""

    def column(values: tuple, kind: pa.DataType) -> pa.Array:
        if pa.types.is_struct(kind):
            fields = list(zip(*values)) or [()] * kind.num_fields
            return pa.StructArray.from_arrays([column(v, f.type) for v, f in zip(fields, kind)], fields=list(kind))
        if pa.types.is_list(kind) and pa.types.is_struct(kind.value_type):
            offsets = list(accumulate(map(len, values), initial=0))
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), column(tuple(chain.from_iterable(values)), kind.value_type))
        return pa.array(values, kind)

    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([column(v, f.type) for v, f in zip(zip(*some), schema)], schema=schema)
