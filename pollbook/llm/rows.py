"""Small helpers that the text operators share."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_id(column: str = "doc_id") -> Column:
    """The id for joins and for order: rows without one come last and are told apart by text_hash."""
    return F.coalesce(F.col(column).cast("long"), F.lit(2**63 - 1))


def text_hash(column: str = "text") -> Column:
    """Tells apart rows that share an id but not their text. Equal rows stay equal."""
    return F.xxhash64(whole_text(column))


def literal_rows(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A small fixed table (a model's weights, say) as a literal in the plan."""
    data = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(data))


def literal_array(values: Sequence[float | str], kind: str = "double") -> Column:
    """A constant array that Spark folds once and reads by index."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{kind}>")
