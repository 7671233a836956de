"""Declared table rules as distributed checks.

Parquet tables do not enforce keys, references or value rules, so each rule becomes a
query that returns its violations as rows of
``(table_name, constraint_name, row_key, value)``. Row-level rules (not-null, length,
labels, checks) are evaluated together in one projection; key and reference rules join
only the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.model import TableSpec

if TYPE_CHECKING:
    from pollbook.sources.store import CampaignStore

VIOLATION_COLUMNS = ("table_name", "constraint_name", "row_key", "value")


def _row_key(spec: TableSpec) -> Column:
    cols = spec.primary_key or tuple(spec.column_names)
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table_name string, constraint_name string, row_key string, value string")


def row_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Not-null, length, label and check violations, evaluated in one pass."""
    hits: list[Column] = []

    def add(cond: Column, name: str, value: Column) -> None:
        hits.append(F.when(F.coalesce(cond, F.lit(False)),
                           F.struct(F.lit(name).alias("n"), value.cast("string").alias("v"))))

    present = set(df.columns)
    for c in spec.columns:
        if c.name not in present:
            continue
        col = F.col(c.name)
        if c.not_null or c.name in spec.primary_key:
            add(col.isNull(), f"not_null_{c.name}", F.lit(None))
        if c.max_length is not None:
            # Trailing spaces beyond the limit are cut on write, other excess is an error.
            add(F.char_length(F.rtrim(col)) > c.max_length, f"max_length_{c.name}", col)
        if c.labels is not None:
            add(col.isNotNull() & ~col.isin(*c.labels), f"label_{c.name}", col)
    for chk in spec.checks:
        add(~F.expr(chk.sql), chk.name, F.col(chk.column))
    if not hits:
        return _empty(df)
    found = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return (df.select(_row_key(spec).alias("row_key"), found.alias("__hits"))
            .filter(F.size("__hits") > 0)
            .select(F.lit(spec.name).alias("table_name"), F.explode("__hits").alias("h"), "row_key")
            .select("table_name", F.col("h.n").alias("constraint_name"), "row_key",
                    F.col("h.v").alias("value")))


def not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    out = None
    for c in columns:
        part = df.filter(F.col(c).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(f"not_null_{c}").alias("constraint_name"),
            F.lit(None).cast("string").alias("row_key"), F.lit(None).cast("string").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out if out is not None else _empty(df)


def primary_key(df: DataFrame, existing: DataFrame | None, table: str,
                columns: Sequence[str]) -> DataFrame:
    """Key values that are NULL, repeated in the batch, or already stored.

    The stored table is only probed with a semi-join on its key columns; when it is
    bucketed on them, only the batch is shuffled.
    """
    cols = list(columns)
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    keyed = df.select(*cols)
    counts = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    name = (F.when(any_null, F.lit("primary_key_null"))
            .when(F.col("n") > 1, F.lit("primary_key_duplicate")))
    found = (counts.select(F.lit(table).alias("table_name"), name.alias("constraint_name"),
                           key.alias("row_key"), F.col("n").cast("string").alias("value"))
             .filter(F.col("constraint_name").isNotNull()))
    if existing is not None:
        taken = (keyed.filter(~any_null).join(existing.select(*cols), cols, "left_semi")
                 .select(F.lit(table).alias("table_name"), F.lit("primary_key_stored").alias("constraint_name"),
                         key.alias("row_key"), F.lit(None).cast("string").alias("value")))
        found = found.unionByName(taken)
    return found


def unique(df: DataFrame, existing: DataFrame | None, table: str, column: str) -> DataFrame:
    """Case-sensitive repeats of a non-NULL value in the batch or against stored rows."""
    c = F.col(column)
    vals = df.select(column).filter(c.isNotNull())
    dup = (vals.groupBy(column).count().filter(F.col("count") > 1)
           .select(F.lit(table).alias("table_name"), F.lit(f"unique_{column}").alias("constraint_name"),
                   c.alias("row_key"), F.col("count").cast("string").alias("value")))
    if existing is None:
        return dup
    taken = (vals.join(existing.select(column), [column], "left_semi")
             .select(F.lit(table).alias("table_name"), F.lit(f"unique_{column}_stored").alias("constraint_name"),
                     c.alias("row_key"), c.alias("value")))
    return dup.unionByName(taken)


def foreign_key(df: DataFrame, table: str, column: str, parent: DataFrame,
                parent_column: str) -> DataFrame:
    """Non-NULL references with no parent row."""
    refs = df.select(F.col(column).alias("__ref")).filter(F.col("__ref").isNotNull())
    keys = parent.select(F.col(parent_column).alias("__ref"))
    return (refs.join(keys, ["__ref"], "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(f"foreign_key_{column}").alias("constraint_name"),
                    F.col("__ref").cast("string").alias("row_key"),
                    F.col("__ref").cast("string").alias("value")))


def check(df: DataFrame, table: str, name: str, predicate: Column, value: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes, as in SQL CHECK)."""
    return (df.filter(~F.coalesce(predicate, F.lit(True)))
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                    F.lit(None).cast("string").alias("row_key"), value.cast("string").alias("value")))


def max_length(df: DataFrame, table: str, column: str, limit: int) -> DataFrame:
    c = F.col(column)
    return (df.filter(F.char_length(F.rtrim(c)) > limit)
            .select(F.lit(table).alias("table_name"), F.lit(f"max_length_{column}").alias("constraint_name"),
                    F.lit(None).cast("string").alias("row_key"), c.alias("value")))


def labels(df: DataFrame, table: str, column: str, allowed: Sequence[str]) -> DataFrame:
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*allowed))
            .select(F.lit(table).alias("table_name"), F.lit(f"label_{column}").alias("constraint_name"),
                    F.lit(None).cast("string").alias("row_key"), c.alias("value")))


def table_violations(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                     existing: DataFrame | None = None) -> DataFrame:
    """All rules of ``spec`` over ``df``; ``existing`` is the stored table for key rules."""
    out = row_rules(df, spec)
    if spec.primary_key:
        out = out.unionByName(primary_key(df, existing, spec.name, spec.primary_key))
    for col in spec.unique:
        out = out.unionByName(unique(df, existing, spec.name, col))
    for col, (parent, parent_col) in spec.foreign_keys.items():
        if parent in parents:
            out = out.unionByName(foreign_key(df, spec.name, col, parents[parent], parent_col))
    return out


def batch_violations(rows: DataFrame, spec: TableSpec, store: "CampaignStore") -> DataFrame:
    """Violations that appending ``rows`` to the store would cause."""
    parents = {p: store.table(p) for p, _ in spec.foreign_keys.values()}
    existing = store.table(spec.name)
    return table_violations(rows, spec, parents, existing)


def store_violations(store: "CampaignStore") -> DataFrame:
    """Violations of every declared rule over all stored tables."""
    from pollbook.model import AUDIT_COLUMN, LOAD_ORDER, TABLES

    out = None
    for name in LOAD_ORDER:
        spec = TABLES[name]
        df = store.table(name)
        parents = {p: store.table(p) for p, _ in spec.foreign_keys.values()}
        part = table_violations(df, spec, parents, None)
        if spec.audit_not_null and AUDIT_COLUMN in df.columns:
            part = part.unionByName(not_null(df, name, [AUDIT_COLUMN]))
        out = part if out is None else out.unionByName(part)
    return out
