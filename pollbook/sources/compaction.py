"""Merges the small files that repeated appends leave in stored tables.

A table is copied into few files in a new folder, to which it then points. Until then readers use
the old files, so a stopped run leaves every table complete. The old files stay where they are, as
a running query may still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollbook.model import TABLES
from pollbook.sources.store import CampaignStore


# By default Spark splits the files of a bucket over tasks if no join needs them together.
WHOLE_BUCKETS = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


def data_files(store: CampaignStore, table: str) -> DataFrame:
    """(bucket, length) of each data file of a table; ``bucket`` is 0 in a table without buckets."""
    paths = store.table(table).inputFiles()
    if not paths:
        return store.spark.createDataFrame([], "bucket int, length bigint")
    bucket = F.regexp_extract("path", r"_(\d+)(?:\.[^/]*)?$", 1).cast("int") if TABLES[table].buckets_on else F.lit(0)
    return store.spark.read.format("binaryFile").load(paths).select(bucket.alias("bucket"), "length")


def _contents(rows: DataFrame) -> tuple:
    """Number of rows and a checksum that doesn't depend on their order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def compact(store: CampaignStore, table: str, target_bytes: int) -> tuple[int, int, int]:
    """Merge files until no two of a bucket fit into one of ``target_bytes``.

    Returns the table's rows and its data files before and after. A table without such files is
    left alone. A bucket becomes one file, since each task of a later join reads a whole bucket.
    Run it under ``WHOLE_BUCKETS``, so that a task reads and writes one bucket and nothing is shuffled.
    """
    files = data_files(store, table)
    sizes = files.groupBy("bucket").agg(F.sort_array(F.collect_list("length")).alias("sizes"))
    fits = F.count_if((F.size("sizes") > 1) & (F.get("sizes", F.lit(0)) + F.get("sizes", F.lit(1)) <= target_bytes))
    before, total, mergeable = sizes.agg(
        F.coalesce(F.sum(F.size("sizes")), F.lit(0)), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), fits).first()
    old = store.table(table)
    if not mergeable:
        return old.count(), before, before
    copy = f"{table}_{uuid.uuid4().hex[:8]}"
    path = store.create_like(table, copy)
    bucketed = bool(TABLES[table].buckets_on)
    store.fill(copy, old if bucketed else old.repartition(min(before, max(total // target_bytes, 1))))
    held, copied = _contents(old), _contents(store.table(copy))
    if held != copied:
        raise RuntimeError(f"{table}: the copy has {copied[0]} rows and should have {held[0]}, or they differ; the table is unchanged")
    store.point_to(table, path)
    store.spark.sql(f"DROP TABLE {store.name(copy)}")  # the files are now those of the table
    return held[0], before, data_files(store, table).count()
