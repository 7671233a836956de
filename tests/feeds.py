"""Small made-up feeds written as Parquet, for tests of the loads."""

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from pollbook.sources.feeds import FEEDS, STORED_SCHEMAS, Feeds

T0 = dt.datetime(2024, 3, 1, 10, 0)


def write_feeds(spark: SparkSession, **rows) -> Feeds:
    """A feed folder holding the given rows per table (other tables empty)."""
    root = tempfile.mkdtemp(prefix="pollbook-test-feeds-")
    for name in list(FEEDS) + list(STORED_SCHEMAS):
        schema = FEEDS[name].schema if name in FEEDS else STORED_SCHEMAS[name]
        data = [tuple(r) + (None,) * (len(schema) - len(r)) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return Feeds(spark, root)


def stored_party(pid, name):
    return (pid, name, None)


def candidate(cid, name, surname, gender="male", born=dt.date(1980, 1, 1)):
    return (cid, name, surname, gender, born, None)
