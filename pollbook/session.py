"""Session helpers: where jobs keep the tables and intermediate results they write.

All written state lives under the shared folder that the cluster names in
``spark.checkpoint.dir``, so it survives the loss of an executor. Only when that setting is
absent (a local run) does the library pick a fresh local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="pollbook-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_folder(spark: SparkSession) -> None:
    """Make sure that ``DataFrame.checkpoint()`` has a folder, the shared one where it is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root, unique to one run."""
    return f"{shared_root(spark)}/pollbook/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the queries started inside the ``with`` block."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def local_session(cores: int = 8, app: str = "pollbook") -> SparkSession:
    """A local session configured as the jobs expect (tests and command-line runs)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    shared_root(spark)
    return spark
