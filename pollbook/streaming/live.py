"""Running totals while feeds stream in: turnout per poll, and votes per party and election day.

State lies in RocksDB on the executors' disks, not in their memory, since late records must count
and nothing limits how far back they reach. Its changes go to the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollbook.functions import name_key, parse_date
from pollbook.session import settings


def turnout_poll_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: records and distinct voters per poll.

    Every row contributes two facts, its reference and its passport, each tagged with its
    poll. One stateful de-duplication on (poll, kind, value) makes copies and repeated
    voters count once; the aggregation after it only counts. Late rows still count, so no
    watermark limits the state.
    """
    t = stream.select(
        name_key("district_name").alias("district_key"), name_key("street_name").alias("street_key"),
        parse_date("voting_date").alias("voting_date"), "turnout_ref", "passport_number")
    t = t.filter(F.col("district_key").isNotNull() & F.col("street_key").isNotNull()
                 & F.col("voting_date").isNotNull())
    facts = t.select(
        "district_key", "street_key", "voting_date",
        F.explode(F.array(
            F.struct(F.lit("record").alias("kind"), F.col("turnout_ref").alias("value")),
            F.struct(F.lit("voter").alias("kind"), F.col("passport_number").alias("value")),
        )).alias("fact"))
    facts = (facts.select("district_key", "street_key", "voting_date", "fact.kind", "fact.value")
             .filter(F.col("value").isNotNull())
             .dropDuplicates(["district_key", "street_key", "voting_date", "kind", "value"]))
    return facts.groupBy("district_key", "street_key", "voting_date").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "voter").alias("voters"))


def live_turnout_by_poll(spark: SparkSession, stream: DataFrame, output: str,
                         checkpoint: str) -> DataFrame:
    """Drain ``stream`` into running counts and return the totals after the last micro-batch."""
    return _drain(spark, turnout_poll_counts(stream), lambda counts: counts, COUNTS_SCHEMA, output, checkpoint)


def latest_tallies(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: of all tallies that report the same count, the one that holds.

    Tallies with equal names, NULL ones included, and an equal date report the same count. The
    latest replaces the others whatever the order of arrival, so copies change nothing.
    """
    names = ["party_name", "candidate_name", "candidate_surname", "district_name", "street_name"]
    t = stream.select(parse_date("voting_date").alias("voting_date"), *[name_key(c).alias(c) for c in names],
                      F.struct("reported_at", "tally_ref", "number_of_votes").alias("report"))
    known = t.filter("voting_date IS NOT NULL AND party_name IS NOT NULL AND district_name IS NOT NULL AND street_name IS NOT NULL")
    return known.groupBy("voting_date", *names).agg(F.max("report").alias("holds"))


def party_totals(tallies: DataFrame) -> DataFrame:
    """Polls reported and votes counted per election day and party."""
    return tallies.groupBy("voting_date", F.col("party_name").alias("party_key")).agg(
        F.countDistinct("district_name", "street_name").alias("polls"),
        F.coalesce(F.sum("holds.number_of_votes"), F.lit(0)).cast("long").alias("votes"))


def live_results_by_party(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Drain ``stream`` into the election-night board and return it as the last micro-batch left it."""
    return _drain(spark, latest_tallies(stream), party_totals, BOARD_SCHEMA, output, checkpoint)


def _drain(spark: SparkSession, totals: DataFrame, finish: Callable[[DataFrame], DataFrame], schema: str,
           output: str, checkpoint: str) -> DataFrame:
    """Publish ``finish`` of the running ``totals`` after each micro-batch; return the last.

    Each micro-batch appends its complete totals to ``output`` under its batch id; a batch
    id already written (a micro-batch replayed after a restart) is not written again, and
    nothing under ``output`` is ever deleted.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _latest_batch(spark, output):
            return
        (finish(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(output))

    with settings(spark, STATE_STORE):
        query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    latest = _latest_batch(spark, output)
    if latest < 0:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(output).filter(F.col("batch_id") == latest).drop("batch_id")


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BOARD_SCHEMA = "voting_date date, party_key string, polls bigint, votes bigint"
COUNTS_SCHEMA = "district_key string, street_key string, voting_date date, records bigint, voters bigint"


def _latest_batch(spark: SparkSession, output: str) -> int:
    try:
        snapshots = spark.read.parquet(output)
    except AnalysisException:
        return -1
    value = snapshots.select(F.max("batch_id")).first()[0]
    return -1 if value is None else int(value)
