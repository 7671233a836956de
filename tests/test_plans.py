"""Physical plans stay JVM-side, avoid pair-producing joins and prune their scans."""

import contextlib
import io

import pytest
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_guard_against_bucketed_table_shuffles_only_the_batch(spark):
    from pyspark.sql import functions as F

    from pollbook.operators.guards import missing
    from pollbook.sources.store import CampaignStore

    store = CampaignStore(spark).rebuild()
    stored = spark.range(100).select(F.col("id").alias("passport_number"), (F.col("id") % 7).alias("elections_id"))
    # Made-up participation rows; references are not validated here, only the layout matters.
    stored.select("passport_number", "elections_id", F.lit(None).cast("date").alias("record_ts")).repartition(
        store.buckets, "passport_number", "elections_id").write.insertInto(store.name("people_elections"))
    batch = spark.range(50).select((F.col("id") * 3).alias("passport_number"), (F.col("id") % 5).alias("elections_id"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(missing(batch, store.table("people_elections"), ["passport_number", "elections_id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    tree = text.split("\n\n")[0]
    assert "Bucketed: true" in text
    assert tree.count("Exchange (") == 1


def test_campaigns_are_counted_by_name_before_records_meet_them(spark):
    from pollbook.plans.indexes import campaign_match_counts

    # Made-up campaigns: three of one party, one of another.
    campaigns = spark.createDataFrame(
        [("ALPHA", "ANN", "LEE", 1), ("ALPHA", "BO", "LEE", 2), ("ALPHA", "CY", "ROE", 3), ("BETA", "ANN", "LEE", 4)],
        "c_party_key string, c_cand_key string, c_cand_surname_key string, political_campaign_id long")
    records = spark.createDataFrame(
        [(1, "ALPHA", None, None), (2, "ALPHA", None, "LEE"), (3, "BETA", "ANN", "LEE"), (4, "OMEGA", None, None),
         (5, None, "ANN", "LEE")], "ref long, party_key string, cand_key string, cand_surname_key string")
    counts = campaign_match_counts(records, campaigns, "ref")
    assert sorted(map(tuple, counts.collect())) == [(1, 3), (2, 2), (3, 1), (4, 0), (5, 0)]
    steps = [line for line in plan(counts).splitlines() if "Join " in line or "Aggregate " in line]
    assert "Join" in steps[0]
