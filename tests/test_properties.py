"""Properties of id assignment and guards over generated batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollbook.operators.guards import missing
from pollbook.operators.keys import assign_ids
from pollbook.sources.store import CampaignStore

refs = st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60, unique=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(refs=refs, parts=st.integers(min_value=1, max_value=12), start=st.integers(min_value=0, max_value=10**6))
def test_ids_follow_the_order_without_gaps_for_any_partitioning(spark, refs, parts, start):
    store = CampaignStore(spark)
    df = spark.createDataFrame([(r,) for r in refs], "ref long").repartition(parts)
    out = sorted((r.ref, r.id) for r in assign_ids(df, "id", ["ref"], start, store.stage, parts).collect())
    assert [i for _, i in out] == list(range(start + 1, start + 1 + len(refs)))
    assert [r for r, _ in out] == sorted(refs)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from("abcde")), max_size=30))
def test_a_guarded_replay_adds_nothing_but_null_keys(spark, keys):
    batch = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "ref long, key string")
    first = missing(batch, spark.createDataFrame([], "key string"), ["key"])
    again = missing(batch, first.select("key"), ["key"])
    assert sorted(r.ref for r in again.collect()) == [i for i, k in enumerate(keys) if k is None]
    assert first.filter(F.col("key").isNotNull()).count() == sum(k is not None for k in keys)
