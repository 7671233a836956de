"""A store that grows by many appends: ids, name lookups and guards read little of what is stored.

All records are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeds import candidate, stored_party, write_feeds
from pollbook.functions import name_key
from pollbook.operators.guards import missing
from pollbook.plans import indexes as ix
from pollbook.plans import jobs
from pollbook.plans.loads import LoadRules
from pollbook.sources.store import CampaignStore
from test_plans import plan

DAY = dt.datetime(2024, 2, 1, 9)


def delivery(spark, n):
    """The n-th delivery: a district of its own, an address there, and a poll at it."""
    street = "Quay" if n % 2 else "Birch"
    return write_feeds(
        spark, political_party=[stored_party(1, "Alpha")], candidates=[candidate(1, "Ann", "Lee")],
        address_feed=[(n, "Oslo", f"District {n}", f"D-{n}", street, "1", "", DAY)],
        poll_feed=[(n, f"district {n} ", street.upper(), "1", "", f"2024-01-{n:02}", 10, None, DAY)])


TABLES = [*jobs.ADDRESS_TABLES, "elections"]


@pytest.fixture(scope="module")
def grown(spark):
    store = jobs.intake(spark, delivery(spark, 1), TABLES).store
    for n in (2, 3):
        # A new object each time, as after a restart: nothing is kept in memory.
        store = CampaignStore(spark, store.location + f"/restart-{n}", store.database, store.buckets)
        jobs.run_loads(store, delivery(spark, n), TABLES, rules=LoadRules(by_row=True))
    return store


def test_ids_go_on_without_gaps_after_restarts(grown):
    for table, serial in (("district", "district_id"), ("registration_info", "registration_id"),
                          ("elections", "elections_id")):
        assert sorted(r[0] for r in grown.table(table).select(serial).collect()) == [1, 2, 3]
        assert grown.max_id(table) == 3
    assert [r[0] for r in grown.table("city").select("city_id").collect()] == [1]


def test_last_id_counts_rows_whose_append_was_not_noted(spark):
    store = CampaignStore(spark).rebuild()
    assert store.max_id("street") == 0
    store.append("street", spark.createDataFrame([(1, "Quay"), (2, "Birch")], "street_id long, street_name string"), None)
    # A run that stops right after its rows are written.
    spark.createDataFrame([(3, "Mill", None)], "a long, b string, c date").write.insertInto(store.name("street"))
    assert store.max_id("street") == 3
    copy = CampaignStore(spark).copy_from(store)
    assert copy.max_id("street") == 3


def test_kept_lookups_equal_the_full_join(grown):
    places = ix.district_street_index(grown)
    dwellings = grown.table("registration_info").join(places, "district_street_id").select(
        "district_key", "street_key", name_key("building_number"), name_key("apartment_number"), "registration_id")
    assert sorted(ix.address_index(grown).collect()) == sorted(dwellings.collect())
    polls = (grown.table("elections").withColumnRenamed("address_id", "registration_id")
             .join(grown.table("registration_info"), "registration_id").join(places, "district_street_id")
             .select("district_key", "street_key", "voting_date", "elections_id"))
    assert sorted(ix.election_index(grown).collect()) == sorted(polls.collect())
    assert polls.count() == 3


def test_kept_lookup_takes_apart_new_rows_only(grown):
    ix.election_index(grown)
    parts = grown.spark.sql(f"SHOW PARTITIONS {grown.name('address_names')}").count()
    assert parts == 3
    built = []

    def entries(rows):
        built.append(rows.count())
        return rows.select("elections_id")

    assert grown.index("poll_ids", "elections", entries).count() == 3
    assert grown.index("poll_ids", "elections", entries).count() == 3
    assert built[-1] == 3 and len(built) == 2   # once for the columns, once for the rows


def test_small_batch_meets_only_stored_rows_with_its_keys(spark, tmp_path):
    spark.range(20_000).select("id", (F.col("id") % 97).cast("string").alias("name")).write.parquet(str(tmp_path / "stored"))
    spark.createDataFrame([(5, "5"), (6, "x"), (7, None)], "id long, name string").write.parquet(str(tmp_path / "batch"))
    stored, batch = (spark.read.parquet(str(tmp_path / n)) for n in ("stored", "batch"))
    for null_safe in ((), ("name",)):
        got = missing(batch, stored, ["id", "name"], null_safe, prune=True)
        assert sorted(r.id for r in got.collect()) == [6, 7]
    tree = plan(missing(batch, stored, ["id", "name"], prune=True)).split("\n\n")[0]
    # The stored keys are reduced by the broadcast batch before they are grouped and shuffled.
    assert "LeftSemi" in tree
    assert tree.index("HashAggregate") < tree.index("LeftSemi")


def test_pruned_guard_lets_nulls_equal_each_other_on_request(spark):
    batch = spark.createDataFrame([(1, "A", None), (2, "B", None)], "ref long, name string, surname string")
    stored = spark.createDataFrame([("A", None), ("B", "x")], "name string, surname string")
    keys = ["name", "surname"]
    assert sorted(r.ref for r in missing(batch, stored, keys, prune=True).collect()) == [1, 2]
    assert [r.ref for r in missing(batch, stored, keys, ["surname"], prune=True).collect()] == [2]
