"""Later deliveries, strict lookups, retries and corrections, on small made-up feeds.

Expected rows are worked out by hand from the rules of the loads.
"""

import datetime as dt

import pytest

from feeds import candidate, stored_party, write_feeds
from pollbook.plans import jobs

EARLY, LATE, LATER = dt.datetime(2023, 5, 1, 9), dt.datetime(2024, 2, 1, 9), dt.datetime(2024, 3, 1, 9)
CUTOFF = "2024-01-01"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def by_table(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


# Made-up records: a town with one district before the cutoff, and more of everything after it.
FEEDS = {
    "political_party": [stored_party(1, "Alpha")],
    "candidates": [candidate(1, "Ann", "Lee")],
    "campaign_feed": [(1, "Alpha", "Ann", "Lee", "female", "1980-01-01", EARLY)],
    "address_feed": [
        (1, "Oslo", "Harbour", "H-1", "Quay", "1", "", EARLY),
        (2, "oslo", "Hilltop", "H-2", "Birch", "5", "", LATE),      # second district of a stored city
        (3, "Oslo", "Harbour", "H-1", "quay ", "1", "", LATE),      # stored address, sent again
        (4, "Oslo", "Harbour", "H-1", "Quay", "2", "b", LATE),      # new address on a stored street
        (5, "Oslo", "Harbour", "H-1", "Quay", "2", "B", LATE),      # the same, in other letters
    ],
    "voter_feed": [
        (1, 100, "Ida", "Vik", "1990-01-01", "female", "Harbour", "Quay", "1", "", EARLY),
        (2, 101, "Per", "Vik", "1991-01-01", "male", "Harbour", "Quay", "1", "", LATE),   # a second resident
        (3, 100, "Ida", "Vik", "1990-01-01", "female", "Harbour", "Quay", "2", "b", LATE),  # known passport
        (4, 102, "Ola", "Moe", "1992-01-01", "male", "Hilltop", "Birch", "5", "", EARLY),  # address arrives later
    ],
    "poll_feed": [
        (1, "Harbour", "Quay", "1", "", "2023-04-01", 10, "online", EARLY),
        (2, "Harbour", "Quay", "1", "", "2024-01-15", 12, None, LATE),     # the next poll at the same address
        (3, "Harbour", "Quay", "1", "", "2024-01-15", 13, None, LATE),     # the same poll again
    ],
    "turnout_feed": [
        (1, 100, "Harbour", "Quay", "2023-04-01", EARLY),
        (2, 102, "Harbour", "Quay", "2023-04-01", EARLY),                  # not registered yet
        (3, 101, "Harbour", "Quay", "2024-01-15", LATE),
    ],
    "volunteer_feed": [
        (1, "Liv", "Dahl", "1970-01-01", "female", None, None, "Alpha", None, None, EARLY),
        (2, "Jon", "Dahl", "1971-01-01", "male", None, None, "Alpha", None, None, LATE),
        (3, "LIV", "Dahl", "1970-01-01", "female", None, None, "Alpha", "Ann", "Lee", LATE),  # stored
    ],
    "rally_feed": [
        (1, "online", 1, 2, 3, "2023-04-01", "Alpha", None, None, EARLY),
        (2, "online", 1, 2, 3, "2023-4-1", "Alpha", None, None, LATE),     # stored
        (3, "online", 9, 2, 3, "2023-04-01", "Alpha", None, None, LATE),
        (4, "online", 9, 2, 3, "2023-04-01", "Alpha", None, None, LATE),   # equal to the one before
        (5, None, 9, 2, 3, "2023-04-01", "Alpha", None, None, LATE),       # NULL equals nothing
    ],
}


@pytest.fixture(scope="module")
def later(spark):
    return jobs.load_later(spark, write_feeds(spark, **FEEDS), CUTOFF)


def test_later_deliveries_add_to_stored_parents(later):
    found = by_table(later.summary())
    assert found["district"] == (1, 1) and found["city"] == (1, 0)
    assert found["registration_info"] == (1, 2)
    assert found["people_info"] == (1, 1)
    assert found["elections"] == (1, 1)
    assert found["people_elections"] == (1, 1)
    assert found["campaign_volunteers"] == (1, 1)
    assert found["events"] == (1, 2)
    assert found["events_campaign"] == (1, 2)
    assert found["political_party"] == (1, 0) and found["political_campaign"] == (1, 0)
    store = later.run.store
    assert rows(store.table("district"), "district_name", "city_id") == [("Harbour", 1), ("Hilltop", 1)]
    assert rows(store.table("registration_info"), "building_number", "apartment_number") == [("1", ""), ("2", "b"), ("5", "")]
    assert rows(store.table("elections"), "elections_id", "number_of_people_who_voted") == [(1, 10), (2, 12)]


def test_retry_loads_what_now_finds_its_match(later):
    held = "reason = 'unresolved' AND table_name IN ('people_info', 'people_elections')"
    assert rows(later.run.store.table("quarantine").filter(held), "table_name", "record_ref") == [
        ("people_elections", 2), ("people_info", 4)]
    again = jobs.retry_unresolved(later)
    found = by_table(again.summary())
    assert found["people_info"] == (2, 1) and found["people_elections"] == (2, 1)  # the person, then their vote
    assert sum(n for _, n in found.values()) == 2
    assert again.run.store.table("quarantine").filter(held).isEmpty()
    assert sum(n for _, n in by_table(jobs.retry_unresolved(again).summary()).values()) == 0


def test_retried_donation_keeps_its_income(spark):
    # A made-up donation of an account whose owner is named properly only in a later record.
    feeds = write_feeds(spark, donation_feed=[
        (1, 500, "x" * 21, None, "legal entity", "cash", "7", EARLY),
        (2, 500, "Nordlys", None, "legal entity", "cash", "8", LATE)])
    later = jobs.load_later(spark, feeds, CUTOFF)
    assert by_table(later.summary())["finances_campaign_donors"] == (0, 1)
    again = jobs.retry_unresolved(later)
    assert by_table(again.summary())["finances_campaign_donors"] == (1, 1)
    store = again.run.store
    assert store.table("finances_income").count() == 2
    assert rows(store.table("finances_campaign_donors"), "financial_income_id", "amount_of_income") == [(1, 7.0), (2, 8.0)]


def test_strict_refresh_rejects_ambiguous_names(spark):
    # Made-up records: a party stored in two spellings, a party with two campaigns, two events on one day.
    feeds = write_feeds(
        spark, political_party=[stored_party(1, "Alpha"), stored_party(2, "ALPHA"), stored_party(3, "Beta")],
        candidates=[candidate(1, "Ann", "Lee"), candidate(2, "Bo", "Ray")],
        campaign_feed=[(1, "alpha", "Ann", "Lee", "female", "1980-01-01", EARLY),
                       (2, "Beta", "Ann", "Lee", "female", "1980-01-01", EARLY),
                       (3, "Beta", "Bo", "Ray", "male", "1980-01-01", EARLY)],
        address_feed=FEEDS["address_feed"][:1], poll_feed=FEEDS["poll_feed"][:1],
        tally_feed=[(1, "Beta", None, None, "Harbour", "Quay", "2023-04-01", 5, EARLY),
                    (2, "Beta", "Bo", None, "Harbour", "Quay", "2023-04-01", 6, EARLY),
                    (3, "Beta", None, None, "Nowhere", "Quay", "2023-04-01", 7, EARLY)],
        volunteer_feed=[(1, "Liv", "Dahl", "1970-01-01", "female", None, None, "Beta", None, None, EARLY),
                        (2, "Liv", "Dahl", "1970-01-01", "wrong", None, None, "Beta", "Ann", "Lee", EARLY)],
        rally_feed=[(1, "online", 1, 2, 3, "2023-04-01", "Beta", "Bo", "Ray", EARLY),
                    (2, "online", 1, 2, 3, "2023-04-01", None, None, None, EARLY),
                    (3, "online", 1, 2, 3, "2023-04-02", "Beta", "Bo", "Ray", EARLY)],
        shift_feed=[(1, "canvass", "Liv", "Dahl", "Beta", "Harbour", "Quay", "2023-04-01", None, "2023-04-01 9:00", "2023-04-01 9:30", EARLY)])
    found = by_table(jobs.strict_rebuild(spark, feeds))
    assert found["political_party"] == (3, 0) and found["political_campaign"] == (2, 1)
    assert found["political_campaign_elections"] == (1, 2)   # record 3 is unresolved as well
    assert found["campaign_volunteers"] == (0, 1)
    assert found["events"] == (3, 0) and found["events_campaign"] == (1, 2)
    assert found["elections_campaign_volunteers"] == (0, 0)


@pytest.mark.parametrize("stop_at", ["record_income_origin", "append", "log_load"])
def test_stopped_income_load_gives_each_income_once(spark, monkeypatch, stop_at):
    # Made-up donations; the load stops right after one of its writes and is started again.
    feeds = write_feeds(spark, donation_feed=[(n, n, f"D{n}", None, "legal entity", "cash", "4", EARLY) for n in (1, 2, 3)])
    store = jobs.new_store(spark, feeds)
    write = getattr(store, stop_at)

    def stops(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, stop_at, stops)
    with pytest.raises(RuntimeError):
        jobs.run_loads(store, feeds, ["finances_income"], run_id="r")
    monkeypatch.undo()
    jobs.run_loads(store, feeds, jobs.DONATION_TABLES, run_id="r")
    assert rows(store.table("finances_income"), "finances_income_id") == [(1,), (2,), (3,)]
    assert rows(store.table("finances_campaign_donors"), "financial_income_id") == [(1,), (2,), (3,)]


def test_compaction_keeps_every_row(spark):
    # Made-up cities and incomes that arrive in small deliveries.
    store = jobs.new_store(spark, write_feeds(spark))

    def deliver(n):
        ids = [n * 5 + k for k in range(1, 6)]
        store.append("city", spark.createDataFrame([(i, f"C{i}") for i in ids], "city_id int, city_name string"), f"2024-01-0{n + 1}")
        store.append("finances_income", spark.createDataFrame([(i, "cash") for i in ids], "finances_income_id int, type_of_income string"), f"2024-01-0{n + 1}")

    for n in range(4):
        deliver(n)
    before = {t: rows(store.table(t), "*") for t in ("finances_income", "city")}
    done = by_table(jobs.compact_store(store, 2**20))
    assert done["city"][::2] == (20, 1) and done["street"] == (0, 0, 0)
    count, files, merged = done["finances_income"]
    assert count == 20 and merged < files and merged <= store.buckets
    assert {t: rows(store.table(t), "*") for t in before} == before
    assert by_table(jobs.compact_store(store, 2**20))["finances_income"] == (20, merged, merged)
    deliver(4)
    assert store.table("finances_income").count() == store.table("city").count() == 25
