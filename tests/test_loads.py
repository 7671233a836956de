"""Loads on small made-up feeds: guards, in-batch rules, lookups and all-or-nothing writes."""

import datetime as dt

import pytest

from feeds import T0, candidate, stored_party, write_feeds
from pollbook.plans import jobs
from pollbook.sources.store import CampaignStore


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def quarantined(store, table):
    return rows(store.table("quarantine").filter(f"table_name = '{table}'"), "record_ref", "reason")


def test_party_guard_ignores_case_and_lowest_filing_wins(spark):
    # Made-up filings for the test.
    feeds = write_feeds(spark, political_party=[stored_party(7, "Alpha")], candidates=[candidate(3, "Noor", "Haddad")],
                        campaign_feed=[(1, "ALPHA ", "Noor", "Haddad", "male", "1971-3-9", T0),
                                       (5, " beta", "Tomas", "Eide", "male", "1959-11-03", T0),
                                       (2, "Beta", "Tomas", "Eide", "male", "1959-11-03", T0),
                                       (2, "Beta", "Tomas", "Eide", "male", "1959-11-03", T0),
                                       (9, "x" * 46, "Tomas", "Eide", "Male", "1959-11-31", T0)])
    store = jobs.new_store(spark, feeds)
    run = jobs.run_loads(store, feeds, jobs.REGISTRATION_TABLES)
    assert rows(run.appended("political_party"), "political_party_id", "name") == [(8, "Beta")]
    assert rows(run.appended("candidates"), "candidates_id", "name", "surname", "date_of_birth") == [
        (4, "Tomas", "Eide", dt.date(1959, 11, 3))]
    assert rows(run.appended("political_campaign"), "political_campaign_id", "political_party_id", "candidates_id") == [
        (1, 7, 3), (2, 8, 4)]
    assert quarantined(store, "political_party") == [(9, "too_long")]
    assert quarantined(store, "candidates") == [(9, "bad_date"), (9, "bad_label")]
    again = jobs.run_loads(store, feeds, jobs.REGISTRATION_TABLES)
    assert all(again.outcomes[t].appended == 0 for t in jobs.REGISTRATION_TABLES)


def test_two_stored_spellings_both_match(spark):
    # Made-up parties stored in two spellings for the test.
    feeds = write_feeds(spark, political_party=[stored_party(1, "Alpha"), stored_party(2, "ALPHA")],
                        candidates=[candidate(1, "Ann", "Lee")],
                        campaign_feed=[(1, "alpha", "ann", "LEE", "female", "1970-01-01", T0)])
    store = jobs.new_store(spark, feeds)
    run = jobs.run_loads(store, feeds, jobs.REGISTRATION_TABLES)
    assert rows(run.appended("political_campaign"), "political_party_id", "candidates_id") == [(1, 1), (2, 1)]
    assert run.outcomes["political_party"].appended == 0


ADDRESSES = [  # made-up dwellings: a shared postcode, a known city, spellings, missing parts
    (11, "Tromso", "Harbour", "T-900", "Quay Lane", "3", "", T0),
    (12, "TROMSO ", "Hilltop", "T-901", "Birch Road", "8", "2", T0),
    (13, "Bodo", "Airfield", "T-900", "Birch Road", "1", "", T0),
    (14, "Bodo", "Mill", "B-10", " birch road", "14", "", T0),
    (15, "Narvik", "  ", "N-1", "Quay Lane", "5", "", T0),
    (16, "Alta", "Canyon", "A-7", "Quay Lane", None, "", T0),
]


def test_address_chain(spark):
    feeds = write_feeds(spark, address_feed=ADDRESSES)
    store = jobs.new_store(spark, feeds)
    run = jobs.run_loads(store, feeds, jobs.ADDRESS_TABLES)
    assert rows(run.appended("street"), "street_name") == [("Birch Road",), ("Quay Lane",)]
    assert rows(run.appended("city"), "city_name") == [("Alta",), ("Bodo",), ("Narvik",), ("Tromso",)]
    names = {r.district_name for r in run.appended("district").collect()}
    assert {"Harbour", "Canyon"} <= names and "Airfield" not in names  # its postcode was taken by Harbour
    assert (13, "key_taken") in quarantined(store, "district")
    assert (16, "null_value") in quarantined(store, "registration_info")


def test_parent_guard_skips_second_district_of_a_city(spark):
    feeds = write_feeds(spark, address_feed=ADDRESSES[:1])
    store = jobs.new_store(spark, feeds)
    jobs.run_loads(store, feeds, jobs.ADDRESS_TABLES)
    later = write_feeds(spark, address_feed=[(20, "tromso", "Riverside", "T-950", "Quay Lane", "3", "4", T0)])
    run = jobs.run_loads(store, later, jobs.ADDRESS_TABLES)
    assert run.outcomes["district"].appended == 0


def test_donations_follow_their_bank_book(spark):
    # Made-up donations: a shared bank book, amounts at the edges, labels in the wrong case.
    feeds = write_feeds(spark, donation_feed=[
        (31, 501, "Ida", "Vik", "individual", "cash", "0.5", T0),
        (32, 501, "IDA ", "vik", "individual", "cash", "1e-19", T0),
        (33, 502, "Ola", "Dahl", "individual", "cash", "8", T0),
        (34, 502, "Per", "Dahl", "individual", "sending money", "9", T0),
        (35, 503, "Nordlys", None, "legal entity", "Cash", "7", T0),
        (36, 501, "Ida", "Vik", "individual", "cash", "-3", T0),
    ])
    store = jobs.new_store(spark, feeds)
    run = jobs.run_loads(store, feeds, jobs.DONATION_TABLES)
    assert rows(run.appended("campaign_donors"), "name", "bank_book_number") == [
        ("Ida", 501), ("Nordlys", 503), ("Ola", 502), ("Per", 502)]
    assert rows(run.appended("finances_campaign_donors"), "amount_of_income") == [(pytest.approx(1e-19),), (0.5,)]
    assert quarantined(store, "finances_campaign_donors") == [(33, "ambiguous"), (34, "ambiguous"), (36, "not_positive")]
    assert quarantined(store, "finances_income") == [(35, "bad_label")]


def test_replay_knows_donors_without_a_surname(spark):
    # A made-up person who gave no surname.
    feeds = write_feeds(spark, donation_feed=[(41, 601, "Runa", None, "individual", "cash", "4", T0)])
    store = jobs.new_store(spark, feeds)
    jobs.run_loads(store, feeds, jobs.DONATION_TABLES)
    again = jobs.run_loads(store, feeds, jobs.DONATION_TABLES)
    assert again.outcomes["campaign_donors"].appended == 0
    assert again.outcomes["finances_campaign_donors"].appended == 1


def test_unknown_shift_kind_is_quarantined(spark):
    # A made-up shift of a kind that no table takes.
    feeds = write_feeds(spark, shift_feed=[
        (51, "canvass", "Ida", "Vik", None, None, None, None, None, "2024-01-01 10:00", "2024-01-01 12:00", T0)])
    store = jobs.new_store(spark, feeds)
    jobs.run_loads(store, feeds, ["elections_campaign_volunteers", "campaign_volunteers_events"])
    assert quarantined(store, "elections_campaign_volunteers") == [(51, "bad_label")]


def test_day_that_stopped_halfway_goes_on(spark):
    # One made-up donation; the first attempt writes two of the twenty tables.
    feeds = write_feeds(spark, donation_feed=[(61, 701, "Liv", "Moe", "individual", "cash", "4", T0)])
    store, day = jobs.new_store(spark, feeds), T0.date().isoformat()
    jobs.run_loads(store, jobs.day_feeds(feeds, day), ["campaign_donors", "finances_income"], day, run_id=f"day-{day}", feed_day=day)
    jobs.load_day(store, feeds, day)
    assert store.table("finances_income").count() == 1 and store.table("finances_campaign_donors").count() == 1
    with pytest.raises(jobs.DayAlreadyLoaded):
        jobs.load_day(store, feeds, day)


def test_events_only_into_an_empty_table(spark):
    # Made-up events: one with a wrong label, one without any value.
    feeds = write_feeds(spark, rally_feed=[
        (71, "offline", 350, 8, 0, "2023-06-17", None, None, None, T0),
        (72, "picnic", 1, 1, 1, "2023-06-18", None, None, None, T0),
        (73, None, None, None, None, None, None, None, None, T0)])
    store = jobs.new_store(spark, feeds)
    first = jobs.run_loads(store, feeds, ["events"])
    assert rows(first.appended("events").fillna(""), "type_of_event") == [("",), ("offline",)]
    assert jobs.run_loads(store, feeds, ["events"]).outcomes["events"].appended == 0


def test_validated_append_is_all_or_nothing(spark):
    feeds = write_feeds(spark, candidates=[candidate(1, "Ann", "Lee")],
                        campaign_feed=[(1, "P", "Bob", "Ray", "male", "1970-1-1", T0),
                                       (2, "P", "Cid", "Roe", "Male", "1970-1-1", T0)])
    store = jobs.new_store(spark, feeds)
    run = jobs.StoreRun(store, jobs.LoadContext(store, feeds), {})
    out = jobs.validated_candidates(run).collect()[0]
    assert (out.violations, out.appended) == (1, 0)
    assert store.table("candidates").count() == 1
    good = write_feeds(spark, candidates=[candidate(1, "Ann", "Lee")],
                       campaign_feed=[(1, "P", "Bob", "Ray", "male", "1970-1-1", T0)])
    run = jobs.StoreRun(store, jobs.LoadContext(store, good), {})
    out = jobs.validated_candidates(run).collect()[0]
    assert (out.violations, out.appended) == (0, 1)


def test_audit_column_keeps_first_date(spark):
    feeds = write_feeds(spark, political_party=[stored_party(1, "Alpha")])
    store = jobs.new_store(spark, feeds, with_audit=False)
    first = {r.table_name: (r.added, r.backfilled_rows) for r in jobs.audit_backfill(store, "2024-05-01").collect()}
    assert first["political_party"] == (True, 1) and first["city"] == (True, 0)
    second = {r.table_name: r.added for r in jobs.audit_backfill(store, "2025-01-01").collect()}
    assert not any(second.values())
    assert rows(store.table("political_party"), "record_ts") == [(dt.date(2024, 5, 1),)]
    store.append("city", spark.createDataFrame([(1, "Oslo")], "city_id long, city_name string"), "2024-06-01")
    assert rows(store.table("city"), "record_ts") == [(dt.date(2024, 6, 1),)]
    spark.sql(f"INSERT INTO {store.name('city')} (city_id, city_name) VALUES (2, 'Moss')")
    assert store.table("city").filter("city_id = 2 AND record_ts >= current_date() - 1").count() == 1


def test_replay_repeats_only_unguarded_incomes(spark):
    feeds = write_feeds(spark, donation_feed=[(1, 5, "Mira", "Solberg", "individual", "cash", "2", T0)],
                        rally_feed=[(1, "online", 1, 1, 1, "2020-04-01", None, None, None, T0)])
    run = jobs.rebuild(spark, feeds)
    again = {r.table_name: r.appended_rows for r in jobs.replay(run).summary().collect()}
    assert again["finances_income"] == 1 and again["finances_campaign_donors"] == 1
    assert sum(again.values()) == 2
    assert run.store.table("finances_income").count() == 2


def test_restarted_run_skips_tables_it_wrote(spark):
    feeds = write_feeds(spark, donation_feed=[(1, 5, "Mira", "Solberg", "individual", "cash", "2", T0)])
    store = jobs.new_store(spark, feeds)
    jobs.run_loads(store, feeds, ["campaign_donors", "finances_income"], run_id="r1")
    resumed = jobs.run_loads(store, feeds, jobs.DONATION_TABLES, run_id="r1")
    assert store.table("finances_income").count() == 1
    assert resumed.outcomes["finances_campaign_donors"].appended == 1


def test_rebuild_drops_only_catalog_entries(spark):
    feeds = write_feeds(spark, political_party=[stored_party(1, "Alpha")])
    store = jobs.new_store(spark, feeds)
    old_file = store.table("political_party").inputFiles()[0]
    again = jobs.new_store(spark, feeds, store=CampaignStore(spark, database=store.database))
    assert again.table("political_party").count() == 1
    assert spark.read.parquet(old_file).count() == 1  # the earlier files are still there
    spark.sql(f"CREATE TABLE `{store.database}`.`someone_elses` (a INT) USING parquet")
    with pytest.raises(ValueError):
        CampaignStore(spark, database=store.database).rebuild()
