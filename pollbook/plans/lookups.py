"""How well feed names resolve against a loaded store.

For every lookup that a load performs, each distinct feed record gets the number of stored
rows its names match, under the load's own matching rules. Records matching nothing are
*unresolved* (they load nothing and should be fixed and sent again); records matching
several rows are *ambiguous* (a load would multiply them). Match counts come from indexes
reduced to one row per key, so no record fans out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollbook.functions import clean, name_key, parse_date
from pollbook.operators.lookups import left_lookup
from pollbook.plans import indexes as ix
from pollbook.sources.feeds import FEEDS, Feeds
from pollbook.sources.store import CampaignStore


def _counts(records: DataFrame, index: DataFrame, keys: Sequence[str], feed: str,
            lookup: str) -> DataFrame:
    per_key = index.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    out = left_lookup(records, per_key, list(keys))
    return out.select(F.lit(feed).alias("feed"), "record_ref", F.lit(lookup).alias("lookup"),
                      F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"))


def _records(feeds: Feeds, feed: str, *cols) -> DataFrame:
    ref = FEEDS[feed].ref
    return (feeds.raw(feed).dropDuplicates([ref])
            .select(F.col(ref).alias("record_ref"), *cols))


def _shifts(feeds: Feeds, kind: str, *cols) -> DataFrame:
    s = feeds.raw("shift_feed").filter(clean("shift_kind") == kind).dropDuplicates(["shift_ref"])
    return s.select(F.col("shift_ref").alias("record_ref"), *cols)


def _campaign_counts(records: DataFrame, campaigns: DataFrame, feed: str) -> DataFrame:
    counts = ix.campaign_match_counts(records, campaigns, "record_ref")
    return counts.select(F.lit(feed).alias("feed"), "record_ref", F.lit("campaign").alias("lookup"),
                         F.col("matches").cast("long"))


def lookup_matches(store: CampaignStore, feeds: Feeds) -> DataFrame:
    """(feed, record_ref, lookup, matches) for every lookup of every distinct record."""
    poll = [name_key("district_name").alias("district_key"),
            name_key("street_name").alias("street_key"),
            parse_date("voting_date").alias("voting_date")]
    party = [name_key("party_name").alias("party_key"), name_key("candidate_name").alias("cand_key"),
             name_key("candidate_surname").alias("cand_surname_key")]
    address = [name_key("district_name").alias("district_key"),
               name_key("street_name").alias("street_key"),
               name_key("building_number").alias("building_key"),
               name_key("apartment_number").alias("apartment_key")]
    addr_keys = ["district_key", "street_key", "building_key", "apartment_key"]
    poll_keys = ["district_key", "street_key", "voting_date"]
    elections = ix.election_index(store)
    campaigns = ix.campaign_index(store)
    parts: list[DataFrame] = []

    donors = store.table("campaign_donors").select("bank_book_number")
    parts.append(_counts(_records(feeds, "donation_feed", "bank_book_number"), donors,
                         ["bank_book_number"], "donation_feed", "donor"))

    filings = _records(feeds, "campaign_feed", *party)
    parts.append(_counts(filings, ix.party_index(store), ["party_key"], "campaign_feed", "party"))
    parts.append(_counts(filings, ix.candidate_index(store), ["cand_key", "cand_surname_key"],
                         "campaign_feed", "candidate"))
    for feed in ("tally_feed", "volunteer_feed", "rally_feed"):
        parts.append(_campaign_counts(_records(feeds, feed, *party), campaigns, feed))

    addr = _records(feeds, "address_feed", name_key("city_name").alias("city_key"),
                    name_key("district_name").alias("district_key"),
                    name_key("street_name").alias("street_key"))
    cities = store.table("city").select(name_key("city_name").alias("city_key"))
    districts = store.table("district").select(name_key("district_name").alias("district_key"))
    streets = store.table("street").select(name_key("street_name").alias("street_key"))
    parts.append(_counts(addr, cities, ["city_key"], "address_feed", "city"))
    parts.append(_counts(addr, districts, ["district_key"], "address_feed", "district"))
    parts.append(_counts(addr, streets, ["street_key"], "address_feed", "street"))
    parts.append(_counts(addr, ix.district_street_index(store), ["district_key", "street_key"],
                         "address_feed", "district_street"))

    addresses = ix.address_index(store)
    for feed in ("voter_feed", "poll_feed"):
        parts.append(_counts(_records(feeds, feed, *address), addresses, addr_keys, feed, "address"))

    turnout = _records(feeds, "turnout_feed", "passport_number", *poll)
    people = store.table("people_info").select("passport_number")
    parts.append(_counts(turnout, people, ["passport_number"], "turnout_feed", "voter"))
    parts.append(_counts(turnout, elections, poll_keys, "turnout_feed", "election"))
    parts.append(_counts(_records(feeds, "tally_feed", *poll), elections, poll_keys,
                         "tally_feed", "election"))

    vol = [name_key("volunteer_name").alias("vol_key"),
           name_key("volunteer_surname").alias("vol_surname_key")]
    on_duty = _shifts(feeds, "election", *vol, name_key("party_name").alias("party_key"), *poll)
    parts.append(_counts(on_duty, elections, poll_keys, "shift_feed", "election"))
    parts.append(_counts(on_duty, ix.volunteer_index(store, with_party=True),
                         ["vol_key", "vol_surname_key", "party_key"], "shift_feed", "volunteer"))
    at_event = _shifts(feeds, "event", *vol, parse_date("event_date").alias("event_day"))
    parts.append(_counts(at_event, ix.volunteer_index(store, with_party=False),
                         ["vol_key", "vol_surname_key"], "shift_feed", "volunteer"))
    events = ix.event_index(store)
    parts.append(_counts(at_event, events, ["event_day"], "shift_feed", "event"))
    rallies = _records(feeds, "rally_feed", parse_date("date_of_events").alias("event_day"))
    parts.append(_counts(rallies, events, ["event_day"], "rally_feed", "event"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unresolved_lookups(store: CampaignStore, feeds: Feeds) -> DataFrame:
    return (lookup_matches(store, feeds).filter(F.col("matches") == 0)
            .select("feed", "record_ref", "lookup"))


def ambiguous_lookups(store: CampaignStore, feeds: Feeds) -> DataFrame:
    return lookup_matches(store, feeds).filter(F.col("matches") > 1)
