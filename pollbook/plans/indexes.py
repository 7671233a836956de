"""Lookup indexes: stored rows keyed by the business names that feeds use.

Each index is a join path through the model (for example election → address → district
street → district and street) projected to name keys and the id a load needs. They are
plain DataFrames; Spark broadcasts them when their size allows and shuffles otherwise.
Addresses and elections are kept in the store as they are looked up, so that a load joins the
four tables behind them for new rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.functions import name_key
from pollbook.operators.lookups import SEVERAL, left_lookup
from pollbook.sources.store import CampaignStore


def party_index(store: CampaignStore) -> DataFrame:
    return store.table("political_party").select(
        name_key("name").alias("party_key"), "political_party_id")


def candidate_index(store: CampaignStore) -> DataFrame:
    return store.table("candidates").select(
        name_key("name").alias("cand_key"), name_key("surname").alias("cand_surname_key"),
        "candidates_id")


def campaign_index(store: CampaignStore) -> DataFrame:
    """Campaigns with the name keys of their party and candidate."""
    pc = store.table("political_campaign").select("political_campaign_id", "political_party_id",
                                                  "candidates_id")
    return (pc.join(party_index(store), "political_party_id")
            .join(candidate_index(store), "candidates_id")
            .select(F.col("party_key").alias("c_party_key"), F.col("cand_key").alias("c_cand_key"),
                    F.col("cand_surname_key").alias("c_cand_surname_key"), "political_campaign_id"))


def district_street_index(store: CampaignStore) -> DataFrame:
    ds = store.table("district_street").select("district_street_id", "district_id", "street_id")
    d = store.table("district").select("district_id", name_key("district_name").alias("district_key"))
    s = store.table("street").select("street_id", name_key("street_name").alias("street_key"))
    return ds.join(d, "district_id").join(s, "street_id").select(
        "district_key", "street_key", "district_street_id")


def address_index(store: CampaignStore) -> DataFrame:
    """Registered dwellings keyed by district, street, building and apartment."""
    def entries(dwellings: DataFrame) -> DataFrame:
        r = dwellings.select(
            "registration_id", "district_street_id", name_key("building_number").alias("building_key"),
            name_key("apartment_number").alias("apartment_key"))
        return r.join(district_street_index(store), "district_street_id").select(
            "district_key", "street_key", "building_key", "apartment_key", "registration_id")

    return store.index("address_names", "registration_info", entries)


def election_index(store: CampaignStore) -> DataFrame:
    """Elections keyed by the poll that feeds name: district, street and voting date."""
    addresses = address_index(store).select("registration_id", "district_key", "street_key")

    def entries(elections: DataFrame) -> DataFrame:
        e = elections.select("elections_id", F.col("address_id").alias("registration_id"), "voting_date")
        return e.join(addresses, "registration_id").select(
            "district_key", "street_key", "voting_date", "elections_id")

    return store.index("poll_names", "elections", entries)


def volunteer_index(store: CampaignStore, with_party: bool) -> DataFrame:
    v = store.table("campaign_volunteers").select(
        "campaign_volunteers_id", name_key("name").alias("vol_key"),
        name_key("surname").alias("vol_surname_key"), "political_campaign_id")
    if not with_party:
        return v.drop("political_campaign_id")
    pc = store.table("political_campaign").select("political_campaign_id", "political_party_id")
    return (v.join(pc, "political_campaign_id").join(party_index(store), "political_party_id")
            .select("vol_key", "vol_surname_key", "party_key", "campaign_volunteers_id"))


def event_index(store: CampaignStore) -> DataFrame:
    return store.table("events").select(F.col("date_of_events").alias("event_day"), "events_id")


def lookup_campaign(df: DataFrame, campaigns: DataFrame, single: bool = False) -> DataFrame:
    """Adds ``political_campaign_id`` for every campaign that the row's names match.

    A row names a party (``party_key``) and optionally a candidate (``cand_key``,
    ``cand_surname_key``); a candidate name left NULL does not restrict the match. Rows
    with no party name or no match carry NULL. ``single`` keeps one row per row of ``df`` and
    marks it in ``several_matches`` if it names several campaigns.
    """
    if not single:
        return _join_names(df, _by_given_names(campaigns))
    return _first_campaign(df, campaigns).withColumn(SEVERAL, F.col("campaign_matches") > 1).drop("campaign_matches")


def campaign_match_counts(df: DataFrame, campaigns: DataFrame, ref: str) -> DataFrame:
    """Per record, the number of campaigns its names match."""
    return _first_campaign(df, campaigns).select(ref, F.col("campaign_matches").alias("matches"))


# The names that a row gives; a name that it leaves out is empty.
_GIVEN_NAMES = ("__party", "__given", "__cand", "__surname")


def _by_given_names(campaigns: DataFrame) -> DataFrame:
    """Each campaign under all four sets of names that a row may give, so that one plain
    equality join meets only campaigns that agree on every name given."""
    return campaigns.withColumn("__given", F.explode(F.array(*[F.lit(n) for n in range(4)]))).select(
        F.col("c_party_key").alias("__party"), "__given", "political_campaign_id",
        F.when(F.col("__given") % 2 == 1, F.col("c_cand_key")).otherwise("").alias("__cand"),
        F.when(F.col("__given") >= 2, F.col("c_cand_surname_key")).otherwise("").alias("__surname"))


def _join_names(df: DataFrame, listed: DataFrame) -> DataFrame:
    given = (F.when(F.col("cand_key").isNotNull(), 1).otherwise(0)
             + F.when(F.col("cand_surname_key").isNotNull(), 2).otherwise(0))
    rows = df.withColumn("__row_given", given)
    cond = ((rows["party_key"] == listed["__party"]) & (rows["__row_given"] == listed["__given"])
            & (F.coalesce(rows["cand_key"], F.lit("")) == listed["__cand"])
            & (F.coalesce(rows["cand_surname_key"], F.lit("")) == listed["__surname"]))
    return rows.join(listed, cond, "left").drop("__row_given", *_GIVEN_NAMES)


def _first_campaign(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``df`` with the first campaign that each row names and their number, ``campaign_matches``.

    Campaigns are counted by name before the join, so a row that names many costs no more than others.
    """
    listed = _by_given_names(campaigns).groupBy(*_GIVEN_NAMES).agg(
        F.min("political_campaign_id").alias("political_campaign_id"), F.count(F.lit(1)).alias("campaign_matches"))
    return _join_names(df, listed).withColumn("campaign_matches", F.coalesce("campaign_matches", F.lit(0)))


__all__ = [
    "address_index", "campaign_index", "campaign_match_counts", "candidate_index",
    "district_street_index", "election_index", "event_index", "left_lookup", "lookup_campaign",
    "party_index", "volunteer_index",
]
