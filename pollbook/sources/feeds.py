"""The raw feeds and the two stored reference tables, read with fixed schemas.

Each feed names things by business names and carries a record reference in its first
column. A feed may deliver a record again as an exact copy, so every job first reduces a
feed to its distinct records (one row per reference).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, I, T, D = StringType(), LongType(), IntegerType(), TimestampNTZType(), DateType()


@dataclass(frozen=True)
class FeedSpec:
    name: str
    ref: str
    arrival: str | None
    schema: StructType


FEEDS: dict[str, FeedSpec] = {f.name: f for f in (
    FeedSpec("donation_feed", "donation_ref", "received_at", _schema(
        ("donation_ref", L), ("bank_book_number", L), ("donor_name", S), ("donor_surname", S),
        ("type_of_donor", S), ("type_of_income", S), ("amount_of_income", S), ("received_at", T))),
    FeedSpec("campaign_feed", "filing_ref", "filed_at", _schema(
        ("filing_ref", L), ("party_name", S), ("candidate_name", S), ("candidate_surname", S),
        ("gender", S), ("date_of_birth", S), ("filed_at", T))),
    FeedSpec("address_feed", "address_ref", "received_at", _schema(
        ("address_ref", L), ("city_name", S), ("district_name", S), ("postcode_number", S),
        ("street_name", S), ("building_number", S), ("apartment_number", S), ("received_at", T))),
    FeedSpec("voter_feed", "registration_ref", "received_at", _schema(
        ("registration_ref", L), ("passport_number", L), ("name", S), ("surname", S),
        ("date_of_birth", S), ("gender", S), ("district_name", S), ("street_name", S),
        ("building_number", S), ("apartment_number", S), ("received_at", T))),
    FeedSpec("poll_feed", "poll_ref", "reported_at", _schema(
        ("poll_ref", L), ("district_name", S), ("street_name", S), ("building_number", S),
        ("apartment_number", S), ("voting_date", S), ("number_of_people_who_voted", I),
        ("type_of_votes", S), ("reported_at", T))),
    FeedSpec("turnout_feed", "turnout_ref", "recorded_at", _schema(
        ("turnout_ref", L), ("passport_number", L), ("district_name", S), ("street_name", S),
        ("voting_date", S), ("recorded_at", T))),
    FeedSpec("tally_feed", "tally_ref", "reported_at", _schema(
        ("tally_ref", L), ("party_name", S), ("candidate_name", S), ("candidate_surname", S),
        ("district_name", S), ("street_name", S), ("voting_date", S), ("number_of_votes", I),
        ("reported_at", T))),
    FeedSpec("volunteer_feed", "volunteer_ref", "received_at", _schema(
        ("volunteer_ref", L), ("name", S), ("surname", S), ("date_of_birth", S), ("gender", S),
        ("roles", S), ("phone_number", S), ("party_name", S), ("candidate_name", S),
        ("candidate_surname", S), ("received_at", T))),
    FeedSpec("shift_feed", "shift_ref", "logged_at", _schema(
        ("shift_ref", L), ("shift_kind", S), ("volunteer_name", S), ("volunteer_surname", S),
        ("party_name", S), ("district_name", S), ("street_name", S), ("voting_date", S),
        ("event_date", S), ("start_time", S), ("end_time", S), ("logged_at", T))),
    FeedSpec("rally_feed", "rally_ref", "reported_at", _schema(
        ("rally_ref", L), ("type_of_event", S), ("number_of_spectators", I),
        ("number_of_mentions_on_social_networks", I), ("number_of_mentions_on_television", I),
        ("date_of_events", S), ("party_name", S), ("candidate_name", S),
        ("candidate_surname", S), ("reported_at", T))),
)}

STORED_SCHEMAS: dict[str, StructType] = {
    "political_party": _schema(("political_party_id", L), ("name", S), ("record_ts", D)),
    "candidates": _schema(("candidates_id", L), ("name", S), ("surname", S), ("gender", S),
                          ("date_of_birth", D), ("record_ts", D)),
}


class Feeds:
    """Reads feeds from a folder of Parquet files named ``<feed>.parquet``.

    ``overrides`` replaces a feed by a DataFrame, for example one day's deliveries or a
    micro-batch of a stream.
    """

    def __init__(self, spark: SparkSession, root: str | None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.overrides = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        schema = FEEDS[name].schema if name in FEEDS else STORED_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")

    def records(self, name: str) -> DataFrame:
        """Distinct records of a feed: exact copies (same reference) count once."""
        return self.raw(name).dropDuplicates([FEEDS[name].ref])

    def fingerprint(self) -> object:
        """Changes when a file of the folder is added, removed or rewritten."""
        names = [f"{self.root}/{n}.parquet" for n in (*FEEDS, *STORED_SCHEMAS)]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(names)
        return files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]

    def stored(self, name: str) -> DataFrame:
        return self.raw(name)

    def with_overrides(self, **frames: DataFrame) -> "Feeds":
        merged = dict(self.overrides)
        merged.update(frames)
        return Feeds(self.spark, self.root, merged)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed with its fixed schema."""
    return Feeds(spark, root).raw(name)
