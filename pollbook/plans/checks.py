"""Rule checks over the raw feeds, before anything is loaded.

Each check lists the feed values that would break a rule of the model column they fill.
Per feed the violating rows are selected first (a narrow filter), copies are removed
among those few rows, and one output row is produced per record and failing column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.functions import amount_as_float, clean, is_positive, name_key, parse_date, text_length
from pollbook.model import DONOR_TYPES, EARLIEST_VOTING_DATE, EVENT_TYPES, GENDERS, INCOME_TYPES, VOTE_TYPES
from pollbook.plans.reports import known_party_keys
from pollbook.sources.feeds import FEEDS, Feeds

# Feed columns that fill NOT NULL model columns.
REQUIRED: dict[str, tuple[str, ...]] = {
    "donation_feed": ("bank_book_number", "donor_name", "type_of_donor", "type_of_income",
                      "amount_of_income"),
    "campaign_feed": ("party_name", "candidate_name", "candidate_surname", "gender", "date_of_birth"),
    "address_feed": ("city_name", "district_name", "postcode_number", "street_name",
                     "building_number", "apartment_number"),
    "voter_feed": ("passport_number", "name", "surname", "date_of_birth", "gender"),
    "poll_feed": ("voting_date", "number_of_people_who_voted"),
    "volunteer_feed": ("name", "surname", "date_of_birth", "gender"),
    "shift_feed": ("start_time", "end_time"),
}

# Length limits, in characters, of the model columns that feed columns fill.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "donation_feed": {"donor_name": 20, "donor_surname": 20},
    "campaign_feed": {"party_name": 45, "candidate_name": 20, "candidate_surname": 20},
    "address_feed": {"city_name": 20, "district_name": 20, "postcode_number": 20,
                     "street_name": 20, "building_number": 10, "apartment_number": 10},
    "voter_feed": {"name": 20, "surname": 20},
    "volunteer_feed": {"name": 20, "surname": 20, "phone_number": 20},
}

# Allowed labels of the enumerated model columns that feed columns fill.
LABELS: dict[str, dict[str, tuple[str, ...]]] = {
    "donation_feed": {"type_of_donor": DONOR_TYPES, "type_of_income": INCOME_TYPES},
    "campaign_feed": {"gender": GENDERS},
    "voter_feed": {"gender": GENDERS},
    "volunteer_feed": {"gender": GENDERS},
    "poll_feed": {"type_of_votes": VOTE_TYPES},
    "rally_feed": {"type_of_event": EVENT_TYPES},
}


def _per_column(feeds: Feeds, feed: str, columns: Sequence[str],
                failing: "callable", value: "callable | None", value_type: str) -> DataFrame:
    """One row per distinct record and column where ``failing(column)`` holds."""
    ref = FEEDS[feed].ref
    raw = feeds.raw(feed)
    hits = []
    for c in columns:
        fields = [F.lit(c).alias("column_name")]
        if value is not None:
            fields.append(value(c).cast(value_type).alias("value"))
        hits.append(F.when(failing(c), F.struct(*fields)))
    found = F.filter(F.array(*hits), lambda x: x.isNotNull())
    rows = (raw.select(F.col(ref).alias("record_ref"), found.alias("__hits"))
            .filter(F.size("__hits") > 0).dropDuplicates(["record_ref"]))
    out = rows.select(F.lit(feed).alias("feed"), "record_ref", F.explode("__hits").alias("h"))
    cols = [F.col("feed"), F.col("record_ref"), F.col("h.column_name").alias("column_name")]
    if value is not None:
        cols.append(F.col("h.value").alias("value"))
    return out.select(*cols)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(feeds: Feeds) -> DataFrame:
    """Records that leave a required model column NULL (empty text is a value)."""
    return _union([_per_column(feeds, f, cols, lambda c: F.col(c).isNull(), None, "string")
                   for f, cols in REQUIRED.items()])


def check_max_length(feeds: Feeds) -> DataFrame:
    """Values longer, after trimming, than the model column they fill."""
    parts = []
    for feed, limits in MAX_LENGTHS.items():
        def failing(c: str, limits=limits) -> Column:
            return F.coalesce(text_length(c) > limits[c], F.lit(False))
        parts.append(_per_column(feeds, feed, list(limits), failing, text_length, "int")
                     .withColumnRenamed("value", "length"))
    return _union(parts)


def check_enum_labels(feeds: Feeds) -> DataFrame:
    """Non-NULL values that, trimmed, are not one of their column's labels."""
    parts = []
    for feed, columns in LABELS.items():
        def failing(c: str, columns=columns) -> Column:
            return clean(c).isNotNull() & ~clean(c).isin(*columns[c])
        parts.append(_per_column(feeds, feed, list(columns), failing, clean, "string"))
    return _union(parts)


def check_positive_amount(feeds: Feeds) -> DataFrame:
    """Donations whose amount is a number but not above zero."""
    d = feeds.raw("donation_feed").select(
        "donation_ref", "amount_of_income", amount_as_float("amount_of_income").alias("amount"))
    return (d.filter(F.col("amount").isNotNull() & ~is_positive("amount_of_income")).dropDuplicates(["donation_ref"])
            .select("donation_ref", "amount"))


def check_voting_date(feeds: Feeds) -> DataFrame:
    """Polls whose voting date is a real day but not after the earliest allowed day."""
    p = feeds.raw("poll_feed").select("poll_ref", parse_date("voting_date").alias("voting_date"))
    early = F.col("voting_date") <= F.lit(EARLIEST_VOTING_DATE).cast("date")
    return p.filter(early).dropDuplicates(["poll_ref"])


def check_primary_key(feeds: Feeds) -> DataFrame:
    """Repeated or NULL key values: passports of registrations and ids of stored tables."""
    v = feeds.raw("voter_feed").select(F.col("registration_ref").alias("record"),
                                       F.col("passport_number").alias("key_value"))
    parts = [("people_info", v.groupBy("key_value").agg(F.countDistinct("record").alias("occurrences")))]
    for table, key in (("political_party", "political_party_id"), ("candidates", "candidates_id")):
        s = feeds.stored(table).select(F.col(key).alias("key_value"))
        parts.append((table, s.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))))
    out = [df.filter((F.col("occurrences") > 1) | F.col("key_value").isNull())
           .select(F.lit(t).alias("table_name"), "key_value", "occurrences") for t, df in parts]
    return _union(out)


def check_unique(feeds: Feeds) -> DataFrame:
    """Case-sensitive repeats: party names, and postcodes shared by several districts."""
    names = (feeds.stored("political_party").filter(F.col("name").isNotNull())
             .groupBy(F.col("name").alias("value")).agg(F.count(F.lit(1)).alias("owners"))
             .filter(F.col("owners") > 1)
             .select(F.lit("political_party").alias("table_name"),
                     F.lit("name").alias("column_name"), "value", "owners"))
    a = feeds.raw("address_feed").select(clean("postcode_number").alias("value"),
                                         name_key("district_name").alias("district_key"))
    codes = (a.filter(F.col("value").isNotNull() & F.col("district_key").isNotNull())
             .groupBy("value").agg(F.countDistinct("district_key").alias("owners"))
             .filter(F.col("owners") > 1)
             .select(F.lit("district").alias("table_name"),
                     F.lit("postcode_number").alias("column_name"), "value", "owners"))
    return names.unionByName(codes)


def check_foreign_key(feeds: Feeds) -> DataFrame:
    """References with no parent: unregistered turnout passports, unknown party names."""
    t = feeds.raw("turnout_feed").filter(F.col("passport_number").isNotNull())
    registered = feeds.raw("voter_feed").select("passport_number").distinct()
    parts = [t.join(registered, "passport_number", "left_anti").dropDuplicates(["turnout_ref"])
             .select(F.lit("turnout_feed").alias("feed"), F.col("turnout_ref").alias("record_ref"),
                     F.lit("passport_number").alias("column_name"),
                     F.col("passport_number").cast("string").alias("value"))]
    known = known_party_keys(feeds)
    for feed in ("tally_feed", "volunteer_feed", "rally_feed"):
        ref = FEEDS[feed].ref
        sent = (feeds.raw(feed).filter(F.col("party_name").isNotNull())
                .select(ref, "party_name", name_key("party_name").alias("party_key")))
        parts.append(sent.join(known, "party_key", "left_anti").dropDuplicates([ref])
                     .select(F.lit(feed).alias("feed"), F.col(ref).alias("record_ref"),
                             F.lit("party_name").alias("column_name"),
                             F.col("party_name").alias("value")))
    return _union(parts)
