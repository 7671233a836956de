"""Reports computed straight from the feeds.

Conventions shared by all reports:

* exact copies of a record (same reference) count once. Where a report filters, it filters
  before removing copies, since copies are equal in every column and the filter shrinks the
  shuffle that removes them;
* names compare on their trimmed, upper-cased key (``functions.name_key``);
* aggregations use built-in aggregate functions, which Spark combines map-side before
  shuffling, so a district, donor or poll holding a large share of the rows does not
  overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollbook.functions import amount_sums, clean, is_positive, name_key, parse_date, parse_time, total_amount
from pollbook.operators.components import connected_components
from pollbook.model import DONOR_TYPES, INCOME_TYPES
from pollbook.operators.keys import assign_ids
from pollbook.session import run_folder
from pollbook.sources.feeds import FEEDS, Feeds


def _distinct(df: DataFrame, feed: str) -> DataFrame:
    return df.dropDuplicates([FEEDS[feed].ref])


# -- registrations and turnout -----------------------------------------------------------

def voters_per_district(feeds: Feeds) -> DataFrame:
    """Registrations and distinct registered people per district name."""
    v = feeds.raw("voter_feed").select(
        "registration_ref", "passport_number", name_key("district_name").alias("district_key"))
    v = _distinct(v.filter(F.col("district_key").isNotNull()), "voter_feed")
    return v.groupBy("district_key").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.countDistinct("passport_number").alias("voters"))


def approx_distinct_voters_by_district(feeds: Feeds, relative_sd: float = 0.01) -> DataFrame:
    """Distinct registered people per district, estimated with a HyperLogLog++ sketch.

    Copies need no removal: a sketch counts a value once however often it is seen, so the
    job is a single map-side-combined aggregation. ``relative_sd`` 0.01 keeps nearly all
    estimates within 3% of the exact count.
    """
    v = feeds.raw("voter_feed").select(
        "passport_number", name_key("district_name").alias("district_key"))
    return (v.filter(F.col("district_key").isNotNull()).groupBy("district_key")
            .agg(F.approx_count_distinct("passport_number", relative_sd).alias("voters_estimate")))


def _poll(date_col: str = "voting_date") -> list[Column]:
    return [name_key("district_name").alias("district_key"),
            name_key("street_name").alias("street_key"),
            parse_date(date_col).alias("voting_date")]


def late_turnout_rows(feeds: Feeds, allowed_days: int = 30) -> DataFrame:
    """Turnout records that arrived more than ``allowed_days`` after their voting day."""
    t = feeds.raw("turnout_feed").select(
        "turnout_ref", parse_date("voting_date").alias("voting_date"), "recorded_at")
    t = t.withColumn("days_late", F.datediff(F.to_date("recorded_at"), F.col("voting_date")))
    late = t.filter(F.col("voting_date").isNotNull() & (F.col("days_late") > allowed_days))
    return _distinct(late, "turnout_feed").select(
        "turnout_ref", "voting_date", "recorded_at", F.col("days_late").cast("int"))


def double_votes(feeds: Feeds) -> DataFrame:
    """Voters recorded under several references for the same poll."""
    t = feeds.raw("turnout_feed").select("turnout_ref", "passport_number", *_poll())
    valid = (F.col("passport_number").isNotNull() & F.col("district_key").isNotNull()
             & F.col("street_key").isNotNull() & F.col("voting_date").isNotNull())
    keys = ["passport_number", "district_key", "street_key", "voting_date"]
    return (t.filter(valid).groupBy(*keys)
            .agg(F.countDistinct("turnout_ref").alias("records"))
            .filter(F.col("records") > 1))


# -- money ------------------------------------------------------------------------------

def _valid_donations(feeds: Feeds) -> DataFrame:
    d = feeds.raw("donation_feed").select(
        "donation_ref", "bank_book_number", clean("type_of_income").alias("type_of_income"),
        clean("type_of_donor").alias("type_of_donor"),
        "amount_of_income", "received_at")
    return d.filter(is_positive("amount_of_income"))


def donor_totals(feeds: Feeds) -> DataFrame:
    """Valid donations per bank book: count, exact total, first and last receipt."""
    d = _distinct(_valid_donations(feeds).filter(F.col("bank_book_number").isNotNull()),
                  "donation_feed")
    return d.groupBy("bank_book_number").agg(
        F.count(F.lit(1)).alias("donations"),
        total_amount("amount_of_income").alias("total_amount"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def top_donors(feeds: Feeds, k: int = 10) -> DataFrame:
    """The ``k`` bank books with the largest totals and their share of all money given.

    ``orderBy().limit()`` runs as a distributed top-k; only ``k`` rows meet in one task.
    """
    d = _distinct(_valid_donations(feeds).filter(F.col("bank_book_number").isNotNull()),
                  "donation_feed")
    totals = d.groupBy("bank_book_number").agg(total_amount("amount_of_income").alias("total_amount"))
    grand = totals.select(F.sum("total_amount")).scalar()
    top = totals.orderBy(F.col("total_amount").desc(), F.col("bank_book_number").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(),
                                              F.col("bank_book_number").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "bank_book_number",
        "total_amount",
        (F.col("total_amount") / grand).alias("share"))


def donations_by_income_type(feeds: Feeds) -> DataFrame:
    """Valid donations per income type, donor type and year received."""
    d = _valid_donations(feeds).filter(
        F.col("type_of_income").isin(*INCOME_TYPES) & F.col("type_of_donor").isin(*DONOR_TYPES))
    d = _distinct(d, "donation_feed")
    return d.groupBy("type_of_income", "type_of_donor",
                     F.year("received_at").alias("year")).agg(
        F.count(F.lit(1)).alias("donations"),
        total_amount("amount_of_income").alias("total_amount"))


# -- events -----------------------------------------------------------------------------

def event_reach_by_campaign(feeds: Feeds) -> DataFrame:
    """Events, audience and media mentions per party named in the event feed."""
    r = feeds.raw("rally_feed").select(
        "rally_ref", name_key("party_name").alias("party_key"), "number_of_spectators",
        "number_of_mentions_on_social_networks", "number_of_mentions_on_television")
    r = _distinct(r.filter(F.col("party_key").isNotNull()), "rally_feed")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")

    return r.groupBy("party_key").agg(
        F.count(F.lit(1)).alias("events"),
        total("number_of_spectators").alias("spectators"),
        total("number_of_mentions_on_social_networks").alias("social_mentions"),
        total("number_of_mentions_on_television").alias("tv_mentions"))


# -- names ------------------------------------------------------------------------------

PARTY_FEEDS = ("campaign_feed", "tally_feed", "volunteer_feed", "rally_feed")


def case_variant_names(feeds: Feeds) -> DataFrame:
    """Names sent in several spellings that differ only in case or outer white space."""
    def spelled(df: DataFrame, kind: str, col: str, origin: Column) -> DataFrame:
        return (df.filter(F.col(col).isNotNull())
                .select(F.lit(kind).alias("kind"), name_key(col).alias("name_key"),
                        F.col(col).alias("spelling"), origin.alias("origin")))

    parts = [spelled(feeds.stored("political_party"), "party", "name",
                     F.concat(F.lit("stored:"), F.col("political_party_id").cast("string")))]
    for feed in PARTY_FEEDS:
        ref = FEEDS[feed].ref
        parts.append(spelled(feeds.raw(feed), "party", "party_name",
                             F.concat(F.lit(feed + ":"), F.col(ref).cast("string"))))
    addr = feeds.raw("address_feed")
    origin = F.concat(F.lit("address_feed:"), F.col("address_ref").cast("string"))
    parts.append(spelled(addr, "district", "district_name", origin))
    parts.append(spelled(addr, "street", "street_name", origin))
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    return (names.groupBy("kind", "name_key")
            .agg(F.countDistinct("spelling").alias("spellings"),
                 F.countDistinct("origin").alias("records"))
            .filter(F.col("spellings") >= 2))


def known_party_keys(feeds: Feeds) -> DataFrame:
    """Name keys of stored parties and of parties named in filings."""
    stored = feeds.stored("political_party").select(name_key("name").alias("party_key"))
    filed = feeds.raw("campaign_feed").select(name_key("party_name").alias("party_key"))
    return stored.unionByName(filed).filter(F.col("party_key").isNotNull()).distinct()


def top_unknown_party_names(feeds: Feeds, k: int = 20) -> DataFrame:
    """The ``k`` most frequent party names in result, volunteer and event feeds that
    match no known party."""
    sent = None
    for feed in ("tally_feed", "volunteer_feed", "rally_feed"):
        ref = FEEDS[feed].ref
        part = (feeds.raw(feed).select(F.lit(feed).alias("feed"), F.col(ref).alias("ref"),
                                       name_key("party_name").alias("party_key"))
                .filter(F.col("party_key").isNotNull()))
        sent = part if sent is None else sent.unionByName(part)
    unknown = sent.join(known_party_keys(feeds), "party_key", "left_anti")
    counts = (unknown.dropDuplicates(["feed", "ref"]).groupBy("party_key")
              .agg(F.count(F.lit(1)).alias("records")))
    order = [F.col("records").desc(), F.col("party_key").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "party_key", "records")


# -- shifts ------------------------------------------------------------------------------

def valid_shifts(feeds: Feeds) -> DataFrame:
    """Distinct shifts with valid times and an end after the start."""
    s = feeds.raw("shift_feed").select(
        "shift_ref", clean("shift_kind").alias("shift_kind"),
        name_key("volunteer_name").alias("name_key"),
        name_key("volunteer_surname").alias("surname_key"),
        parse_time("start_time").alias("start_time"), parse_time("end_time").alias("end_time"))
    s = s.filter(F.col("end_time") > F.col("start_time"))
    return _distinct(s, "shift_feed").withColumn(
        "seconds", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")))


def volunteer_hours(feeds: Feeds) -> DataFrame:
    """Shifts and hours per volunteer name and kind of shift."""
    return valid_shifts(feeds).groupBy("name_key", "surname_key", "shift_kind").agg(
        F.count(F.lit(1)).alias("shifts"),
        (F.sum("seconds") / F.lit(3600.0)).alias("hours"))


def shift_duration_quantiles(feeds: Feeds, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of shift minutes per kind of shift.

    ``percentile_approx`` returns values that occur in the data, with a rank error of at
    most 1/``accuracy`` of the count, from a mergeable sketch built map-side.
    """
    minutes = (F.col("seconds") / F.lit(60.0))
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return (valid_shifts(feeds).groupBy("shift_kind").agg(q.alias("q"))
            .select("shift_kind", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def overlapping_shifts(feeds: Feeds) -> DataFrame:
    """Pairs of shifts of one volunteer name whose time intervals overlap.

    An interval join on equal names and time bucket. Buckets are as wide as the shift is long,
    rounded up to a power of two, so a shift touches two at most, however long it lasts. It
    meets shifts of its own width there, and longer ones in their wider buckets.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    s = (valid_shifts(feeds)
         .withColumn("start_s", F.timestamp_diff("SECOND", epoch, F.col("start_time")))
         .withColumn("end_s", F.timestamp_diff("SECOND", epoch, F.col("end_time"))))
    width = lambda level: F.pow(F.lit(2.0), level).cast("long")
    s = s.withColumn("level", F.greatest(F.lit(12), F.ceil(F.log2(F.col("end_s") - F.col("start_s")))).cast("int"))

    def listed(shifts: DataFrame, level: Column) -> DataFrame:
        first, last = F.floor(F.col("start_s") / width(level)), F.floor((F.col("end_s") - 1) / width(level))
        return shifts.withColumn("bucket", F.explode(F.sequence(first.cast("long"), last.cast("long"))))

    # The longer shift of a pair lies in buckets of its own level; the shorter one is listed
    # under every level from its own up that the volunteer's other shifts have.
    names = ["name_key", "surname_key"]
    longer = listed(s, F.col("level"))
    shorter = s.withColumnRenamed("level", "own").join(s.select(*names, "level").distinct(), names).filter("level >= own")
    shorter = listed(shorter, F.col("level"))
    a = longer.select(*[F.col(c).alias(f"a_{c}") for c in longer.columns])
    b = shorter.select(*[F.col(c).alias(f"b_{c}") for c in shorter.columns])
    overlap_start = F.greatest("a_start_s", "b_start_s")
    pairs = a.join(b, (F.col("a_name_key") == F.col("b_name_key"))
                   & (F.col("a_surname_key") == F.col("b_surname_key"))
                   & (F.col("a_level") == F.col("b_level")) & (F.col("a_bucket") == F.col("b_bucket"))
                   & ((F.col("b_own") < F.col("a_level")) | (F.col("a_shift_ref") < F.col("b_shift_ref")))
                   & (F.col("a_start_s") < F.col("b_end_s")) & (F.col("b_start_s") < F.col("a_end_s"))
                   & (F.col("a_bucket") == F.floor(overlap_start / width(F.col("a_level")))))
    common = (F.least("a_end_s", "b_end_s") - overlap_start) / F.lit(60.0)
    return pairs.select(
        F.least("a_shift_ref", "b_shift_ref").alias("shift_ref_a"), F.greatest("a_shift_ref", "b_shift_ref").alias("shift_ref_b"),
        F.col("a_name_key").alias("name_key"), F.col("a_surname_key").alias("surname_key"),
        common.cast("double").alias("overlap_minutes"))


def donor_concentration(feeds: Feeds) -> DataFrame:
    """Per year, the share of the money that the most generous 1% of bank books gave.

    Bank books are numbered over all years in order of year and total, without putting a year
    into one task; a book is at the top if its number is close enough to its year's first.
    """
    totals = _given_by_year(feeds).withColumn("descending", -(F.col("exact").cast("double") + F.col("rest")))
    ranked = assign_ids(totals, "number", ["year", "descending", "bank_book_number"], 0, _written)
    years = ranked.groupBy("year").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("number").alias("first"), _money().alias("total_amount"))
    years = years.withColumn("top_accounts", F.ceil(F.col("accounts") / 100).cast("long"))
    top = (ranked.join(years.select("year", "first", "top_accounts"), "year")
           .filter(F.col("number") - F.col("first") < F.col("top_accounts"))
           .groupBy("year").agg(_money().alias("top_amount")))
    return years.join(top, "year").select("year", "accounts", "top_accounts", "total_amount", "top_amount",
                                          (F.col("top_amount") / F.col("total_amount")).alias("share"))


def _given_by_year(feeds: Feeds) -> DataFrame:
    """What each bank book gave in each year, as the two sums of ``amount_sums``."""
    d = feeds.raw("donation_feed").select("donation_ref", "bank_book_number", "amount_of_income", F.year("received_at").alias("year"))
    d = _distinct(d.filter(F.col("bank_book_number").isNotNull() & F.col("year").isNotNull() & is_positive("amount_of_income")), "donation_feed")
    exact, rest = amount_sums("amount_of_income")
    return d.groupBy("year", "bank_book_number").agg(exact.alias("exact"), rest.alias("rest"))


def _money() -> Column:
    return F.sum("exact").cast("double") + F.sum("rest")


def donor_retention(feeds: Feeds) -> DataFrame:
    """How many of the donors who first gave in one year gave in each later year, and how much.

    Donors are grouped by first year before anything is listed per year, so the years in which
    a group gave nothing cost one row each.
    """
    given = _given_by_year(feeds)
    first = given.groupBy("bank_book_number").agg(F.min("year").alias("first_year"))
    groups = first.groupBy("first_year").agg(F.count(F.lit(1)).alias("donors"))
    gave = (given.join(first, "bank_book_number").groupBy("first_year", "year")
            .agg(F.count(F.lit(1)).alias("gave"), _money().alias("total_amount")))
    last = given.select(F.max("year")).scalar()
    years = groups.select("first_year", "donors", F.explode(F.sequence("first_year", last)).alias("year"))
    return years.join(gave, ["first_year", "year"], "left").select(
        "first_year", "year", "donors", F.coalesce("gave", F.lit(0)).cast("long").alias("gave"),
        (F.coalesce("gave", F.lit(0)) / F.col("donors")).alias("rate"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"))


def _written(df: DataFrame, label: str) -> DataFrame:
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# -- people -----------------------------------------------------------------------------

def duplicate_person_clusters(feeds: Feeds) -> DataFrame:
    """Registrations that probably belong to one person, as connected components.

    Registrations link through shared keys: a passport, or name, surname and a valid birth
    date. Each registration links to the first one that has its key, so a large group gives
    one link a member and not all its pairs; links chain over any number of registrations.
    """
    v = feeds.raw("voter_feed").select(
        "registration_ref", "passport_number", name_key("name").alias("n"),
        name_key("surname").alias("s"), parse_date("date_of_birth").alias("d"))
    passport_key = F.when(F.col("passport_number").isNotNull(),
                          F.concat(F.lit("p"), F.col("passport_number").cast("string")))
    person_key = F.when(F.col("n").isNotNull() & F.col("s").isNotNull() & F.col("d").isNotNull(),
                        F.concat_ws("\u0001", F.lit("n"), F.col("n"), F.col("s"),
                                    F.col("d").cast("string")))
    keyed = (v.select("registration_ref", F.explode(F.array(passport_key, person_key)).alias("key"))
             .filter(F.col("key").isNotNull()))
    first = keyed.groupBy("key").agg(F.min("registration_ref").alias("first"))
    labels = connected_components(keyed.join(first, "key"), "registration_ref", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("registration_ref"), F.col("component").alias("cluster_id"), "cluster_size")


def voter_address_history(feeds: Feeds) -> DataFrame:
    """Every stay of every registered person at an address, with the period it was valid."""
    address = {"district_key": "district_name", "street_key": "street_name",
               "building_key": "building_number", "apartment_key": "apartment_number"}
    v = feeds.raw("voter_feed").filter("passport_number IS NOT NULL").select(
        "registration_ref", "passport_number", "received_at", *[name_key(c).alias(k) for k, c in address.items()])
    in_order = Window.partitionBy("passport_number").orderBy("received_at", "registration_ref")
    here = F.struct(*address)
    moved = _distinct(v, "voter_feed").withColumn("moved", (~here.eqNullSafe(F.lag(here).over(in_order))).cast("int"))
    first = F.min(F.struct("received_at", "registration_ref", *address)).alias("first")
    stays = (moved.withColumn("stay", F.sum("moved").over(in_order))
             .groupBy("passport_number", "stay").agg(first, F.count(F.lit(1)).alias("registrations")))
    until = F.lead("first.received_at").over(Window.partitionBy("passport_number").orderBy("stay"))
    return stays.select("first.registration_ref", "passport_number", *[f"first.{k}" for k in address],
                        F.col("first.received_at").alias("valid_from"), until.alias("valid_to"), "registrations")


def voter_file(feeds: Feeds) -> DataFrame:
    """Every registered person with current address and voting record, to choose whom to visit.

    Election days are numbered, so that the days since a registration or since the last vote are
    a difference of two numbers.
    """
    v = feeds.raw("voter_feed").filter("passport_number IS NOT NULL").select(
        "passport_number", "received_at", "registration_ref",
        *[clean(c).alias(c) for c in ("name", "surname", "district_name", "street_name", "building_number", "apartment_number")])
    sent = [c for c in v.columns if c != "passport_number"]
    people = v.groupBy("passport_number").agg(F.max(F.struct(*sent)).alias("now"), F.to_date(F.min("received_at")).alias("since"))
    polls = feeds.raw("poll_feed").select(parse_date("voting_date").alias("day")).filter("day IS NOT NULL").distinct()
    days = polls.select("day", F.row_number().over(Window.orderBy("day")).alias("number"))  # calendar days only
    votes = (feeds.raw("turnout_feed").filter("passport_number IS NOT NULL")
             .select("passport_number", parse_date("voting_date").alias("day")).distinct().join(days, "day"))
    # The first election day on or after each registration day.
    starts = people.select("since").distinct()
    earlier = starts.select(F.col("since").alias("day"), F.lit(0).alias("polls")).unionByName(
        days.select("day", F.lit(1).alias("polls")))
    before = (earlier.groupBy("day").agg(F.sum("polls").alias("polls"))
              .select(F.col("day").alias("since"), (F.sum("polls").over(Window.orderBy("day")) - F.col("polls")).alias("before")))
    record = (votes.join(people.select("passport_number", "since"), "passport_number").filter("day >= since")
              .groupBy("passport_number").agg(F.count(F.lit(1)).alias("voted"), F.max(F.struct("day", "number")).alias("last")))
    total = days.count()
    return people.join(before, people["since"].eqNullSafe(before["since"]), "left").join(record, "passport_number", "left").select(
        "passport_number", *[f"now.{c}" for c in sent[2:]],
        (F.lit(total) - F.coalesce("before", F.lit(total))).cast("long").alias("election_days"),
        F.coalesce("voted", F.lit(0)).cast("long").alias("voted"), F.col("last.day").alias("last_voted"),
        (F.lit(total) - F.coalesce("last.number", "before", F.lit(total))).cast("long").alias("missed"))


def turnout_by_election_day(feeds: Feeds) -> DataFrame:
    """Per election day and district, the people registered there on that day and how many voted.

    A registration counts from its day until the day of the person's next one. People are
    counted when they enter and leave a district, so they are never listed once for each day.
    """
    day = parse_date("voting_date")
    # Distinct calendar days: a few hundred a year at most.
    days = sorted(r[0] for r in feeds.raw("poll_feed").select(day.alias("d")).filter("d IS NOT NULL").distinct().collect())
    known = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    v = feeds.raw("voter_feed").filter("passport_number IS NOT NULL AND received_at IS NOT NULL").select(
        "registration_ref", "passport_number", "received_at", name_key("district_name").alias("district_key"))
    in_order = Window.partitionBy("passport_number").orderBy("received_at", "registration_ref")
    first_day = lambda c: F.size(F.filter(known, lambda d: d < F.to_date(c)))
    left = F.lead("received_at").over(in_order)
    # Numbers of the election days: a person belongs to the district from enter up to, not including, leave.
    placed = (_distinct(v, "voter_feed").withColumn("left", left)
              .select("passport_number", "district_key", first_day("received_at").alias("enter"),
                      F.when(F.col("left").isNull(), len(days)).otherwise(first_day("left")).alias("leave"))
              .filter("district_key IS NOT NULL AND enter < leave"))
    registered = (placed.groupBy("district_key", "enter", "leave").agg(F.count(F.lit(1)).alias("n"))
                  .select("district_key", "n", F.explode(F.sequence(F.col("enter"), F.col("leave") - 1)).alias("at"))
                  .groupBy("district_key", "at").agg(F.sum("n").alias("registered")))
    t = (feeds.raw("turnout_feed").filter("passport_number IS NOT NULL")
         .select("passport_number", (F.array_position(known, day) - 1).cast("int").alias("at")).filter("at >= 0").distinct())
    voted = (placed.join(t, "passport_number").filter("at >= enter AND at < leave")
             .groupBy("district_key", "at").agg(F.count(F.lit(1)).alias("voted")))
    votes = F.coalesce("voted", F.lit(0)).cast("long")
    return registered.join(voted, ["district_key", "at"], "left").select(
        F.get(known, F.col("at")).alias("voting_date"), "district_key", "registered", votes.alias("voted"),
        (votes / F.col("registered")).alias("rate"))


__all__ = [
    "approx_distinct_voters_by_district", "case_variant_names", "donations_by_income_type",
    "donor_concentration", "donor_retention", "donor_totals", "double_votes", "duplicate_person_clusters", "event_reach_by_campaign",
    "late_turnout_rows", "overlapping_shifts", "shift_duration_quantiles", "top_donors",
    "top_unknown_party_names", "turnout_by_election_day", "volunteer_hours", "voter_address_history",
    "voter_file", "voters_per_district",
]
