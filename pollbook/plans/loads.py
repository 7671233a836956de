"""The twenty table loads.

Each load turns distinct feed records into rows of one model table:

    records → clean and parse → resolve names to ids → reject or quarantine
            → skip what is stored → keep the first row per in-batch key → assign ids

A load returns the rows it would append (materialised, so that appending them cannot
change them) and its rejected or unresolved records with a reason each. ``run_load``
then quarantines the rejects and appends the rows after validating them.

Names match on trimmed, upper-cased keys; ``seq`` order is the feed's record reference.
Parents are read from the store, so a load sees the rows that earlier loads of the same
run appended.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollbook.functions import (
    amount_as_float,
    clean,
    is_blank,
    name_key,
    parse_date,
    parse_time,
    too_long,
)
from pollbook.model import (
    DONOR_TYPES,
    EARLIEST_VOTING_DATE,
    EVENT_TYPES,
    GENDERS,
    INCOME_TYPES,
    TABLES,
    VOTE_TYPES,
)
from pollbook.operators.guards import missing
from pollbook.operators.keys import assign_ids, first_per_group, first_per_key
from pollbook.operators.lookups import SEVERAL, left_lookup, match_counts, single_lookup
from pollbook.plans import indexes as ix
from pollbook.sources.feeds import Feeds
from pollbook.sources.store import CampaignStore

REASONS = ("null_value", "too_long", "bad_label", "bad_date", "bad_time", "bad_amount",
           "not_positive", "date_too_early", "unresolved", "ambiguous", "key_taken")


@dataclass
class LoadResult:
    """Rows a load appends (materialised) and the records it rejects, with reasons.

    The rows are made by ``accept`` when they are first asked for, so that records can be checked
    without them.
    """

    table: str
    feed: str
    accept: Callable[[], DataFrame]
    rejects: DataFrame

    @cached_property
    def accepted(self) -> DataFrame:
        return self.accept()

    @property
    def rows(self) -> DataFrame:
        return self.accepted.select(*TABLES[self.table].column_names)


@dataclass(frozen=True)
class LoadRules:
    """How a run treats rows that are stored already and names that match several rows.

    ``by_row``: guards look for the row itself. By default any stored row of the same parent is
    enough to skip a new one (a city with a district gains no other), which suits a first fill
    but not later deliveries.

    ``strict``: a record whose names match several stored rows is rejected as ambiguous. By
    default it gives one row per match.

    ``any_run``: donations find the incomes of all runs, not only those of their own run.
    """

    by_row: bool = False
    strict: bool = False
    any_run: bool = False


@dataclass
class LoadContext:
    store: CampaignStore
    feeds: Feeds
    load_date: str | None = None
    rules: LoadRules = LoadRules()
    results: dict[str, LoadResult] = field(default_factory=dict)
    run_id: str = "adhoc"
    _records: dict[str, DataFrame] = field(default_factory=dict)
    _records_lock: threading.Lock = field(default_factory=threading.Lock)
    _feed_locks: dict[str, threading.Lock] = field(default_factory=dict)
    shared_feeds: frozenset[str] = frozenset()

    def table(self, name: str) -> DataFrame:
        return self.store.table(name)

    def records(self, feed: str) -> DataFrame:
        """Distinct records of a feed.

        A feed that several loads of the run read (``shared_feeds``) is materialised once
        and shared, so the shuffle that removes copies runs once per feed, not per load.
        """
        if feed not in self.shared_feeds:
            return self.feeds.records(feed)
        with self._records_lock:
            lock = self._feed_locks.setdefault(feed, threading.Lock())
        with lock:
            if feed not in self._records:
                self._records[feed] = self.stage(self.feeds.records(feed), f"{feed}-records")
            return self._records[feed]

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        return self.store.stage(df, label)

    def lookup(self, batch: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
        """``left_lookup`` as the run's rules have it: one row per match, or strictly one."""
        return (single_lookup if self.rules.strict else left_lookup)(batch, dimension, on)

    def campaigns(self, batch: DataFrame) -> DataFrame:
        """``batch`` with the campaigns that its names match."""
        return ix.lookup_campaign(batch, ix.campaign_index(self.store), single=self.rules.strict)

    def resolve(self, batch: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
        """``batch`` with one match per row, enough to tell which records resolve; see ``matches``."""
        return self._by_rules(single_lookup(batch, dimension, on))

    def resolve_campaign(self, batch: DataFrame) -> DataFrame:
        return self._by_rules(ix.lookup_campaign(batch, ix.campaign_index(self.store), single=True))

    def _by_rules(self, resolved: DataFrame) -> DataFrame:
        return resolved if self.rules.strict else resolved.drop(SEVERAL)

    def matches(self, resolved: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
        """Resolved rows, once for each match of their names (under strict rules there is only one)."""
        if self.rules.strict:
            return resolved
        return resolved.drop(*[c for c in dimension.columns if c not in on]).join(dimension, list(on))

    def campaign_matches(self, resolved: DataFrame) -> DataFrame:
        """``matches`` for campaigns."""
        return resolved if self.rules.strict else self.campaigns(resolved.drop("political_campaign_id"))

    def unstored(self, rows: DataFrame, table: str, on: Sequence[str], stored: DataFrame | None = None,
                 null_safe: Sequence[str] = ()) -> DataFrame:
        """``rows`` without those whose ``on`` columns a row of ``table`` has.

        ``stored`` gives the table's rows where the names of its columns differ. A filled table is first
        reduced to the keys of ``rows``, which are written out for it.
        """
        filled = not self.store.is_empty(table)
        if filled:
            rows = self.stage(rows, f"{table}-unguarded")
        return missing(rows, self.table(table) if stored is None else stored, on, null_safe, prune=filled)

    def absent(self, rows: DataFrame, table: str, parent: str | None, own: Sequence[Column]) -> DataFrame:
        """``rows`` without those that ``table`` has.

        A row counts as stored if its ``parent`` column is; with the rule ``by_row`` if all its
        ``own`` expressions are, and then only the first of equal new rows stays. NULL equals
        nothing.
        """
        if not self.rules.by_row:
            return self.unstored(rows, table, [parent]) if parent else rows
        keys = [f"__own_{i}" for i in range(len(own))]
        named = [c.alias(k) for c, k in zip(own, keys)]
        new = self.unstored(rows.select("*", *named), table, keys, self.table(table).select(*named))
        return first_per_key(new, keys, ["ref"]).drop(*keys)

    def ids(self, df: DataFrame, table: str, order_by: Sequence[str]) -> DataFrame:
        spec = TABLES[table]
        start = self.store.max_id(table)
        numbered = assign_ids(df, spec.serial, order_by, start, self.store.stage)
        # Written once, so validating, counting and appending read fixed ids.
        return self.stage(numbered, f"{table}-accepted")


# -- reason helpers ---------------------------------------------------------------------

def _reasons(*rules: tuple[Column, str]) -> Column:
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in rules]
    return F.array_distinct(F.filter(F.array(*tagged), lambda x: x.isNotNull()))


def _required_text(c: str, limit: int | None) -> list[tuple[Column, str]]:
    rules = [(F.col(c).isNull(), "null_value")]
    if limit is not None:
        rules.append((too_long(c, limit), "too_long"))
    return rules


def _required_label(c: str, labels: Sequence[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), "null_value"),
            (F.col(c).isNotNull() & ~F.col(c).isin(*labels), "bad_label")]


def _optional_label(c: str, labels: Sequence[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNotNull() & ~F.col(c).isin(*labels), "bad_label")]


def _required_date(text: str, parsed: str) -> list[tuple[Column, str]]:
    return [(F.col(text).isNull(), "null_value"),
            (F.col(text).isNotNull() & F.col(parsed).isNull(), "bad_date")]


def _required_time(text: str, parsed: str) -> list[tuple[Column, str]]:
    return [(F.col(text).isNull(), "null_value"),
            (F.col(text).isNotNull() & F.col(parsed).isNull(), "bad_time")]


def _split(prepared: DataFrame, ctx: LoadContext, table: str, feed: str,
           *rules: tuple[Column, str], ref: str = "ref",
           materialise: bool = False) -> tuple[DataFrame, DataFrame]:
    """Tag ``prepared`` with its reasons; return (clean rows, rejects).

    Both outputs are read before the target table changes, so they agree even when the
    plan is evaluated twice. ``materialise`` writes the tagged rows once instead, for
    feeds large enough that evaluating their joins twice costs more than a write.
    Records that a strict lookup found ambiguous are rejected as such.
    """
    if SEVERAL in prepared.columns:
        rules = (*rules, (F.col(SEVERAL), "ambiguous"))
    tagged = prepared.withColumn("__reasons", _reasons(*rules))
    if materialise:
        tagged = ctx.stage(tagged, f"{table}-prepared")
    ok = tagged.filter(F.size("__reasons") == 0).drop("__reasons")
    bad = (tagged.filter(F.size("__reasons") > 0)
           .select(F.lit(feed).alias("feed"), F.col(ref).alias("record_ref"),
                   F.lit(table).alias("table_name"), F.explode("__reasons").alias("reason"))
           .distinct())
    return ok, bad


def _no_rejects(ctx: LoadContext) -> DataFrame:
    return ctx.store.spark.createDataFrame(
        [], "feed string, record_ref bigint, table_name string, reason string")


def _name_keys(prefix: str, name: str, surname: str | None = None) -> list[Column]:
    cols = [name_key(name).alias(f"{prefix}_key")]
    if surname is not None:
        cols.append(name_key(surname).alias(f"{prefix}_surname_key"))
    return cols


# -- finance --------------------------------------------------------------------------

def load_donors(ctx: LoadContext) -> LoadResult:
    """New donors: individuals keyed by name and surname, legal entities by name alone."""
    d = ctx.records("donation_feed").select(
        F.col("donation_ref").alias("ref"), "bank_book_number",
        clean("donor_name").alias("name"), clean("donor_surname").alias("surname"),
        clean("type_of_donor").alias("type_of_donor"))
    d = d.withColumn("name_key", F.upper("name")).withColumn("surname_key", F.upper("surname"))
    ok, rejects = _split(
        d, ctx, "campaign_donors", "donation_feed",
        (F.col("bank_book_number").isNull(), "null_value"),
        *_required_text("name", 20), (too_long("surname", 20), "too_long"),
        *_required_label("type_of_donor", DONOR_TYPES))
    stored = ctx.table("campaign_donors").select(
        name_key("name").alias("name_key"), name_key("surname").alias("surname_key"))
    # Null-safe, or a replay would add everyone without a surname again.
    people = ctx.unstored(ok.filter(F.col("type_of_donor") == "individual"), "campaign_donors",
                          ["name_key", "surname_key"], stored, null_safe=["surname_key"])
    people = first_per_key(people, ["name_key", "surname_key"], ["ref"])
    firms = ctx.unstored(ok.filter(F.col("type_of_donor") == "legal entity"), "campaign_donors", ["name_key"], stored)
    firms = first_per_key(firms, ["name_key"], ["ref"])
    new = people.unionByName(firms)
    accepted = ctx.ids(new, "campaign_donors", ["ref"])
    return LoadResult("campaign_donors", "donation_feed", lambda: accepted, rejects)


def load_income(ctx: LoadContext) -> LoadResult:
    """One income per donation record with a valid income type; never guarded.

    A run that stopped after it had given out its ids keeps them when it is restarted.
    """
    d = ctx.records("donation_feed").select(
        F.col("donation_ref").alias("ref"), clean("type_of_income").alias("type_of_income"))
    ok, rejects = _split(d, ctx, "finances_income", "donation_feed",
                         *_required_label("type_of_income", INCOME_TYPES))
    given = ctx.store.income_origin(ctx.run_id)
    again = not given.isEmpty()
    new = missing(ok, given, {"ref": "donation_ref"}) if again else ok
    accepted = ctx.ids(new, "finances_income", ["ref"]).withColumn("donation_ref", F.col("ref"))
    if again:
        kept = ok.join(given, F.col("ref") == F.col("donation_ref"))
        accepted = ctx.stage(kept.unionByName(accepted), "finances_income-again")
    return LoadResult("finances_income", "donation_feed", lambda: accepted, rejects)


def load_donations(ctx: LoadContext) -> LoadResult:
    """Links each income to the one donor with its bank book number; by default incomes of this run."""
    incomes = ctx.store.income_origin(None if ctx.rules.any_run else ctx.run_id).select(
        F.col("donation_ref").alias("ref"), F.col("finances_income_id").alias("financial_income_id"))
    d = ctx.records("donation_feed").select(
        F.col("donation_ref").alias("ref"), "bank_book_number", "amount_of_income")
    d = d.join(incomes, "ref")
    donors = ctx.table("campaign_donors").select("bank_book_number", "campaign_donors_id")
    d = match_counts(d, donors, ["bank_book_number"], "campaign_donors_id", "donor")
    d = d.select("ref", "financial_income_id", F.col("donor_id").alias("campaign_donor_id"),
                 "donor_matches", "amount_of_income",
                 amount_as_float("amount_of_income").alias("amount"))
    ok, rejects = _split(
        d, ctx, "finances_campaign_donors", "donation_feed",
        (F.col("donor_matches") == 0, "unresolved"), (F.col("donor_matches") > 1, "ambiguous"),
        (F.col("amount_of_income").isNull(), "null_value"),
        (F.col("amount_of_income").isNotNull() & F.col("amount").isNull(), "bad_amount"),
        (F.col("amount") <= 0, "not_positive"))
    ok = ok.withColumn("amount_of_income", F.col("amount"))
    ok = ctx.unstored(ok, "finances_campaign_donors", ["financial_income_id", "campaign_donor_id"])
    accepted = ctx.stage(ok, "finances_campaign_donors-accepted")
    return LoadResult("finances_campaign_donors", "donation_feed", lambda: accepted, rejects)


# -- parties, candidates, campaigns ------------------------------------------------------

def load_parties(ctx: LoadContext) -> LoadResult:
    c = ctx.records("campaign_feed").select(
        F.col("filing_ref").alias("ref"), clean("party_name").alias("name"))
    c = c.withColumn("name_key", F.upper("name"))
    ok, rejects = _split(c, ctx, "political_party", "campaign_feed", *_required_text("name", 45))
    stored = ctx.table("political_party").select(name_key("name").alias("name_key"))
    new = first_per_key(missing(ok, stored, ["name_key"]), ["name_key"], ["ref"])
    accepted = ctx.ids(new, "political_party", ["ref"])
    return LoadResult("political_party", "campaign_feed", lambda: accepted, rejects)


def _candidate_rows(ctx: LoadContext) -> DataFrame:
    c = ctx.records("campaign_feed").select(
        F.col("filing_ref").alias("ref"), clean("candidate_name").alias("name"),
        clean("candidate_surname").alias("surname"), clean("gender").alias("gender"),
        F.col("date_of_birth").alias("dob_text"), parse_date("date_of_birth").alias("date_of_birth"))
    return c.withColumn("name_key", F.upper("name")).withColumn("surname_key", F.upper("surname"))


def _new_candidates(ctx: LoadContext, rows: DataFrame) -> DataFrame:
    stored = ctx.table("candidates").select(
        name_key("name").alias("name_key"), name_key("surname").alias("surname_key"))
    new = first_per_key(missing(rows, stored, ["name_key", "surname_key"]),
                        ["name_key", "surname_key"], ["ref"])
    return ctx.ids(new, "candidates", ["ref"])


def load_candidates(ctx: LoadContext) -> LoadResult:
    ok, rejects = _split(
        _candidate_rows(ctx), ctx, "candidates", "campaign_feed",
        *_required_text("name", 20), *_required_text("surname", 20),
        *_required_label("gender", GENDERS), *_required_date("dob_text", "date_of_birth"))
    return LoadResult("candidates", "campaign_feed", lambda: _new_candidates(ctx, ok), rejects)


def candidate_batch(ctx: LoadContext) -> DataFrame:
    """The candidates the feed would add if no record were rejected (for all-or-nothing
    appends): guard, in-batch rule and ids applied to every distinct filing."""
    return _new_candidates(ctx, _candidate_rows(ctx))


def load_campaigns(ctx: LoadContext) -> LoadResult:
    c = ctx.records("campaign_feed").select(
        F.col("filing_ref").alias("ref"), name_key("party_name").alias("party_key"),
        *_name_keys("cand", "candidate_name", "candidate_surname"))
    c = ctx.lookup(c, ix.party_index(ctx.store), ["party_key"])
    c = ctx.lookup(c, ix.candidate_index(ctx.store), ["cand_key", "cand_surname_key"])
    ok, rejects = _split(
        c, ctx, "political_campaign", "campaign_feed",
        (F.col("political_party_id").isNull() | F.col("candidates_id").isNull(), "unresolved"))
    pairs = ok.select("ref", "political_party_id", "candidates_id")
    pairs = ctx.unstored(pairs, "political_campaign", ["political_party_id", "candidates_id"])
    pairs = first_per_key(pairs, ["political_party_id", "candidates_id"], ["ref"])
    accepted = ctx.ids(pairs, "political_campaign", ["ref", "political_party_id", "candidates_id"])
    return LoadResult("political_campaign", "campaign_feed", lambda: accepted, rejects)


# -- addresses ----------------------------------------------------------------------------

def _load_named(ctx: LoadContext, table: str, name_col: str, feed_col: str) -> LoadResult:
    a = ctx.records("address_feed").select(
        F.col("address_ref").alias("ref"), clean(feed_col).alias(name_col))
    a = a.withColumn("name_key", F.upper(name_col))
    ok, rejects = _split(a, ctx, table, "address_feed",
                         (is_blank(name_col), "null_value"), (too_long(name_col, 20), "too_long"))
    stored = ctx.table(table).select(name_key(name_col).alias("name_key"))
    new = first_per_key(missing(ok, stored, ["name_key"]), ["name_key"], ["ref"])
    accepted = ctx.ids(new, table, ["ref"])
    return LoadResult(table, "address_feed", lambda: accepted, rejects)


def load_streets(ctx: LoadContext) -> LoadResult:
    return _load_named(ctx, "street", "street_name", "street_name")


def load_cities(ctx: LoadContext) -> LoadResult:
    return _load_named(ctx, "city", "city_name", "city_name")


def load_districts(ctx: LoadContext) -> LoadResult:
    """One candidate per district name, from its lowest address reference."""
    a = ctx.records("address_feed").select(
        F.col("address_ref").alias("ref"), clean("district_name").alias("district_name"),
        name_key("district_name").alias("district_key"),
        clean("postcode_number").alias("postcode_number"), name_key("city_name").alias("city_key"))
    # Records without a district name form one group, as NULLs do in SQL grouping.
    a = a.withColumn("__unnamed", F.col("district_key").isNull()).withColumn(
        "__name", F.coalesce(F.col("district_key"), F.lit("")))
    cand = first_per_key(a, ["__unnamed", "__name"], ["ref"]).drop("__unnamed", "__name")
    cities = ctx.table("city").select(name_key("city_name").alias("city_key"), "city_id")
    cand = match_counts(cand, cities, ["city_key"], "city_id", "city")
    stored = ctx.table("district")
    stored_codes = (stored.select("postcode_number").distinct()
                    .withColumn("code_stored", F.lit(True)))
    firsts = cand.groupBy("postcode_number").agg(F.min("ref").alias("code_first_ref"))
    cand = left_lookup(left_lookup(cand, firsts, ["postcode_number"]), stored_codes,
                       ["postcode_number"])
    ok, rejects = _split(
        cand, ctx, "district", "address_feed",
        (is_blank("district_name"), "null_value"), (too_long("district_name", 20), "too_long"),
        (is_blank("postcode_number"), "null_value"), (too_long("postcode_number", 20), "too_long"),
        (F.col("city_matches") == 0, "unresolved"), (F.col("city_matches") > 1, "ambiguous"),
        (F.col("code_stored") | (F.col("code_first_ref") < F.col("ref")), "key_taken"))
    ok = missing(ok, stored.select(name_key("district_name").alias("district_key")), ["district_key"])
    ok = ctx.absent(ok, "district", "city_id", [name_key("district_name")])
    accepted = ctx.ids(ok, "district", ["ref"])
    return LoadResult("district", "address_feed", lambda: accepted, rejects)


def load_district_streets(ctx: LoadContext) -> LoadResult:
    a = ctx.records("address_feed").select(
        F.col("address_ref").alias("ref"), name_key("district_name").alias("district_key"),
        name_key("street_name").alias("street_key"))
    districts = ctx.table("district").select(name_key("district_name").alias("district_key"),
                                             "district_id")
    streets = ctx.table("street").select(name_key("street_name").alias("street_key"), "street_id")
    a = ctx.lookup(ctx.lookup(a, districts, ["district_key"]), streets, ["street_key"])
    ok, rejects = _split(a, ctx, "district_street", "address_feed",
                         (F.col("district_id").isNull() | F.col("street_id").isNull(), "unresolved"))
    pairs = ok.select("ref", "district_id", "street_id")
    pairs = ctx.unstored(pairs, "district_street", ["district_id", "street_id"])
    pairs = first_per_key(pairs, ["district_id", "street_id"], ["ref"])
    accepted = ctx.ids(pairs, "district_street", ["ref", "district_id", "street_id"])
    return LoadResult("district_street", "address_feed", lambda: accepted, rejects)


def load_addresses(ctx: LoadContext) -> LoadResult:
    a = ctx.records("address_feed").select(
        F.col("address_ref").alias("ref"), name_key("district_name").alias("district_key"),
        name_key("street_name").alias("street_key"),
        clean("building_number").alias("building_number"),
        clean("apartment_number").alias("apartment_number"))
    a = ctx.lookup(a, ix.district_street_index(ctx.store), ["district_key", "street_key"])
    ok, rejects = _split(
        a, ctx, "registration_info", "address_feed",
        (F.col("district_street_id").isNull(), "unresolved"),
        *_required_text("building_number", 10), *_required_text("apartment_number", 10))
    ok = ctx.absent(ok, "registration_info", "district_street_id",
                    [F.col("district_street_id"), name_key("building_number"), name_key("apartment_number")])
    accepted = ctx.ids(ok, "registration_info", ["ref", "district_street_id"])
    return LoadResult("registration_info", "address_feed", lambda: accepted, rejects)


# -- voters and elections --------------------------------------------------------------

def _address_keys() -> list[Column]:
    return [name_key("district_name").alias("district_key"),
            name_key("street_name").alias("street_key"),
            name_key("building_number").alias("building_key"),
            name_key("apartment_number").alias("apartment_key")]


def load_voters(ctx: LoadContext) -> LoadResult:
    v = ctx.records("voter_feed").select(
        F.col("registration_ref").alias("ref"), "passport_number",
        clean("name").alias("name"), clean("surname").alias("surname"),
        F.col("date_of_birth").alias("dob_text"), parse_date("date_of_birth").alias("date_of_birth"),
        clean("gender").alias("gender"), *_address_keys())
    keys = ["district_key", "street_key", "building_key", "apartment_key"]
    v = match_counts(v, ix.address_index(ctx.store), keys, "registration_id", "address")
    v = v.withColumn("registration_id", F.col("address_id"))
    ok, rejects = _split(
        v, ctx, "people_info", "voter_feed",
        (F.col("address_matches") == 0, "unresolved"), (F.col("address_matches") > 1, "ambiguous"),
        (F.col("passport_number").isNull(), "null_value"),
        *_required_text("name", 20), *_required_text("surname", 20),
        *_required_date("dob_text", "date_of_birth"), *_required_label("gender", GENDERS))
    ok = ctx.unstored(ok, "people_info", ["passport_number"])
    if not ctx.rules.by_row:
        ok = ctx.unstored(ok, "people_info", ["registration_id"])
    ok = ctx.stage(ok, "people_info-guarded")
    first = first_per_key(ok, ["passport_number"], ["ref"])
    taken = (ok.join(first.select("ref"), "ref", "left_anti")
             .select(F.lit("voter_feed").alias("feed"), F.col("ref").alias("record_ref"),
                     F.lit("people_info").alias("table_name"), F.lit("key_taken").alias("reason")))
    accepted = ctx.stage(first, "people_info-accepted")
    return LoadResult("people_info", "voter_feed", lambda: accepted, rejects.unionByName(taken))


def load_elections(ctx: LoadContext) -> LoadResult:
    p = ctx.records("poll_feed").select(
        F.col("poll_ref").alias("ref"), *_address_keys(),
        F.col("voting_date").alias("date_text"), parse_date("voting_date").alias("voting_date"),
        "number_of_people_who_voted", clean("type_of_votes").alias("type_of_votes"))
    keys = ["district_key", "street_key", "building_key", "apartment_key"]
    p = match_counts(p, ix.address_index(ctx.store), keys, "registration_id", "address")
    ok, rejects = _split(
        p, ctx, "elections", "poll_feed",
        (F.col("address_matches") == 0, "unresolved"), (F.col("address_matches") > 1, "ambiguous"),
        *_required_date("date_text", "voting_date"),
        (F.col("voting_date") <= F.lit(EARLIEST_VOTING_DATE).cast("date"), "date_too_early"),
        (F.col("number_of_people_who_voted").isNull(), "null_value"),
        *_optional_label("type_of_votes", VOTE_TYPES))
    ok = ctx.absent(ok, "elections", "address_id", [F.col("address_id"), F.col("voting_date")])
    accepted = ctx.ids(ok, "elections", ["ref"])
    return LoadResult("elections", "poll_feed", lambda: accepted, rejects)


# Name keys by which feeds name a poll and a campaign.
POLL = ("district_key", "street_key", "voting_date")
CAMPAIGN = ("party_key", "cand_key", "cand_surname_key")


def _poll_keys(date_col: str = "voting_date") -> list[Column]:
    return [name_key("district_name").alias("district_key"),
            name_key("street_name").alias("street_key"),
            F.col(date_col).alias("date_text"), parse_date(date_col).alias("voting_date")]


def load_participation(ctx: LoadContext) -> LoadResult:
    """Voter and election pairs from the turnout feed.

    Record checks (known passport, known poll) are semi-joins against key sets; the pairs
    come from distinct (passport, poll) tuples, so repeated turnout rows of one voter and
    a hot poll shrink before the fan-out to elections.
    """
    t = ctx.records("turnout_feed").select(
        F.col("turnout_ref").alias("ref"), "passport_number", *_poll_keys())
    people = ctx.table("people_info").select("passport_number").distinct().withColumn(
        "voter_known", F.lit(True))
    elections = ix.election_index(ctx.store)
    polls = elections.groupBy("district_key", "street_key", "voting_date").agg(
        F.lit(True).alias("poll_known"), (F.count("*") > 1).alias("several_polls"))
    t = left_lookup(t, people, ["passport_number"])
    t = left_lookup(t, polls, ["district_key", "street_key", "voting_date"])
    if ctx.rules.strict:
        t = t.withColumn(SEVERAL, F.col("several_polls"))
    ok, rejects = _split(
        t, ctx, "people_elections", "turnout_feed",
        (F.col("passport_number").isNull() | F.col("voter_known").isNull(), "unresolved"),
        *_required_date("date_text", "voting_date"),
        (F.col("voting_date").isNotNull() & F.col("poll_known").isNull(), "unresolved"),
        materialise=True)

    def accept() -> DataFrame:
        # An election has one poll, so distinct tuples give distinct pairs.
        tuples = ok.select("passport_number", *POLL).distinct()
        pairs = tuples.join(elections, list(POLL)).select("passport_number", "elections_id")
        pairs = ctx.unstored(pairs, "people_elections", ["passport_number", "elections_id"])
        return ctx.stage(pairs, "people_elections-accepted")

    return LoadResult("people_elections", "turnout_feed", accept, rejects)


def _campaign_keys() -> list[Column]:
    return [name_key("party_name").alias("party_key"),
            *_name_keys("cand", "candidate_name", "candidate_surname")]


def load_results(ctx: LoadContext) -> LoadResult:
    """Votes per campaign and election.

    Records that name the same campaigns and poll are reduced to the first before they are
    multiplied by all campaigns and elections that match.
    """
    elections = ix.election_index(ctx.store)
    t = ctx.records("tally_feed").select(
        F.col("tally_ref").alias("ref"), *_campaign_keys(), *_poll_keys(),
        F.col("number_of_votes").alias("number_of_votes_for_candidates"))
    t = ctx.resolve(ctx.resolve_campaign(t), elections, POLL)
    ok, rejects = _split(
        t, ctx, "political_campaign_elections", "tally_feed",
        (F.col("political_campaign_id").isNull(), "unresolved"),
        *_required_date("date_text", "voting_date"),
        (F.col("voting_date").isNotNull() & F.col("elections_id").isNull(), "unresolved"))

    def accept() -> DataFrame:
        named = first_per_group(ok.drop("date_text"), [*CAMPAIGN, *POLL], ["ref"])
        pairs = ctx.matches(ctx.campaign_matches(named), elections, POLL).select(
            "ref", "political_campaign_id", "elections_id", "number_of_votes_for_candidates")
        pairs = ctx.unstored(pairs, "political_campaign_elections", ["political_campaign_id", "elections_id"])
        pairs = first_per_key(pairs, ["political_campaign_id", "elections_id"], ["ref"])
        return ctx.stage(pairs, "political_campaign_elections-accepted")

    return LoadResult("political_campaign_elections", "tally_feed", accept, rejects)


# -- volunteers, shifts and events ---------------------------------------------------------

def load_volunteers(ctx: LoadContext) -> LoadResult:
    v = ctx.records("volunteer_feed").select(
        F.col("volunteer_ref").alias("ref"), clean("name").alias("name"),
        clean("surname").alias("surname"), F.col("date_of_birth").alias("dob_text"),
        parse_date("date_of_birth").alias("date_of_birth"), clean("gender").alias("gender"),
        clean("roles").alias("roles"), clean("phone_number").alias("phone_number"),
        *_campaign_keys())
    v = ctx.resolve_campaign(v)
    ok, rejects = _split(
        v, ctx, "campaign_volunteers", "volunteer_feed",
        (F.col("political_campaign_id").isNull(), "unresolved"),
        *_required_text("name", 20), *_required_text("surname", 20),
        *_required_date("dob_text", "date_of_birth"), *_required_label("gender", GENDERS),
        (too_long("phone_number", 20), "too_long"))
    ok = ctx.absent(ctx.campaign_matches(ok), "campaign_volunteers", "political_campaign_id",
                    [F.col("political_campaign_id"), name_key("name"), name_key("surname"), F.col("date_of_birth")])
    accepted = ctx.ids(ok, "campaign_volunteers", ["ref", "political_campaign_id"])
    return LoadResult("campaign_volunteers", "volunteer_feed", lambda: accepted, rejects)


def _shifts(ctx: LoadContext, kind: str) -> DataFrame:
    return ctx.records("shift_feed").filter(clean("shift_kind") == kind)


def _times() -> list[Column]:
    return [F.col("start_time").alias("start_text"), parse_time("start_time").alias("start_time"),
            F.col("end_time").alias("end_text"), parse_time("end_time").alias("end_time")]


def load_election_shifts(ctx: LoadContext) -> LoadResult:
    """Shifts at polls. Records of an unknown kind are quarantined here, as no load takes them."""
    kind = F.coalesce(clean("shift_kind"), F.lit(""))
    s = ctx.records("shift_feed").filter(kind != "event").select(
        F.col("shift_ref").alias("ref"), (kind != "election").alias("unknown_kind"),
        *_name_keys("vol", "volunteer_name", "volunteer_surname"),
        name_key("party_name").alias("party_key"), *_poll_keys(), *_times())
    volunteer = ("vol_key", "vol_surname_key", "party_key")
    volunteers, elections = ix.volunteer_index(ctx.store, with_party=True), ix.election_index(ctx.store)
    s = ctx.resolve(ctx.resolve(s, volunteers, volunteer), elections, POLL)
    if ctx.rules.strict:
        s = s.withColumn(SEVERAL, F.col(SEVERAL) & ~F.col("unknown_kind"))
    ok, rejects = _split(
        s, ctx, "elections_campaign_volunteers", "shift_feed",
        (F.col("unknown_kind"), "bad_label"),
        *[(~F.col("unknown_kind") & failed, reason) for failed, reason in (
            (F.col("campaign_volunteers_id").isNull(), "unresolved"),
            (F.col("elections_id").isNull(), "unresolved"),
            *_required_time("start_text", "start_time"), *_required_time("end_text", "end_time"))])

    def accept() -> DataFrame:
        # A volunteer has one name and party and an election one poll, so the first record of each
        # such set of names gives every pair once.
        named = first_per_group(ok.drop("unknown_kind", "date_text", "start_text", "end_text"), [*volunteer, *POLL], ["ref"])
        pairs = ctx.matches(ctx.matches(named, elections, POLL), volunteers, volunteer).select(
            "ref", "elections_id", "campaign_volunteers_id", "start_time", "end_time")
        pairs = ctx.unstored(pairs, "elections_campaign_volunteers", ["elections_id", "campaign_volunteers_id"])
        return ctx.stage(pairs, "elections_campaign_volunteers-accepted")

    return LoadResult("elections_campaign_volunteers", "shift_feed", accept, rejects)


def load_events(ctx: LoadContext) -> LoadResult:
    """Events from the rally feed, appended only while the events table is empty.

    With the rule ``by_row`` an event is skipped only if one with the same five values is stored.
    """
    r = ctx.records("rally_feed").select(
        F.col("rally_ref").alias("ref"), clean("type_of_event").alias("type_of_event"),
        "number_of_spectators", "number_of_mentions_on_social_networks",
        "number_of_mentions_on_television", F.col("date_of_events").alias("date_text"),
        parse_date("date_of_events").alias("date_of_events"))
    if not ctx.rules.by_row and not ctx.store.is_empty("events"):
        empty = ctx.stage(r.limit(0).withColumn("events_id", F.lit(None).cast("long")), "events-none")
        return LoadResult("events", "rally_feed", lambda: empty, _no_rejects(ctx))
    ok, rejects = _split(
        r, ctx, "events", "rally_feed",
        *_optional_label("type_of_event", EVENT_TYPES),
        (F.col("date_text").isNotNull() & F.col("date_of_events").isNull(), "bad_date"))
    sent = [name_key("type_of_event"), *map(F.col, (
        "number_of_spectators", "number_of_mentions_on_social_networks",
        "number_of_mentions_on_television", "date_of_events"))]
    accepted = ctx.ids(ctx.absent(ok, "events", None, sent), "events", ["ref"])
    return LoadResult("events", "rally_feed", lambda: accepted, rejects)


def load_event_shifts(ctx: LoadContext) -> LoadResult:
    s = _shifts(ctx, "event").select(
        F.col("shift_ref").alias("ref"), *_name_keys("vol", "volunteer_name", "volunteer_surname"),
        F.col("event_date").alias("date_text"), parse_date("event_date").alias("event_day"),
        *_times())
    volunteer = ("vol_key", "vol_surname_key")
    volunteers, events = ix.volunteer_index(ctx.store, with_party=False), ix.event_index(ctx.store)
    s = ctx.resolve(ctx.resolve(s, events, ["event_day"]), volunteers, volunteer)
    ok, rejects = _split(
        s, ctx, "campaign_volunteers_events", "shift_feed",
        *_required_date("date_text", "event_day"),
        (F.col("event_day").isNotNull() & F.col("events_id").isNull(), "unresolved"),
        (F.col("campaign_volunteers_id").isNull(), "unresolved"),
        *_required_time("start_text", "start_time"), *_required_time("end_text", "end_time"))

    def accept() -> DataFrame:
        # As for election shifts: an event has one day, so no pair comes twice.
        named = first_per_group(ok.drop("date_text", "start_text", "end_text"), [*volunteer, "event_day"], ["ref"])
        pairs = ctx.matches(ctx.matches(named, events, ["event_day"]), volunteers, volunteer).select(
            "ref", "events_id", "campaign_volunteers_id", "start_time", "end_time")
        pairs = ctx.unstored(pairs, "campaign_volunteers_events", ["events_id", "campaign_volunteers_id"])
        return ctx.stage(pairs, "campaign_volunteers_events-accepted")

    return LoadResult("campaign_volunteers_events", "shift_feed", accept, rejects)


def load_event_campaigns(ctx: LoadContext) -> LoadResult:
    r = ctx.records("rally_feed").select(
        F.col("rally_ref").alias("ref"), *_campaign_keys(),
        F.col("date_of_events").alias("date_text"), parse_date("date_of_events").alias("event_day"))
    events = ix.event_index(ctx.store)
    r = ctx.resolve(ctx.resolve_campaign(r), events, ["event_day"])
    ok, rejects = _split(
        r, ctx, "events_campaign", "rally_feed",
        (F.col("date_text").isNotNull() & F.col("event_day").isNull(), "bad_date"),
        (F.col("political_campaign_id").isNull(), "unresolved"),
        (F.col("event_day").isNotNull() & F.col("events_id").isNull(), "unresolved"),
        (F.col("date_text").isNull(), "unresolved"))

    def accept() -> DataFrame:
        # Distinct campaigns of a day first: each then meets the day's events once, however many
        # records name it.
        named = ctx.campaign_matches(ok.drop("ref", "date_text").distinct())
        named = named.select("event_day", "events_id", "political_campaign_id").distinct()
        pairs = ctx.matches(named, events, ["event_day"]).select("events_id", "political_campaign_id")
        pairs = ctx.unstored(pairs, "events_campaign", ["events_id", "political_campaign_id"])
        return ctx.stage(pairs, "events_campaign-accepted")

    return LoadResult("events_campaign", "rally_feed", accept, rejects)


# Loads in dependency order: each sees the rows appended by those before it.
LOADS: tuple[tuple[str, Callable[[LoadContext], LoadResult]], ...] = (
    ("campaign_donors", load_donors),
    ("finances_income", load_income),
    ("finances_campaign_donors", load_donations),
    ("political_party", load_parties),
    ("candidates", load_candidates),
    ("political_campaign", load_campaigns),
    ("street", load_streets),
    ("city", load_cities),
    ("district", load_districts),
    ("district_street", load_district_streets),
    ("registration_info", load_addresses),
    ("people_info", load_voters),
    ("elections", load_elections),
    ("people_elections", load_participation),
    ("political_campaign_elections", load_results),
    ("campaign_volunteers", load_volunteers),
    ("elections_campaign_volunteers", load_election_shifts),
    ("events", load_events),
    ("campaign_volunteers_events", load_event_shifts),
    ("events_campaign", load_event_campaigns),
)

LOAD_BY_TABLE = dict(LOADS)

# The feed each load reads its records from.
FEED_OF_LOAD: dict[str, str] = {
    "campaign_donors": "donation_feed", "finances_income": "donation_feed",
    "finances_campaign_donors": "donation_feed", "political_party": "campaign_feed",
    "candidates": "campaign_feed", "political_campaign": "campaign_feed",
    "street": "address_feed", "city": "address_feed", "district": "address_feed",
    "district_street": "address_feed", "registration_info": "address_feed",
    "people_info": "voter_feed", "elections": "poll_feed", "people_elections": "turnout_feed",
    "political_campaign_elections": "tally_feed", "campaign_volunteers": "volunteer_feed",
    "elections_campaign_volunteers": "shift_feed", "events": "rally_feed",
    "campaign_volunteers_events": "shift_feed", "events_campaign": "rally_feed",
}


def shared_feeds(tables: Sequence[str]) -> frozenset[str]:
    """Feeds read by more than one of ``tables``' loads."""
    feeds = [FEED_OF_LOAD[t] for t in tables]
    return frozenset(f for f in feeds if feeds.count(f) > 1)


@dataclass
class LoadOutcome:
    table: str
    appended: int
    rejected: int
    result: LoadResult


def _append_incomes(ctx: LoadContext, incomes: DataFrame) -> int:
    """Append the run's incomes, each once however often the run is restarted.

    The ids and the donations they belong to are written first. A restarted run finds them,
    and appends only the incomes that are not stored yet.
    """
    given, unplanned, unstored = ctx.store.income_origin(ctx.run_id), incomes, incomes
    if not given.isEmpty():
        key = ["finances_income_id"]
        unplanned = ctx.stage(missing(incomes, given, key), "finances_income-unplanned")
        unstored = ctx.stage(missing(incomes, ctx.table("finances_income"), key), "finances_income-unstored")
    ctx.store.record_income_origin(unplanned, ctx.run_id)
    ctx.store.append("finances_income", unstored, ctx.load_date)
    return incomes.count()


def check_load(ctx: LoadContext, table: str) -> LoadResult:
    """Find and quarantine the records that a load rejects, once per run.

    Rejects are materialised first, outside the lock that serialises appends to the shared
    quarantine table, so that concurrent loads compute them in parallel.
    """
    if table not in ctx.results:
        result = LOAD_BY_TABLE[table](ctx)
        result.rejects = ctx.stage(result.rejects, f"{table}-rejects")
        ctx.store.quarantine(result.rejects, ctx.load_date)
        ctx.results[table] = result
    return ctx.results[table]


def run_load(ctx: LoadContext, table: str) -> LoadOutcome:
    """Run one load: quarantine its rejects, validate and append its rows."""
    result = check_load(ctx, table)
    rejected = result.rejects.select("record_ref").distinct().count()
    if table == "finances_income":
        appended = _append_incomes(ctx, result.accepted)
    else:
        appended = ctx.store.append(table, result.accepted, ctx.load_date)
    return LoadOutcome(table, appended, rejected, result)
