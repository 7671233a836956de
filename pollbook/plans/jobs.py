"""Store jobs: full rebuild, replay, intakes of one feed, and the daily incremental load.

Every job runs loads through ``run_load`` in dependency order, so each load sees what the
loads before it appended, quarantines its rejects and validates before it writes. The
jobs return one summary row per table they touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollbook.model import LOAD_ORDER
from pollbook.plans.loads import (
    FEED_OF_LOAD,
    LoadContext,
    LoadOutcome,
    LoadRules,
    check_load,
    run_load,
    shared_feeds,
)
from pollbook.session import settings
from pollbook.sources.compaction import WHOLE_BUCKETS, compact
from pollbook.sources.feeds import FEEDS, Feeds
from pollbook.sources.store import CampaignStore

SUMMARY_SCHEMA = "table_name string, appended_rows bigint, rejected_rows bigint"

# Tables each intake job fills, parents first.
DONATION_TABLES = ("campaign_donors", "finances_income", "finances_campaign_donors")
REGISTRATION_TABLES = ("political_party", "candidates", "political_campaign")
ADDRESS_TABLES = ("street", "city", "district", "district_street", "registration_info")
SHIFT_TABLES = ("elections_campaign_volunteers", "campaign_volunteers_events")
RALLY_TABLES = ("events", "events_campaign")

# Model tables that each load reads besides its own target. A load can start as soon as
# the loads of these tables are done; loads of one level run as concurrent Spark jobs.
READS: dict[str, tuple[str, ...]] = {
    "campaign_donors": (), "finances_income": (),
    "finances_campaign_donors": ("campaign_donors", "finances_income"),
    "political_party": (), "candidates": (),
    "political_campaign": ("political_party", "candidates"),
    "street": (), "city": (), "district": ("city",),
    "district_street": ("district", "street"),
    "registration_info": ("district_street", "district", "street"),
    "people_info": ("registration_info",), "elections": ("registration_info",),
    "people_elections": ("people_info", "elections"),
    "political_campaign_elections": ("political_campaign", "elections"),
    "campaign_volunteers": ("political_campaign",),
    "elections_campaign_volunteers": ("campaign_volunteers", "elections"),
    "events": (),
    "campaign_volunteers_events": ("events", "campaign_volunteers"),
    "events_campaign": ("events", "political_campaign"),
}


def load_levels(tables: Sequence[str]) -> list[list[str]]:
    """Group ``tables`` (in load order) into levels whose loads do not read each other."""
    level: dict[str, int] = {}
    for t in tables:
        level[t] = 1 + max((level[p] for p in READS[t] if p in level), default=-1)
    out: list[list[str]] = [[] for _ in range(1 + max(level.values(), default=-1))]
    for t in tables:
        out[level[t]].append(t)
    return out


def with_parents(tables: Iterable[str]) -> list[str]:
    """``tables`` and all tables that their loads read, in load order."""
    found: set[str] = set()
    more = set(tables)
    while more:
        found |= more
        more = {p for t in more for p in READS[t]} - found
    return [t for t in LOAD_ORDER if t in found]


# Tables that some load reads; the others only hold what their own loads found.
PARENTS = tuple(t for t in LOAD_ORDER if any(t in reads for reads in READS.values()))

# The two reference tables that a new store starts from.
SEED_TABLES = ("political_party", "candidates")


@dataclass
class StoreRun:
    """A store and what each load of the run did."""

    store: CampaignStore
    context: LoadContext
    outcomes: dict[str, LoadOutcome]
    seeded: dict[str, int] | None = None

    def summary(self, tables: Sequence[str] | None = None, with_rejects: bool = True) -> DataFrame:
        """Rows appended and records rejected per table; appended rows include the
        reference rows copied into a new dataset."""
        names = list(tables or LOAD_ORDER)
        seeded = self.seeded or {}
        rows = [(t, seeded.get(t, 0) + self.outcomes[t].appended, self.outcomes[t].rejected)
                for t in names]
        df = self.store.spark.createDataFrame(rows, SUMMARY_SCHEMA)
        return df if with_rejects else df.drop("rejected_rows")

    def appended(self, table: str) -> DataFrame:
        return self.context.results[table].rows


def new_store(spark: SparkSession, feeds: Feeds, with_audit: bool = True,
              store: CampaignStore | None = None) -> CampaignStore:
    """Drop and create the dataset, then copy in the stored parties and candidates."""
    store = (store or CampaignStore(spark)).rebuild(with_audit)
    for t in SEED_TABLES:
        store.append(t, feeds.stored(t), None, keep_audit=True)
    return store


def run_loads(store: CampaignStore, feeds: Feeds, tables: Sequence[str],
              load_date: str | None = None, run_id: str | None = None,
              feed_day: str | None = None, rules: LoadRules = LoadRules()) -> StoreRun:
    """Run the loads of ``tables`` in order and log each completed table.

    With a ``run_id`` already in the log, tables logged by that run are not loaded again,
    so a stopped run can be restarted without writing a table twice.
    """
    run_id = run_id or uuid.uuid4().hex
    done = store.logged(run_id)
    ctx = LoadContext(store, feeds, load_date, rules, run_id=run_id, shared_feeds=shared_feeds(tables))

    def one(table: str) -> LoadOutcome:
        if table in done:
            return LoadOutcome(table, done[table][0], done[table][1], None)
        outcome = run_load(ctx, table)
        store.log_load(run_id, table, outcome.appended, outcome.rejected, load_date, feed_day)
        return outcome

    return StoreRun(store, ctx, _parents_first(tables, one))


def _parents_first(tables: Sequence[str], load: Callable[[str], LoadOutcome]) -> dict[str, LoadOutcome]:
    """``load`` every table after those it reads; tables of one level at the same time."""
    outcomes: dict[str, LoadOutcome] = {}
    for level in load_levels(list(tables)):
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for outcome in pool.map(load, level):
                outcomes[outcome.table] = outcome
    return outcomes


def rebuild(spark: SparkSession, feeds: Feeds, load_date: str | None = None,
            with_audit: bool = True, store: CampaignStore | None = None,
            rules: LoadRules = LoadRules()) -> StoreRun:
    """Full refresh: new dataset, seed tables, then all twenty loads parents first."""
    store = new_store(spark, feeds, with_audit, store)
    seeded = {t: store.table(t).count() for t in SEED_TABLES}
    run = run_loads(store, feeds, LOAD_ORDER, load_date, rules=rules)
    run.seeded = seeded
    return run


def begin(spark: SparkSession, feeds: Feeds, load_date: str | None = None) -> StoreRun:
    """A new store with the seed tables, and a run that ``extend`` adds loads to."""
    store = new_store(spark, feeds)
    seeded = {t: store.table(t).count() for t in SEED_TABLES}
    # A later call may read a feed again.
    ctx = LoadContext(store, feeds, load_date, run_id=uuid.uuid4().hex, shared_feeds=shared_feeds(LOAD_ORDER))
    return StoreRun(store, ctx, {}, seeded)


def extend(run: StoreRun, tables: Iterable[str], check: Iterable[str] = ()) -> StoreRun:
    """Fill ``tables`` as a full refresh does, after all tables they read; each table once per run.

    Of the tables in ``check``, the records that their loads reject are quarantined, without
    appending the others.
    """
    ctx, check = run.context, set(check)
    todo = [t for t in with_parents({*tables, *(p for t in check for p in READS[t])}) if t not in run.outcomes]
    checks = [t for t in LOAD_ORDER if t in check and t not in todo and t not in ctx.results]

    def one(table: str) -> LoadOutcome:
        outcome = run_load(ctx, table)
        run.store.log_load(ctx.run_id, table, outcome.appended, outcome.rejected, ctx.load_date)
        return outcome

    run.outcomes.update(_parents_first(todo, one))
    if checks:
        with ThreadPoolExecutor(max_workers=len(checks)) as pool:
            list(pool.map(lambda t: check_load(ctx, t), checks))
    return run


def strict_rebuild(spark: SparkSession, feeds: Feeds, load_date: str | None = None) -> DataFrame:
    """Full refresh that rejects records whose names match several stored rows.

    Returns, per model table, its rows and the records that were ambiguous there.
    """
    run = rebuild(spark, feeds, load_date, rules=LoadRules(strict=True))
    ambiguous = (run.store.table("quarantine").filter("reason = 'ambiguous'").groupBy("table_name")
                 .agg(F.countDistinct("feed", "record_ref").alias("ambiguous_rows")))
    return (run.summary(with_rejects=False).join(ambiguous, "table_name", "left")
            .fillna(0, ["ambiguous_rows"]))


def replay(run: StoreRun, load_date: str | None = None) -> StoreRun:
    """All twenty loads again over the same feeds against the filled store."""
    return run_loads(run.store, run.context.feeds, LOAD_ORDER, load_date)


def intake(spark: SparkSession, feeds: Feeds, tables: Sequence[str],
           load_date: str | None = None, store: CampaignStore | None = None,
           run_id: str | None = None) -> StoreRun:
    """Loads of one feed into a store (a new one holding only the seed tables by default)."""
    store = store or new_store(spark, feeds)
    return run_loads(store, feeds, tables, load_date, run_id)


def arrived(feeds: Feeds, wanted: Callable[[Column], Column]) -> Feeds:
    """The feed records whose arrival day is ``wanted``."""
    frames = {name: feeds.raw(name).filter(wanted(F.to_date(F.col(spec.arrival)))) for name, spec in FEEDS.items()}
    return feeds.with_overrides(**frames)


def day_feeds(feeds: Feeds, day: str) -> Feeds:
    """The feed records that arrived on ``day`` (by their arrival timestamp)."""
    return arrived(feeds, lambda d: d == F.lit(day).cast("date"))


class DayAlreadyLoaded(Exception):
    pass


def load_day(store: CampaignStore, feeds: Feeds, day: str, load_date: str | None = None) -> StoreRun:
    """Bring one day's deliveries into the store with all twenty loads.

    A day whose tables are all logged is refused a second time, because incomes are not
    guarded and would be created again. A day that stopped halfway goes on with the tables
    it had not written.
    """
    import datetime as _dt

    if _dt.date.fromisoformat(day) in store.loaded_days():
        raise DayAlreadyLoaded(day)
    return run_loads(store, day_feeds(feeds, day), LOAD_ORDER, load_date or day,
                     run_id=f"day-{day}", feed_day=day)


@dataclass
class LaterRun:
    """A store filled up to a day, and the run that brought later deliveries into it."""

    before: dict[str, int]
    run: StoreRun
    feeds: Feeds

    def summary(self) -> DataFrame:
        """Per model table, the rows stored before the run and those that it appended."""
        rows = [(t, self.before[t], self.run.outcomes[t].appended) for t in LOAD_ORDER]
        return self.run.store.spark.createDataFrame(
            rows, "table_name string, stored_rows bigint, appended_rows bigint")


def load_later(spark: SparkSession, feeds: Feeds, cutoff: str, load_date: str | None = None) -> LaterRun:
    """Fill a new store with the records from before ``cutoff``, then load all later ones.

    The first fill skips whatever has a stored parent row; the later deliveries are compared row
    by row, so a city can gain districts and an address residents. Records without an
    arrival time count as later.
    """
    day = F.lit(cutoff).cast("date")
    first = rebuild(spark, arrived(feeds, lambda d: d < day), load_date)
    before = {t: first.seeded.get(t, 0) + first.outcomes[t].appended for t in LOAD_ORDER}
    later = arrived(feeds, lambda d: d.isNull() | (d >= day))
    run = run_loads(first.store, later, LOAD_ORDER, load_date, rules=LoadRules(by_row=True))
    return LaterRun(before, run, feeds)


def retry_unresolved(later: LaterRun, load_date: str | None = None) -> LaterRun:
    """Load again the records that found no match for one of their names.

    Each load takes only the records that it left unresolved itself, after the loads of the
    tables it refers to. Records that load now leave the quarantine. Donations keep the income
    they have.
    """
    store = later.run.store
    before = {t: n + later.run.outcomes[t].appended for t, n in later.before.items()}
    held = store.stage(store.table("quarantine"), "quarantine-before")
    unresolved = held.filter("reason = 'unresolved'").select("table_name", "record_ref").distinct()

    def again(table: str) -> LoadOutcome:
        feed, ref = FEED_OF_LOAD[table], FEEDS[FEED_OF_LOAD[table]].ref
        refs = unresolved.filter(F.col("table_name") == table).select(F.col("record_ref").alias(ref))
        if refs.isEmpty():
            return LoadOutcome(table, 0, 0, None)
        records = later.feeds.raw(feed).join(refs, ref, "left_semi")
        run = run_loads(store, later.feeds.with_overrides(**{feed: records}), [table], load_date,
                        rules=LoadRules(by_row=True, any_run=True))
        return run.outcomes[table]

    outcomes = _parents_first(LOAD_ORDER, again)
    # What the retry found out about a record replaces what was held of it.
    kept = held.join(unresolved, ["table_name", "record_ref"], "left_anti")
    quarantined = store.table("quarantine")
    found = quarantined.exceptAll(held.select(quarantined.columns))
    store.publish("quarantine", kept.select(quarantined.columns).union(found))
    return LaterRun(before, StoreRun(store, later.run.context, outcomes), later.feeds)


def compact_store(store: CampaignStore, target_bytes: int) -> DataFrame:
    """Merge the small files of all model tables; returns rows and data files per table."""
    with settings(store.spark, WHOLE_BUCKETS), ThreadPoolExecutor(max_workers=4) as pool:
        done = list(pool.map(lambda t: (t, *compact(store, t, target_bytes)), LOAD_ORDER))
    return store.spark.createDataFrame(
        done, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def validated_candidates(run: StoreRun, load_date: str | None = None) -> DataFrame:
    """Append the candidate batch of the campaign feed only if every row is valid.

    The batch is what the candidate load would append if it rejected nothing: stored
    namesakes skipped, the first filing per name kept, ids assigned. One invalid row
    rejects the whole batch and the table stays unchanged.
    """
    from pollbook.model import TABLES
    from pollbook.operators.constraints import row_rules
    from pollbook.plans.loads import candidate_batch
    from pollbook.sources.store import BatchRejected

    ctx = LoadContext(run.store, run.context.feeds, load_date)
    batch = candidate_batch(ctx)
    spec = TABLES["candidates"]
    violating = row_rules(batch, spec).select("row_key").distinct().count()
    appended = 0
    if violating == 0:
        try:
            appended = run.store.append("candidates", batch, load_date)
        except BatchRejected as rejected:
            violating = rejected.violations
    return run.store.spark.createDataFrame(
        [("candidates", violating, appended)],
        "table_name string, violations bigint, appended bigint")


def audit_backfill(store: CampaignStore, change_date: str) -> DataFrame:
    """Add ``record_ts`` to every model table lacking it; stored rows read ``change_date``."""
    rows = []
    for t in LOAD_ORDER:
        added = store.add_audit_column(t, change_date)
        stamped = store.table(t).filter(F.col("record_ts") == F.lit(change_date).cast("date")).count()
        rows.append((t, added, stamped))
    return store.spark.createDataFrame(
        rows, "table_name string, added boolean, backfilled_rows bigint")


def first_delivery_day(feeds: Feeds) -> str:
    """The earliest arrival day over all feeds."""
    days = [feeds.raw(n).agg(F.min(F.to_date(F.col(s.arrival)))).first()[0] for n, s in FEEDS.items()]
    return min(d for d in days if d is not None).isoformat()
