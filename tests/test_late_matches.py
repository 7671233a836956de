"""Records are reduced before they are multiplied by all rows that their names match."""

import datetime as dt

from feeds import candidate, stored_party, write_feeds
from pollbook.plans import jobs
from pollbook.plans.loads import LoadContext

DAY = dt.datetime(2023, 5, 1, 9)


def test_rallies_of_one_day_meet_its_events_once_per_campaign(spark, monkeypatch):
    # Made-up records: four rallies on one day, three of which name the same party.
    feeds = write_feeds(
        spark, political_party=[stored_party(1, "Alpha")], candidates=[candidate(1, "Ann", "Lee")],
        campaign_feed=[(1, "Alpha", "Ann", "Lee", "female", "1980-01-01", DAY)],
        rally_feed=[(n, "online", n, 2, 3, "2023-04-01", party, None, None, DAY)
                    for n, party in enumerate(["Alpha", "alpha", "Alpha", "Omega"], 1)])
    multiplied, matches = [], LoadContext.matches

    def counted(ctx, resolved, dimension, on):
        multiplied.append(resolved.count())
        return matches(ctx, resolved, dimension, on)

    monkeypatch.setattr(LoadContext, "matches", counted)
    store = jobs.new_store(spark, feeds)
    jobs.run_loads(store, feeds, jobs.REGISTRATION_TABLES)
    summary = jobs.run_loads(store, feeds, jobs.RALLY_TABLES).summary(jobs.RALLY_TABLES)
    assert [tuple(r) for r in summary.collect()] == [("events", 4, 0), ("events_campaign", 4, 1)]
    assert multiplied == [1]
