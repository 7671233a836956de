"""Reports without reference SQL, checked against brute force or exact bounds."""

import datetime as dt

import pandas as pd
from feeds import T0, stored_party, write_feeds
from pollbook.plans import reports


def test_unknown_party_names_ranked(spark):
    # Made-up party names for the test: Zeta is unknown in two feeds, Omega in one.
    feeds = write_feeds(spark, political_party=[stored_party(1, "Alpha")],
                        campaign_feed=[(1, "Beta", "A", "B", "male", "1970-1-1", T0)],
                        tally_feed=[(1, " zeta"), (2, "ALPHA"), (2, "ALPHA"), (3, "beta"), (4, None)],
                        volunteer_feed=[(1, "N", "S", "1970-1-1", "male", None, None, "Zeta")],
                        rally_feed=[(1, None, 1, 1, 1, "2020-1-1", "Omega")])
    got = [tuple(r) for r in reports.top_unknown_party_names(feeds).collect()]
    assert got == [(1, "ZETA", 2), (2, "OMEGA", 1)]


def test_overlaps_found_once_across_buckets(spark):
    # Made-up shifts: 1 and 2 overlap 30 minutes across an hour boundary, 3 touches 2,
    # 4 spans a day and overlaps all, 5 is another person, 6 ends before it starts.
    shifts = [(1, "election", "Ann", "Lee", None, None, None, None, None, "2024-1-1 08:00", "2024-1-1 10:30", T0),
              (2, "event", "ann ", "LEE", None, None, None, None, None, "2024-1-1 10:00", "2024-1-1 12:00", T0),
              (3, "event", "Ann", "Lee", None, None, None, None, None, "2024-1-1 12:00", "2024-1-1 13:00", T0),
              (4, "event", "Ann", "Lee", None, None, None, None, None, "2023-12-31 20:00", "2024-1-2 1:00", T0),
              (5, "event", "Bob", "Lee", None, None, None, None, None, "2024-1-1 08:00", "2024-1-1 10:30", T0),
              (6, "event", "Ann", "Lee", None, None, None, None, None, "2024-1-1 09:00", "2024-1-1 08:00", T0)]
    feeds = write_feeds(spark, shift_feed=shifts)
    got = sorted((r.shift_ref_a, r.shift_ref_b, r.overlap_minutes) for r in reports.overlapping_shifts(feeds).collect())
    assert got == [(1, 2, 30.0), (1, 4, 150.0), (2, 4, 120.0), (3, 4, 60.0)]


def test_a_shift_of_thousands_of_years_overlaps_others(spark):
    # Made-up shifts; the first has a mistyped year.
    times = [("2024-1-1 08:00", "9999-1-1 10:30"), ("2024-1-1 10:00", "2024-1-1 12:00"), ("2031-5-1 10:00", "2031-5-1 10:01")]
    feeds = write_feeds(spark, shift_feed=[(i, "event", "Ann", "Lee", None, None, None, None, None, *t, T0) for i, t in enumerate(times)])
    got = sorted((r.shift_ref_a, r.shift_ref_b, r.overlap_minutes) for r in reports.overlapping_shifts(feeds).collect())
    assert got == [(0, 1, 120.0), (0, 2, 1.0)]


def _union_find_clusters(voters: pd.DataFrame) -> dict[int, tuple[int, int]]:
    v = voters.drop_duplicates("registration_ref")
    parent = {r: r for r in v.registration_ref}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(row):
        d = pd.to_datetime(str(row.date_of_birth).strip(), format="%Y-%m-%d", errors="coerce")
        ok = isinstance(row.date_of_birth, str) and pd.notna(d)
        import re
        ok = ok and re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", row.date_of_birth.strip()) is not None
        if not ok or row["name"] is None or row.surname is None:
            return None
        return (row["name"].strip().upper(), row.surname.strip().upper(), d.date())

    for col in ("passport", "person"):
        first = {}
        for _, row in v.iterrows():
            k = row.passport_number if col == "passport" else key(row)
            if k is None or (col == "passport" and pd.isna(k)):
                continue
            if k in first:
                a, b = find(first[k]), find(row.registration_ref)
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = row.registration_ref
    groups: dict[int, list[int]] = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    return {r: (min(g), len(g)) for g in groups.values() if len(g) > 1 for r in g}
