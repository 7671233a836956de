import math
import os
from pathlib import Path

import duckdb
import pytest

from pollbook.session import local_session

DATA = Path(os.environ["TEST_DATA_DIR"])

TABLES = ("political_party", "candidates", "donation_feed", "campaign_feed", "address_feed",
          "voter_feed", "poll_feed", "turnout_feed", "tally_feed", "volunteer_feed",
          "shift_feed", "rally_feed")


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, "pollbook-tests")
    yield session


def folder(name: str) -> str:
    return str(DATA / name)


def duck(feed_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "is_finite"):
        return round(float(v), 6)
    return v


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Compare two row multisets; floats compare with a relative tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
