"""Further queries against DuckDB statements and approximate-result bounds."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest

from streamfeatures.plans import monitoring, rides
from streamfeatures.streaming import jobs
from tests import bruteforce as bf
from tests.conftest import assert_same, data_dir, duck, odd_dir, rows_of, sql_rows

CASES = [
    (rides.dedup_city_bias_windows, rides.DEDUP_CITY_BIAS_WINDOWS_SQL),
    (rides.rejected_ride_pairs, rides.REJECTED_RIDE_PAIRS_SQL),
    (rides.expectation_violations, rides.EXPECTATION_VIOLATIONS_SQL),
    (rides.feature_key_violations, rides.FEATURE_KEY_VIOLATIONS_SQL),
    (jobs.publish_city_bias_features, rides.CITY_BIAS_WINDOWS_SQL),
]


def path_of(folder):
    return odd_dir() if folder == "odd" else data_dir(folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = path_of(folder)
    assert_same(rows_of(query(spark, path)), sql_rows(duck(path), sql))


def canonical(s):
    return unicodedata.normalize("NFC", s.strip()).lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_canonical_windows_merge_spellings(spark, folder):
    path = path_of(folder)
    got = rows_of(rides.canonical_city_bias_windows(spark, path))
    con = duck(path)
    con.create_function("canon", canonical, ["VARCHAR"], "VARCHAR")
    sql = rides._KEPT_PAIRS_SQL.replace("$SCALE", "60").replace("s.city\n  FROM ride_starts s", "canon(s.city) AS city\n  FROM ride_starts s")
    want = sql_rows(con, sql + "SELECT city, window_end, rides, bias FROM closed")
    assert_same(got, want)


def rank_bounds(values, q):
    v = sorted(values)
    n = len(v)
    lo = v[max(0, math.ceil((q - 0.01) * n) - 1)]
    hi = v[min(n - 1, max(0, math.ceil((q + 0.01) * n) - 1))]
    return lo, hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_lag_quantiles_within_rank_bounds(spark, folder):
    path = path_of(folder)
    lags = defaultdict(list)
    for r in bf.table(path, "start_records"):
        ts = bf.start_event_ts(r)
        if ts is None:
            continue
        arrival = bf.naive(r["arrival_ts"])
        lags[arrival.replace(minute=0, second=0, microsecond=0)].append((arrival - ts).total_seconds())
    got = {r.hour: r for r in monitoring.arrival_lag_quantiles(spark, path).collect()}
    assert set(got) == set(lags)
    for hour, values in lags.items():
        assert got[hour].records == len(values)
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo, hi = rank_bounds(values, q)
            assert lo - 1e-6 <= getattr(got[hour], name) <= hi + 1e-6


def test_window_end_alone_is_rejected_as_key(spark):
    from streamfeatures.plans.features import check_key

    windows = rides.city_bias_windows(spark, data_dir("sf0.01"))
    check_key(windows, ["city", "window_end"])
    with pytest.raises(ValueError):
        check_key(windows, ["window_end"])
