"""Model queries against direct numpy statements over the DuckDB kept pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from streamfeatures.plans import models, rides
from tests.conftest import data_dir, duck, odd_dir


def kept(folder):
    con = duck(folder)
    return con.execute(rides.kept_sql(60, "SELECT city, estimate_mins, duration_secs, scaled_error, start_ts, ride_id FROM kept")).fetchall()


def by_city(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_matches_numpy(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    got = {r.city: r for r in models.estimate_calibration_per_city(spark, path).collect()}
    want = {}
    for city, rows in by_city(kept(path)).items():
        x = np.array([r[1] for r in rows], float)
        y = np.array([r[2] for r in rows], float) / 60
        if len(set(x)) < 2:
            continue
        slope, intercept = np.polyfit(x, y, 1)
        rmse = math.sqrt(np.mean((y - (intercept + slope * x)) ** 2))
        want[city] = (len(rows), intercept, slope, rmse)
    assert set(got) == set(want)
    for city, (n, a, b, e) in want.items():
        g = got[city]
        assert g.rides == n
        assert math.isclose(g.intercept, a, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(g.slope, b, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(g.rmse, e, rel_tol=1e-6, abs_tol=1e-6)


def huber_dense(e, c):
    lo, hi = e.min() - c, e.max() + c
    for _ in range(200):
        mid = (lo + hi) / 2
        if np.sum(np.clip(e - mid, -c, c)) > 0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_robust_bias_matches_dense_solve(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    got = {r.city: r for r in models.robust_city_bias(spark, path).collect()}
    rows = by_city(kept(path))
    assert set(got) == set(rows)
    for city, rs in rows.items():
        e = np.array([r[3] for r in rs], float) / 60
        med = float(np.median(e))
        s = 1.4826 * float(np.median(np.abs(e - med)))
        want = med if s == 0 else huber_dense(e, 1.345 * s)
        assert got[city].rides == len(e)
        assert math.isclose(got[city].mean_bias, float(e.mean()), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[city].robust_bias, want, rel_tol=1e-6, abs_tol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_duration_model_beats_estimate(spark, folder):
    path = data_dir(folder)
    pred = models.ride_duration_model(spark, path)
    rows = models.with_model_inputs(rides.kept_pairs(*rides.load(spark, path), "minutes"))
    _, test = models.split_train_test(rows)
    assert pred.count() == test.count()
    joined = test.join(pred, ["ride_id", "start_ts"])
    from pyspark.sql import functions as F

    m = joined.agg(
        F.avg(F.abs(F.col("predicted_secs") - F.col("duration_secs"))).alias("model"),
        F.avg(F.abs(F.col("estimate_mins") * 60 - F.col("duration_secs"))).alias("baseline"),
    ).first()
    assert m.model <= 0.9 * m.baseline, (m.model, m.baseline)


def test_drift_baseline_is_the_earlier_hours(spark):
    from collections import defaultdict

    path = data_dir("sf0.01")
    hours = defaultdict(list)
    for city, e, end in duck(path).execute(
        rides.kept_sql(60, "SELECT city, scaled_error / 60.0, timezone('UTC', end_ts) FROM kept")
    ).fetchall():
        hours[(city, end.replace(minute=0, second=0, microsecond=0, tzinfo=None))].append(e)
    got = {(r.city, r.hour_start): r for r in models.bias_drift_detection(spark, path).collect()}
    assert set(got) == set(hours)
    by_city = defaultdict(list)
    for (city, hour) in sorted(hours):
        by_city[city].append(hour)
    for city, hs in list(by_city.items())[:3]:
        earlier = []
        for h in hs:
            values = hours[(city, h)]
            r = got[(city, h)]
            assert r.rides == len(values)
            assert math.isclose(r.bias, float(np.mean(values)), abs_tol=1e-9)
            if earlier:
                assert math.isclose(r.baseline_bias, float(np.mean(earlier)), abs_tol=1e-9)
            else:
                assert r.baseline_bias is None and r.drift is False
            earlier += values


def test_anomaly_scores_cover_every_kept_ride(spark):
    path = data_dir("sf0.01")
    scored = models.duration_anomaly_model(spark, path)
    n = duck(path).execute(rides.kept_sql(60, "SELECT count(*) FROM kept")).fetchone()[0]
    assert scored.count() == n
    flagged = scored.filter("is_anomaly").count()
    assert 0 < flagged < 0.1 * n
    from pyspark.sql import functions as F

    medians = scored.groupBy("city").agg(F.percentile_approx("score", 0.5).alias("m")).collect()
    assert all(abs(r.m) < 0.5 for r in medians)
