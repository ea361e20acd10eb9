"""City state at the start of rides, against SQL and for leaks from the future."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamfeatures.plans import model_inputs, rides
from tests.conftest import assert_same, data_dir, duck, odd_dir, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    found = model_inputs.eta_model_features(spark, path)
    assert_same(rows_of(found), sql_rows(duck(path), model_inputs.ETA_MODEL_FEATURES_SQL))


def test_later_rides_change_nothing(spark):
    starts, ends = rides.load(spark, data_dir())
    kept = rides.kept_pairs(starts, ends, "minutes").select("ride_id", "start_ts", "end_ts", "city", "estimate_mins", "duration_secs")
    until = kept.select(F.percentile_approx(F.unix_micros("start_ts"), 0.5)).first()[0]
    known = lambda df, time: df.where(F.unix_micros(time) <= until)
    every = model_inputs.with_city_state(kept, starts, ends).where(F.unix_micros("start_ts") <= until)
    # The rides that start until then are still asked for; those that end later add nothing yet.
    early = model_inputs.with_city_state(known(kept, "start_ts"), known(starts, "start_ts"), known(ends, "end_ts"))
    assert every.count() > 100 and rows_of(every) == rows_of(early)
