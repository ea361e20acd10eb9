"""Each ride query against its DuckDB statement, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from streamfeatures.plans import rides
from tests.conftest import assert_same, data_dir, duck, odd_dir, rows_of, sql_rows

CASES = [
    (rides.matched_rides, rides.MATCHED_RIDES_SQL),
    (rides.ride_epochs, rides.RIDE_EPOCHS_SQL),
    (rides.ride_durations, rides.RIDE_DURATIONS_SQL),
    (rides.ride_errors, rides.RIDE_ERRORS_SQL),
    (rides.ride_errors_minutes, rides.RIDE_ERRORS_MINUTES_SQL),
    (rides.city_bias_windows, rides.CITY_BIAS_WINDOWS_SQL),
    (rides.city_bias_windows_minutes, rides.CITY_BIAS_WINDOWS_MINUTES_SQL),
    (rides.city_bias_latest, rides.CITY_BIAS_LATEST_SQL),
    (rides.city_bias_latest_minutes, rides.CITY_BIAS_LATEST_MINUTES_SQL),
    (rides.city_ride_volume_windows, rides.CITY_RIDE_VOLUME_WINDOWS_SQL),
    (rides.city_bias_windows_delayed, rides.CITY_BIAS_WINDOWS_DELAYED_SQL),
    (rides.feature_staleness_per_city, rides.FEATURE_STALENESS_PER_CITY_SQL),
    (rides.city_bias_tumbling_hourly, rides.CITY_BIAS_TUMBLING_HOURLY_SQL),
    (rides.error_histogram_per_city, rides.ERROR_HISTOGRAM_PER_CITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    expected = sql_rows(duck(path), sql)
    actual = rows_of(query(spark, path))
    assert expected, "oracle returned no rows"
    assert_same(actual, expected)
