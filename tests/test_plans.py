"""Plan shape of the default paths: native expressions, equi-joins, pushed filters."""

from __future__ import annotations

import pytest

from streamfeatures.plans import records, rides
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_not_null_rule_reaches_the_scans(spark):
    import re

    df = rides.matched_rides(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = dict(
        (schema.split(":")[0], set(filters.split(", ")))
        for filters, schema in re.findall(r"PushedFilters: \[([^\]]*)\], ReadSchema: struct<([^>]*)>", text)
    )
    assert scans["start_ts"] == {"IsNotNull(start_ts)", "IsNotNull(ride_id)", "IsNotNull(estimate_mins)", "IsNotNull(city)"}
    assert scans["end_ts"] == {"IsNotNull(end_ts)", "IsNotNull(ride_id)"}
