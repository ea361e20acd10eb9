"""Corrected estimates against their SQL statements."""

from __future__ import annotations

import pytest

from streamfeatures.plans import corrections
from tests.conftest import assert_same, data_dir, duck, odd_dir, rows_of, sql_rows

CASES = [
    (corrections.bias_corrected_estimates, corrections.BIAS_CORRECTED_ESTIMATES_SQL),
    (corrections.bias_correction_backtest, corrections.BIAS_CORRECTION_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    assert_same(rows_of(query(spark, path)), sql_rows(duck(path), sql))
