"""The command-line runner finds jobs by name and nothing else."""

from __future__ import annotations

import pytest

from streamfeatures.__main__ import find_job
from streamfeatures.plans import rides
from streamfeatures.streaming import jobs


def test_finds_jobs():
    assert find_job("city_bias_latest") is rides.city_bias_latest
    assert find_job("stream_city_bias_windows") is jobs.stream_city_bias_windows


@pytest.mark.parametrize("name", ["pair_rides", "_path", "nope", "F"])
def test_rejects_non_jobs(name):
    with pytest.raises(SystemExit):
        find_job(name)


def test_runs_a_job(spark, capsys):
    from streamfeatures.__main__ import main
    from tests.conftest import data_dir

    main(["city_bias_latest", data_dir("sf0.001"), "--show", "3"])
    assert "latest_bias" in capsys.readouterr().out
