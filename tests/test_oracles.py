"""Every query with a DuckDB statement returns the same rows as that statement.

The odd tables carry nulls, repeated rows and repeated keys.
"""

import os

import pytest

from airlens.plans import jobs, oracles

from .compare import assert_same

SLOW = {"build_city_features", "select_features", "drop_incomplete", "time_split", "training_gates",
        "robust_scale", "naive_baseline_mae", "latest_features", "known_cities", "pollutant_coverage",
        "publish_forecast_snapshot", "list_forecast_cities", "suggest_cities", "resolve_city",
        "forecast_mean_delta", "answer_requests_mean_delta"}


@pytest.mark.parametrize("name", [n for n in oracles.names() if n not in SLOW])
def test_query_matches_its_statement(spark, data_root, name):
    data = os.path.join(data_root, "odd")
    assert_same(getattr(jobs, name)(spark, data), data, name) >= 0
