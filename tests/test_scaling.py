"""Scaling statistics against quantiles computed in one piece, with many ties, and the bounds of the approximate form."""

import math
import random

import numpy as np
import pytest

from airlens.operators.scaling import robust_scale, value_ranges


def _rows(spark, by_pollutant):
    rows = [(p, float(v), 7.0) for p, values in by_pollutant.items() for v in values]
    selected = spark.createDataFrame([(p, f) for p in by_pollutant for f in ("a", "b")], "pollutant_id string, feature string")
    return spark.createDataFrame(rows, "pollutant_id string, a double, b double"), selected


@pytest.fixture(scope="module")
def values():
    rng = random.Random(3)
    return {
        "PM2.5": [1, 2, 3, 4, 5, 100],
        "NO2": [0, 0, 0, 0, 0, 1],
        "CO": [5],
        "SO2": [rng.choice([0, 0, 0, 1, 2.5, 40]) for _ in range(4_001)],
        "NH3": [rng.gauss(0, 10) for _ in range(20_002)],
    }


def test_exact_quantiles_interpolate_between_order_statistics(spark, values):
    rows, selected = _rows(spark, values)
    got = {(r.pollutant_id, r.feature): r for r in robust_scale(rows, selected, ["a", "b"]).collect()}
    assert len(got) == 2 * len(values)
    for p, v in values.items():
        want = np.quantile(v, [0.25, 0.5, 0.75])
        r = got[p, "a"]
        assert [r.q25, r.median, r.q75] == pytest.approx(list(want), abs=1e-12)
        assert r.iqr == pytest.approx(want[2] - want[0] or 1.0)
        assert (got[p, "b"].q25, got[p, "b"].median, got[p, "b"].iqr) == (7.0, 7.0, 1.0)
    assert (got["PM2.5", "a"].median, got["PM2.5", "a"].iqr, got["NO2", "a"].iqr) == (3.5, 2.5, 1.0)


def test_approximate_quantiles_lie_within_one_hundredth_of_their_rank(spark, values):
    rows, selected = _rows(spark, values)
    for r in robust_scale(rows, selected, ["a"], exact=False).collect():
        v = sorted(values[r.pollutant_id])
        for q, x in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            low, high = max(1, math.floor((q - 0.01) * len(v))), min(len(v), math.ceil((q + 0.01) * len(v)))
            assert v[low - 1] <= x <= v[high - 1]
        assert r.iqr == (r.q75 - r.q25 or 1.0)


def test_ranges_follow_the_order_of_values():
    values = np.array([-np.inf, -40.0, -39.0, -1e-300, -0.0, 0.0, 1e-300, 0.5, 39.0, 40.0, np.inf, np.nan])
    ranges = value_ranges(values)
    assert (np.diff(ranges) >= 0).all() and ranges[4] == ranges[5] and ranges[-1] > ranges[-2]


def test_exact_quantiles_read_wide_rows(spark, values, capsys):
    robust_scale(*_rows(spark, values), ["a", "b"]).explain()
    assert "Expand" not in capsys.readouterr().out  # one row per value and feature
