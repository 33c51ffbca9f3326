"""Laws of the model-backed queries on the smallest tables.

Their values depend on the fitted trees, so instead of fixed rows these tests
check what must hold whatever the model: counts agree with the split, stored
models re-score identically, forecasts add up and are banded by their value,
and every request gets exactly one kind of answer.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlens.operators import forecast
from airlens.plans import jobs


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_training_counts_match_the_split(spark, data):
    metrics = {(r.pollutant_id, r.horizon): r for r in jobs.train_delta_models(spark, data).collect()}
    split = jobs.time_split(spark, data)
    complete = jobs.drop_incomplete(spark, data).join(split, ["pollutant_id", "date"])
    counts = {(r.pollutant_id, r.split): r["count"] for r in complete.groupBy("pollutant_id", "split").count().collect()}
    trained = {r.pollutant_id for r in jobs.training_gates(spark, data).where(F.col("skip_reason").isNull()).collect()}
    assert {p for p, _ in metrics} == trained
    for (p, h), r in metrics.items():
        assert h in (1, 2, 3)
        assert r.n_train == counts[(p, "train")] and r.n_test == counts[(p, "test")]
        assert r.model_mae >= 0 and r.naive_mae >= 0


def test_summary_and_evaluation_follow_the_metrics(spark, data):
    metrics = {(r.pollutant_id, r.horizon): r.model_mae for r in jobs.train_delta_models(spark, data).collect()}
    summary = jobs.training_summary(spark, data).collect()
    assert {(r.pollutant, r.horizon): r.test_mae for r in summary} == metrics
    assert {r.total_models for r in summary} == {len(metrics)}
    evaluated = {(r.pollutant_id, r.horizon): r.mae for r in jobs.evaluate_delta_models(spark, data).collect()}
    assert evaluated == metrics


def test_stored_models_rescore_identically(spark, data):
    rows = jobs.save_load_models(spark, data).collect()
    assert rows and all(r.max_abs_diff == 0.0 and r.n_trees >= 1 for r in rows)


def test_forecasts_add_up_and_are_banded_by_value(spark, data):
    fc = jobs.forecast_all_cities(spark, data).collect()
    latest = jobs.latest_features(spark, data).count()
    assert len(fc) == 3 * latest
    assert Counter((r.pollutant_id, r.city) for r in fc) == Counter(
        {k: 3 for k in {(r.pollutant_id, r.city) for r in fc}}
    )
    level_of = {}
    for r in fc:
        assert abs(r.prediction - r.today_value - r.delta) <= 0.01 + 1e-9
        assert level_of.setdefault((r.pollutant_id, r.prediction), r.level) == r.level
        assert r.out_of_range == (r.prediction < 0 or r.prediction >= 9999)


def test_every_request_gets_one_kind_of_answer(spark, data):
    answers = jobs.answer_forecast_requests(spark, data).collect()
    requests = jobs.normalize_request_keys(spark, data).count()
    by_request = {}
    for r in answers:
        by_request.setdefault(r.request_id, []).append(r)
    assert len(by_request) == requests
    for rows in by_request.values():
        kinds = {r.status for r in rows}
        assert len(kinds) == 1
        if kinds == {"ok"}:
            assert sorted(r.horizon for r in rows) == [1, 2, 3]
        else:
            assert len(rows) == 1 and rows[0].horizon is None and rows[0].prediction is None
    naive = jobs.compare_naive_baseline(spark, data).collect()
    assert len(naive) == sum(1 for r in answers if r.status == "ok")
    assert all(r.difference == round(r.prediction - r.naive, 2) or abs(r.difference - (r.prediction - r.naive)) < 0.006
               for r in naive)


def test_report_text_follows_each_row(spark, data):
    for r in jobs.report_columns(spark, data).collect():
        assert r.value_text == ("N/A" if r.prediction is None else f"{r.prediction:.2f}".replace("-0.00", "0.00"))
        assert r.unit == ("mg/m³" if r.pollutant_id == "CO" else "µg/m³")
        assert r.direction == ("up" if r.delta > 0 else "down" if r.delta < 0 else "flat")
        assert r.change_text.startswith("+") == (r.delta > 0)


def test_a_names_cities_are_compared_and_ranked_in_one_place(spark):
    # Names and cities made up for the test.
    asked = spark.createDataFrame([(1, "Alpho", "CO"), (2, "Alpho", "CO"), (3, "Bta", "NO2")], "request_id long, name string, pollutant string")
    unresolved = spark.createDataFrame([(1, None), (2, None), (3, None)], "request_id long, city string")
    cities = spark.createDataFrame([("CO", "Alpha"), ("CO", "Beta"), ("NO2", "Beta")], "pollutant_id string, city string")
    out = forecast.suggest_similar_cities(asked, unresolved, cities)
    assert sorted((r.request_id, r.position, r.city, r.distance) for r in out.collect()) == [
        (1, 1, "Alpha", 1), (1, 2, "Beta", 5), (2, 1, "Alpha", 1), (2, 2, "Beta", 5), (3, 1, "Beta", 1)]
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    ranking = plan[plan.index("Window [row_number"):]
    assert "Exchange" not in ranking[:ranking.index("HashJoin")]
