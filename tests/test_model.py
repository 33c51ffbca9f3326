"""Boosted delta models: they learn a planted signal, and a stored model predicts the same after loading."""

import datetime as dt
import random

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from airlens.config import TrainingParams
from airlens.operators import model


def _rows(spark, n=600, seed=7):
    rnd = random.Random(seed)
    start = dt.date(2026, 1, 1)
    rows = []
    for i in range(n):
        x1, x2 = rnd.uniform(-1, 1), rnd.uniform(-1, 1)
        # The change depends on x1 only; x2 is noise the model must ignore.
        rows.append((f"c{i % 6}", start + dt.timedelta(days=i // 6), x1, x2, 4.0 * x1 + rnd.gauss(0, 0.3)))
    return spark.createDataFrame(rows, "city string, date date, x1 double, x2 double, target_1 double")


PARAMS = TrainingParams(max_trees=40, learning_rate=0.2, max_bins=32)


def test_model_beats_no_change_on_a_planted_signal(spark):
    rows = _rows(spark)
    train = rows.where(F.col("date") < dt.date(2026, 3, 20))
    test = rows.where(F.col("date") >= dt.date(2026, 3, 20))
    m = model.fit_delta_model(train, ["x1", "x2"], 1, PARAMS)
    scored = model.predict_delta(m, test, ["x1", "x2"])
    mae, naive = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("target_1"))), F.avg(F.abs("target_1"))
    ).first()
    assert 1 <= m.getNumTrees <= PARAMS.max_trees
    assert mae < 0.5 * naive


def test_a_stored_model_predicts_the_same(spark):
    rows = _rows(spark, n=240, seed=3)
    m = model.fit_delta_model(rows, ["x1", "x2"], 1, TrainingParams(max_trees=8, max_bins=16))
    path = f"{spark.conf.get('spark.checkpoint.dir')}/model-roundtrip-{random.getrandbits(40):x}"
    m.save(path)
    again = GBTRegressionModel.load(path)
    assert (again.getNumTrees, again.treeWeights) == (m.getNumTrees, m.treeWeights)
    before = model.predict_delta(m, rows, ["x1", "x2"]).select("city", "date", F.col("prediction").alias("a"))
    after = model.predict_delta(again, rows, ["x1", "x2"]).select("city", "date", F.col("prediction").alias("b"))
    worst = before.join(after, ["city", "date"]).agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst == 0.0
