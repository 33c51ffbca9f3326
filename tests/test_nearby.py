"""Estimates from nearby stations and similar names, on rows written by hand."""

import datetime as dt
import random

import pytest

from airlens.operators import forecast


def test_similar_names_are_suggested_first(spark):
    requests = spark.createDataFrame([(1, "DELHI", "CO"), (2, "Dehli", "CO"), (3, "", "CO"), (4, "Dehli", "CO"), (5, "Known", "CO"), (6, "x", "XYZ"), (7, "São", "CO")],
                                     "request_id long, name string, pollutant string")
    resolved = spark.createDataFrame([(5, "Known"), (1, None)], "request_id long, city string")
    cities = spark.createDataFrame([("CO", c) for c in ("Delhi", "Delft", "Agra", "Sao")], "pollutant_id string, city string")
    got = {}
    for r in forecast.suggest_similar_cities(requests, resolved, cities, k=2).orderBy("request_id", "position").collect():
        got.setdefault(r.request_id, []).append((r.position, r.city, r.distance))
    assert got == {1: [(1, "Delhi", 0), (2, "Delft", 2)], 2: [(1, "Delhi", 2), (2, "Delft", 3)], 4: [(1, "Delhi", 2), (2, "Delft", 3)],
                   7: [(1, "Sao", 1), (2, "Agra", 4)]}
