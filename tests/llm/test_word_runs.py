"""Periodic runs against a brute-force search."""

import hashlib
import random

import pytest

from airlens.llm import word_runs


def brute_runs(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        at = q
        while at < len(words):
            start = at - q
            while at < len(words) and words[at] == words[at - q]:
                at += 1
            run = words[start:at]
            shorter = any(run[p:] == run[:-p] for p in range(1, q))
            if len(run) >= max(least, 2 * q) and not shorter:
                found.append((start, len(run), q))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 3, 5, 12])
def test_runs_match_brute_force(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 4])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            loop = words[:rng.randrange(1, 12)]
            words[rng.randrange(len(words)):] = loop * 5
        assert word_runs.word_runs(words, least) == brute_runs(words, least), words


def test_collapsing_keeps_the_first_period_of_each_run():
    words = b"say a b c a b c a b c a b c a b now".split()
    runs = word_runs.word_runs(words)
    assert runs == [(1, 14, 3)]
    assert word_runs.collapse_runs(words, runs) == b"say a b c now"


def test_odd_rows_have_defined_results(spark, odd_docs, no_docs, schema):
    looping = "x y\x1c z\n" * 30
    more = spark.createDataFrame([(900, looping, None, None, None, *["c"] * 14), (900, looping, None, None, None, *["c"] * 14)], schema)
    rows = word_runs.describe_runs(odd_docs.unionByName(more)).collect()
    texts = {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()} | {900: looping}
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = brute_runs(words, 12) if len(words) < 5000 else []
        assert (r.n_runs, r.n_words) == (len(runs), len(words))
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        if not runs:
            assert (r.start, r.length, r.period, r.exponent_milli) == (None,) * 4
            assert r.collapsed_sha256 == hashlib.sha256(b" ".join(words)).hexdigest()
    assert [(r.start, r.length, r.period, r.exponent_milli) for r in rows if r.doc_id == 900] == [(0, 60, 2, 30000)] * 2
    assert word_runs.describe_runs(no_docs).count() == 0
