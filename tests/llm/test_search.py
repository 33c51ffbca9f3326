"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from airlens.llm import search
from airlens.session import new_run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, queries, best=10):
    counts = {k: Counter(terms(t)) for k, t in texts.items()}
    n = sum(bool(c) for c in counts.values())
    total = sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for q, text in queries.items():
        scored = []
        for k, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, k))
        out |= {(q, rank, k, -s) for rank, (s, k) in enumerate(sorted(scored)[:best], 1)}
    return out


@pytest.mark.parametrize("rules", [search.SearchRules(), search.SearchRules(best=3, block=2000, short=0.1, step=4, queries=7)])
def test_search_matches_scoring_every_document(spark, odd_docs, rules):
    rng = random.Random(3)
    words = [f"{c}{k}" for k in range(40) for c in ("a", "É", "Z")]
    chances = [1 / (1 + k) for k in range(len(words))]
    texts = {k: " ".join(rng.choices(words, chances, k=rng.randrange(60))) for k in range(1000, 1400)}
    texts |= {2000 + k: texts[1000 + k % 3] for k in range(30)}
    texts |= {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    queries = {k: ", ".join(rng.choices(words, chances, k=rng.randrange(1, 12))) for k in range(40)}
    queries |= {50: None, 51: "", 52: "?!", 53: "unseen", 54: "fox0 Brown3 привет"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame(list(queries.items()), "query long, text string")
    folder = new_run_dir(spark, "search_test")
    index = search.build_index(docs, f"{folder}/index", rules)
    got = {tuple(r) for r in search.search(index, asked, f"{folder}/found", rules).collect()}
    assert got == brute(texts, queries, rules.best)


def test_empty_tables_find_nothing(spark, no_docs):
    folder = new_run_dir(spark, "search_test")
    index = search.build_index(no_docs, f"{folder}/index")
    asked = spark.createDataFrame([(1, "one")], "query long, text string")
    assert search.search(index, asked, f"{folder}/found").count() == 0
    assert search.search(index, asked.limit(0), f"{folder}/none").count() == 0
