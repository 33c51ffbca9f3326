"""Repeated passages against a brute-force search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from airlens.llm import repeats


def brute(texts, least):
    """Per text the byte ranges covered by a string of `least` bytes that also starts elsewhere."""
    seen = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        inside = [False] * len(t)
        for i in range(len(t) - least + 1):
            if seen[t[i:i + least]] > 1:
                inside[i:i + least] = [True] * least
        out.append(repeats.runs_of_true(np.array(inside, bool)))
    return out


def brute_groups(texts, least):
    """Every string of `least` bytes or more that occurs twice and that no byte extends at all of its places."""
    joined, starts = b"".join(texts), {sum(map(len, texts[:k])) for k in range(len(texts))}
    places, at = defaultdict(list), 0
    for t in texts:
        for i in range(len(t)):
            for j in range(i + least, len(t) + 1):
                places[t[i:j]].append((at + i, at + j, j == len(t)))
        at += len(t)
    out = set()
    for s, found in places.items():
        if len(found) > 1:
            before = {("edge", a) if a in starts else joined[a - 1] for a, _, _ in found}
            after = {("edge", b) if last else joined[b] for _, b, last in found}
            if len(before) > 1 and len(after) > 1:
                out.add((s, tuple(sorted(a for a, _, _ in found))))
    return out


@pytest.mark.parametrize("least", [1, 3, 6])
def test_maximal_repeats_match_brute_force(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = [bytes(rng.choices(b"ab" if rng.random() < 0.5 else b"abcd", k=rng.randrange(14))) for _ in range(rng.randrange(1, 6))]
        positions, groups = repeats.maximal_repeats(texts, least)
        joined = b"".join(texts)
        got = [(joined[positions[i]:positions[i] + n], tuple(sorted(positions[i:j + 1].tolist()))) for n, i, j in groups]
        assert len(got) == len(set(got))
        assert set(got) == brute_groups(texts, least), texts
        assert repeats.covered(texts, least) == brute(texts, least)


@pytest.mark.parametrize("group", [20_000, 3])
def test_removal_matches_brute_force(spark, group):
    rng = random.Random(group)
    passages = ["".join(rng.choices("abcdefgh ", k=k)) for k in (20, 24, 30, 60, 200)]
    texts = []
    for _ in range(300):
        parts = [rng.choice(passages) if rng.random() < 0.3 else "".join(rng.choices("abcdefgh é", k=rng.randrange(40))) for _ in range(6)]
        texts.append("".join(parts))
    texts += [texts[0], texts[0], None, "", "x" * 500, "ab" * 300, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs, repeats.RepeatRules(least=24, group=group)).collect()}
    raw = [(t or "").encode() for t in texts]
    for k, spans in enumerate(brute(raw, 24)):
        assert [(s.lo, s.hi) for s in rows[k].removed] == spans, k
        inside = {i for lo, hi in spans for i in range(lo, hi)}
        assert bytes(rows[k].kept) == bytes(b for i, b in enumerate(raw[k]) if i not in inside)
        assert rows[k].n_bytes == len(raw[k])


def test_odd_rows_have_defined_results(odd_docs, no_docs):
    rows = {r.doc_id: r for r in repeats.remove_repeats(odd_docs).collect()}
    raw = {r.doc_id: (r.text or "").encode() for r in odd_docs.select("doc_id", "text").collect()}
    want = brute(list(raw.values()), 200)
    assert {k: [(s.lo, s.hi) for s in r.removed] for k, r in rows.items()} == dict(zip(raw, want))
    assert repeats.remove_repeats(no_docs).count() == 0
