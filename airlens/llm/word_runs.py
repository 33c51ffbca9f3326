"""Periodic runs: stretches of words that repeat themselves at a fixed distance, such as looping model output.

A suffix automaton over the words of a text holds every repeated phrase. Its suffix links form a tree, and each
appended word walks from its own state to the root, recolouring the path with its position. Each stretch of one
colour on the way tells where the phrases of that stretch ended last and how long they are: when that end is no
further back than the phrase is long, the text has a square there, and the longest such phrase gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices

RUNS_SCHEMA = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(link, length, ends): each state's suffix link and longest phrase, and the state of every prefix."""
    step, link, length, ends, last = [{}], [-1], [0], [], 0
    for word in words:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            to = step[at][word]
            if length[to] > length[at] + 1:
                split = len(step)
                step.append(step[to].copy())
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = split
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = split
                    at = link[at]
                to = split
            link[new] = to
        ends.append(new)
        last = new
    return link, length, ends


def chain_heads(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's heavy chain, so that every path to the root crosses few chains."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy, head = [1] * len(link), [-1] * len(link), list(range(len(link)))
    for at in reversed(order[1:]):
        size[link[at]] += size[at]
    for at in order[1:]:
        if heavy[link[at]] < 0 or size[at] > size[heavy[link[at]]]:
            heavy[link[at]] = at
    for at in order[1:]:
        if heavy[link[at]] == at:
            head[at] = head[link[at]]
    return head


def runs_of(words: list[int], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` words and two periods, unsorted.

    The links don't change once the automaton stands, so the recoloured paths need no cutting and linking of
    trees: each heavy chain keeps its coloured segments on a stack, the one nearest the root on top.
    """
    link, length, ends = suffix_automaton(words)
    head = chain_heads(link, length)
    chains: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for now, at in enumerate(ends):
        seen = -1
        while at > 0:
            top, depth = head[at], length[at]
            segments = chains.setdefault(top, [])
            before = []
            while segments and segments[-1][0] <= depth:
                before.append(segments.pop())
            if segments and (not before or before[-1][0] < depth):
                before.append((depth, segments[-1][1]))
            segments.append((depth, now))
            # From the deepest segment up: the first of a colour has the longest phrase that ended there.
            for shared, end in reversed(before):
                if end != seen:
                    seen = end
                    period = now - end
                    if shared >= period:
                        found[end - shared + 1, period] = now
            at = link[top]
    return [(start, end - start + 1, period) for (start, period), end in found.items() if end - start + 1 >= least]


def repeating_stretches(words: list[bytes], least: int) -> list[tuple[int, int]]:
    """(first, end) of the stretches that can hold a run.

    In a run, half of its least length recurs one period away. So every run lies in a stretch covered by
    phrases of that many words that recur within half the stretch's length; all other text is left out.
    """
    n = (least + 1) // 2
    if len(words) < max(least, 2):
        return []
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    near = np.full(len(grams), len(words) + 1)
    gap = order[same + 1] - order[same]
    near[order[same]] = gap
    near[order[same + 1]] = np.minimum(near[order[same + 1]], gap)
    at = np.flatnonzero(near <= len(words) // 2)
    while len(at):
        cut = np.flatnonzero(np.diff(at) > n)
        first, last = at[np.r_[0, cut + 1]], at[np.r_[cut, len(at) - 1]] + n
        stretch = np.repeat(last - first, np.diff(np.r_[0, cut + 1, len(at)]))
        keep = (2 * near[at] <= stretch) & (stretch >= least)
        if keep.all():
            return list(zip(first.tolist(), last.tolist()))
        at = at[keep]
    return []


def word_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text's words, by start and then period."""
    runs = []
    for first, end in repeating_stretches(words, least):
        ids: dict[bytes, int] = {}
        runs += [(first + s, n, q) for s, n, q in runs_of([ids.setdefault(w, len(ids)) for w in words[first:end]], least)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that a run repeats after its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def find_word_runs(docs: DataFrame, least: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, runs, collapsed) of every row.

    Words are what white space separates (space, tab and line breaks of ASCII). A run is a stretch of at least
    `least` words and two periods in which words one period apart are identical, period being the smallest such
    distance, and which no neighbouring word extends. collapsed is the text with only the first period of each
    run. Null and empty texts have no words, no runs and an empty collapsed text. Repeated rows are judged each.
    Each text is judged by itself, in whichever task holds it; a stretch that repeats itself takes about a
    kilobyte of memory a word, other text a few bytes.
    """
    if least < 2:
        raise ValueError("a run has at least two words")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            n_words, runs, collapsed = [], [], []
            for raw in batch.column("text").cast(pa.binary()).to_pylist():
                words = raw.split() if raw else []
                found = word_runs(words, least)
                n_words.append(len(words))
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                collapsed.append(collapse_runs(words, found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(runs, _RUNS_TYPE),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, RUNS_SCHEMA).withColumnRenamed("id", key)


def describe_runs(docs: DataFrame, least: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts as the longest, then the one of the smaller period; without runs its
    columns are null. exponent_milli is how often the period fits into the run, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = find_word_runs(docs, least, key, text).withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
