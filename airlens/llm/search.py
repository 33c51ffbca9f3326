"""Ranked lexical search over an inverted index kept in blocks of documents.

Each block is searched with a mix of two classic orders. The lists of a query's rarer terms are summed up term by term
into accumulators. From then on these count as one more list, with a bound on its scores, in a document-at-a-time
pass over the long lists of common terms: documents that can't reach the best scores so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices
from airlens.session import new_run_dir
from airlens.sources.tables import read_table, write_and_reload

# A term is a run of ASCII letters and digits and of all characters beyond ASCII; only A-Z are made lower case.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

INDEX_SCHEMA = "keys binary, lengths binary, terms array<string>, frequency array<int>, rows binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SearchRules:
    """best: documents returned for each query. block: bytes of text in one index block. short: postings that a query's
    short lists may hold together, as a share of the block's documents. step: documents judged at a time.
    queries: queries searched in one pass over the index; their terms go to every task, so this bounds their size."""

    best: int = 10
    block: int = 16 << 20
    short: float = 0.5
    step: int = 256
    queries: int = 10_000


def _index_block(keys: list[int], texts: list[bytes]) -> dict:
    """One index row: the documents' keys and lengths, and per term, in byte order, its documents and counts."""
    ids: dict[bytes, int] = {}
    found = [np.array([ids.setdefault(w, len(ids)) for w in terms_of(t)], np.int64) for t in texts]
    lengths = np.array([len(f) for f in found], np.int64)
    terms = sorted(ids)
    rank = np.empty(len(terms), np.int64)
    rank[[ids[t] for t in terms]] = np.arange(len(terms))
    pairs = rank[np.concatenate(found)] * len(texts) + np.repeat(np.arange(len(texts)), lengths)
    pairs, counts = np.unique(pairs, return_counts=True)
    frequency = np.bincount(pairs // max(1, len(texts)), minlength=len(terms))
    return {"keys": np.array(keys, "<i8").tobytes(), "lengths": lengths.astype("<i8").tobytes(), "terms": [t.decode() for t in terms],
            "frequency": frequency.tolist(), "rows": (pairs % max(1, len(texts))).astype("<i4").tobytes(), "counts": counts.astype("<i4").tobytes()}


def _index(batches: Iterator[pa.RecordBatch], rules: SearchRules) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("keys", pa.binary()), ("lengths", pa.binary()), ("terms", pa.list_(pa.string())), ("frequency", pa.list_(pa.int32())),
                        ("rows", pa.binary()), ("counts", pa.binary())])
    keys, texts, size = [], [], 0
    for batch in text_slices(batches, "text", 4 << 20):
        keys += batch.column("key").to_pylist()
        new = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        texts += new
        size += sum(map(len, new))
        if size >= rules.block:
            yield pa.RecordBatch.from_pylist([_index_block(keys, texts)], schema)
            keys, texts, size = [], [], 0
    if keys:
        yield pa.RecordBatch.from_pylist([_index_block(keys, texts)], schema)


def build_index(docs: DataFrame, folder: str, rules: SearchRules = SearchRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index every term of every text under folder, one row per block of documents, and return the index.

    Null and empty texts have no terms. A row that is repeated counts as a document each time.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return write_and_reload(docs.sparkSession, rows.mapInArrow(partial(_index, rules=rules), INDEX_SCHEMA), folder)


class Block:
    """The lists of some terms in one index block, with their scores against the whole corpus."""

    def __init__(self, row: dict, terms: pa.Array, weights: np.ndarray, n_documents: int, n_terms: int):
        self.keys = np.frombuffer(row["keys"], "<i8")
        sizes = row["frequency"].astype(np.int64)
        ends = np.cumsum(sizes)
        at = pc.index_in(terms, value_set=row["terms"])
        has = at.is_valid().to_numpy(zero_copy_only=False)
        at = at.fill_null(0).to_numpy(zero_copy_only=False)
        self.size = np.where(has, sizes[at], 0) if len(sizes) else np.zeros(len(terms), np.int64)
        self.end = np.cumsum(self.size)
        first = (ends - sizes)[at] if len(sizes) else self.size
        take = np.arange(self.end[-1] if len(self.end) else 0) + np.repeat(first - (self.end - self.size), self.size)
        self.rows = np.frombuffer(row["rows"], "<i4")[take].astype(np.int64)
        counts = np.frombuffer(row["counts"], "<i4")[take].astype(np.int64)
        norm = 100 - 90 + (90 * np.frombuffer(row["lengths"], "<i8") * n_documents) // max(1, n_terms)
        self.scores = np.repeat(weights, self.size) * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[self.rows]))
        self.bound = np.zeros(len(terms), np.int64)
        held = np.flatnonzero(self.size)
        if len(held):
            self.bound[held] = np.maximum.reduceat(self.scores, (self.end - self.size)[held])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.end[term] - self.size[term], self.end[term])
        return self.rows[part], self.scores[part]

    def best(self, terms: np.ndarray, floor: int, rules: SearchRules) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the documents that score best for the terms, those below floor left out.

        Equal scores go to the smaller key. A document's score is exact: short lists are summed whole, and each long
        list is looked up for every document that may still matter.
        """
        terms = terms[self.size[terms] > 0]
        terms = terms[np.argsort(self.size[terms], kind="stable")]
        n_short = int(np.searchsorted(np.cumsum(self.size[terms]), rules.short * len(self.keys), "right"))
        lists = [self.postings(t) for t in terms[n_short:]]
        bounds = self.bound[terms[n_short:]].tolist()
        if n_short:
            rows, scores = (np.concatenate(c) for c in zip(*(self.postings(t) for t in terms[:n_short])))
            rows, where = np.unique(rows, return_inverse=True)
            total = np.zeros(len(rows), np.int64)
            np.add.at(total, where, scores)
            lists.append((rows, total))
            bounds.append(int(total.max()))
        # Lists by rising bound: as long as the first ones together stay below the floor, no document that is only
        # in them can matter, so they propose no documents and are only looked up.
        order = sorted(range(len(lists)), key=bounds.__getitem__)
        lists, bounds = [lists[k] for k in order], np.array([bounds[k] for k in order], np.int64)
        below = np.cumsum(bounds)
        kept_rows, kept = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = 0
        while at < len(self.keys):
            free = int(np.searchsorted(below, floor, "left"))
            if free == len(lists):
                break
            leading = [rows[np.searchsorted(rows, at):] for rows, _ in lists[free:]]
            # The next documents of the leading lists; beyond the nearest end of these windows some may be missing.
            ends = [int(rows[rules.step - 1]) + 1 if len(rows) >= rules.step else len(self.keys) for rows in leading]
            until = min(ends)
            found = np.unique(np.concatenate([rows[:np.searchsorted(rows, until)] for rows in leading]))
            total = np.zeros(len(found), np.int64)
            for k in range(len(lists) - 1, -1, -1):
                if k < free:
                    may = total + below[k] >= floor
                    found, total = found[may], total[may]
                if not len(found):
                    break
                rows, scores = lists[k]
                place = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
                total += np.where(rows[place] == found, scores[place], 0)
            kept_rows, kept = np.r_[kept_rows, found], np.r_[kept, total]
            good = (kept >= floor) & (kept > 0)
            kept_rows, kept = kept_rows[good], kept[good]
            top = np.lexsort((self.keys[kept_rows], -kept))[:rules.best]
            kept_rows, kept = kept_rows[top], kept[top]
            if len(kept) == rules.best:
                floor = max(floor, int(kept[-1]))
            at = until
        return kept_rows, kept


def _search(batches: Iterator[pa.RecordBatch], terms: list[str], weights: list[int], queries: list[tuple[int, list[int]]],
            n_documents: int, n_terms: int, rules: SearchRules) -> Iterator[pa.RecordBatch]:
    """The best documents of each query over all blocks of a task; what one block finds raises the floor for the next."""
    wanted, weight = pa.array(terms, pa.string()), np.array(weights, np.int64)
    lists = [np.array(t, np.int64) for _, t in queries]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        for n in range(batch.num_rows):
            row = {c: batch.column(c)[n] for c in batch.schema.names}
            row = {c: v.as_py() if pa.types.is_binary(v.type) else v.values for c, v in row.items()}
            row["frequency"] = row["frequency"].to_numpy(zero_copy_only=False)
            block = Block(row, wanted, weight, n_documents, n_terms)
            for q, (keys, scores) in enumerate(best):
                floor = int(scores[-1]) if len(scores) == rules.best else 1
                rows, new = block.best(lists[q], floor, rules)
                if len(rows):
                    keys, scores = np.r_[keys, block.keys[rows]], np.r_[scores, new]
                    top = np.lexsort((keys, -scores))[:rules.best]
                    best[q] = keys[top], scores[top]
    sizes = [len(k) for k, _ in best]
    if sum(sizes):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([q for q, _ in queries], np.int64), sizes)), pa.array(np.concatenate([k for k, _ in best])),
             pa.array(np.concatenate([s for _, s in best]))], names=["query", "key", "score"])


def _ranked(found: DataFrame, best: int, *share) -> DataFrame:
    w = Window.partitionBy("query", *share).orderBy(F.col("score").desc(), "key")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= best)


def search(index: DataFrame, queries: DataFrame, folder: str, rules: SearchRules = SearchRules(), key: str = "query", text: str = "text") -> DataFrame:
    """(query, rank, key, score): the best documents of each query, those without a common term left out.

    With N documents that have a term, L terms in all and df documents with a term, the term weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms that holds it tf times gets
    w * ((10^9 tf) div (1000 tf + 8m)) for it, where m = 10 + (90 n N) div L. Each term of a query counts once, and
    equal scores are ranked by key. Queries without terms, and null or empty ones, find nothing; query keys are
    whole numbers and unique. Queries are searched in passes of a bounded number, whose terms go to every task.
    """
    spark = index.sparkSession
    asked = queries.select(F.col(key).cast("long").alias("query"), F.col(text).alias("text"))
    sizes = lambda: index.select("lengths").mapInArrow(_count_lengths, "documents long, terms long")
    total = sizes().agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    passes, part = [], []
    for row in asked.toLocalIterator():
        part.append((row["query"], sorted({t.decode() for t in terms_of((row["text"] or "").encode())})))
        if len(part) == rules.queries:
            passes.append(_search_pass(spark, index, part, total, rules, f"{folder}/{len(passes)}"))
            part = []
    if part or not passes:
        passes.append(_search_pass(spark, index, part, total, rules, f"{folder}/{len(passes)}"))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    # In two steps, so that no task ranks what all tasks found for a query.
    found = _ranked(found, rules.best, F.pmod(F.xxhash64("key"), F.lit(64))).drop("rank")
    return _ranked(found, rules.best).select("query", F.col("rank").cast("int").alias("rank"), "key", "score")


def _count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.frombuffer(b, "<i8") for b in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_pydict({"documents": [int((n > 0).sum()) for n in lengths], "terms": [int(n.sum()) for n in lengths]})


def _search_pass(spark: SparkSession, index: DataFrame, queries: list[tuple[int, list[str]]], total, rules: SearchRules, folder: str) -> DataFrame:
    terms = sorted({t for _, found in queries for t in found})
    wanted = spark.createDataFrame([(t,) for t in terms], "term string")
    lists = index.select(F.explode(F.arrays_zip("terms", "frequency")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.frequency").alias("n"))
    held = lists.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * total[0] + 2) / (2 * F.col("df") + 1)))
    weights = {r["term"]: r["w"] for r in held.select("term", weight.alias("w")).collect()}
    terms = sorted(weights)
    place = {t: n for n, t in enumerate(terms)}
    part = [(q, [place[t] for t in found if t in place]) for q, found in queries]
    run = partial(_search, terms=terms, weights=[weights[t] for t in terms], queries=part, n_documents=total[0], n_terms=total[1], rules=rules)
    return write_and_reload(spark, index.mapInArrow(run, "query long, key long, score long"), folder)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    folder = new_run_dir(spark, "search")
    index = build_index(read_table(spark, data_dir, "documents"), f"{folder}/index")
    found = search(index, read_table(spark, data_dir, "benchmark"), f"{folder}/found", key="item_id")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
