"""Language identification of mixed-language text.

Each word gets a score per language from character trigrams; the scripts of its letters narrow the
languages that can claim it. A Viterbi pass over the words of a text, with a penalty for every
switch, labels spans of one language each. The language that covers most letters is the text's own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices, texts_of
from airlens.sources.tables import read_table

UNDETERMINED = "und"

# First and last code point of the letters of each script.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "bengali": ((0x980, 0x9FF),),
    "tamil": ((0xB80, 0xBFF),),
    "thai": ((0xE00, 0xE7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}
_RANGES = sorted((lo, hi, n) for n, ranges in enumerate(SCRIPTS.values()) for lo, hi in ranges)
_STARTS = np.array([lo for lo, _, _ in _RANGES])
_ENDS = np.array([hi for _, hi, _ in _RANGES])
_NUMBERS = np.array([n for _, _, n in _RANGES])

_NOT_LETTERS = re.compile(r"[\W\d_]+")
GRAM_BITS = 16
# Distinct words whose scores a worker remembers.
REMEMBERED = 400_000
# Text labelled at once: the scores of its words by language take many times its size.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """languages in name order; grams: log-probability by hashed trigram and language; scripts: which
    script (in the order of SCRIPTS) each language uses."""

    languages: tuple[str, ...]
    grams: np.ndarray
    scripts: np.ndarray


def _letters(words: Iterable[str]) -> list[str]:
    plain = (_NOT_LETTERS.sub("", w).lower() for w in words)
    return [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in plain]


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams (with a space before and after each word), the start of each word's trigrams,
    and each letter's code point. No word may be empty."""
    code = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    middle = np.flatnonzero(code[1:-1] != 32) + 1
    mixed = (code[middle - 1] * np.uint32(0x9E3779B1)) ^ (code[middle] * np.uint32(0x85EBCA6B))
    mixed = (mixed ^ (mixed >> np.uint32(15))) + code[middle + 1] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x27D4EB2F)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return mixed >> np.uint32(32 - GRAM_BITS), np.cumsum(sizes) - sizes, code[middle]


def _script_numbers(code: np.ndarray) -> np.ndarray:
    """The script of each code point, or -1."""
    at = np.maximum(np.searchsorted(_STARTS, code, side="right") - 1, 0)
    return np.where((code >= _STARTS[at]) & (code <= _ENDS[at]), _NUMBERS[at], -1)


def train(labelled: DataFrame, per_language: int = 2000, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit trigram log-probabilities on about per_language texts of each language.

    The texts are chosen by a hash of their content, so a repeated run learns the same model. Rows
    without text or language are left out; without any row the model knows no language. What reaches
    the driver is one counter per language and hashed trigram, whatever the size of the input.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    span = 1_000_000
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(span, -(-per_language * span // n)))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(span)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in text_slices(batches, "text"):
            for t, k in zip(texts_of(batch, "text"), batch.column("lang").to_pylist()):
                words.setdefault(k, Counter()).update(t.split())
        for k, seen in words.items():
            found = [(w, n) for w, n in zip(_letters(seen), seen.values()) if w]
            if not found:
                continue
            gram, start, code = _grams([w for w, _ in found])
            weight = np.repeat([n for _, n in found], np.diff([*start, len(gram)]))
            for kind, ids in (("gram", gram), ("script", _script_numbers(code))):
                sums = np.bincount(ids[ids >= 0], weights=weight[ids >= 0])
                at = np.flatnonzero(sums)
                yield pa.RecordBatch.from_pydict({
                    "lang": [k] * len(at), "kind": [kind] * len(at), "id": at.astype(np.int64), "n": sums[at].astype(np.int64)})

    counted = chosen.mapInArrow(count, "lang string, kind string, id long, n long").groupBy("lang", "kind", "id").agg(F.sum("n").alias("n"))
    grams, scripts = np.zeros((1 << GRAM_BITS, len(languages))), np.zeros((len(SCRIPTS), len(languages)))
    for k, kind, i, n in counted.toPandas().itertuples(index=False):
        (grams if kind == "gram" else scripts)[i, languages.index(k)] = n
    used = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    smooth = 0.5
    logs = np.log((grams + smooth) / (grams.sum(0) + smooth * len(grams)))
    return LanguageModel(languages, logs.astype(np.float32), used & (scripts > 0))


class _WordScores:
    """Scores of words by language, remembered between batches."""

    def __init__(self, model: LanguageModel):
        self.model, self.ids = model, {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)
        self.known = np.zeros(0, np.int64)

    def of(self, words: list[str]) -> np.ndarray:
        """Row numbers of the words in scores, letters and known, the letters that some language uses."""
        new = set(words).difference(self.ids)
        if len(self.ids) + len(new) > REMEMBERED and self.ids:
            self.__init__(self.model)
            new = set(words)
        if new:
            new = sorted(new)
            plain = _letters(new)
            full = np.array([bool(w) for w in plain])
            scores = np.zeros((len(new), len(self.model.languages)), np.float32)
            letters = np.fromiter(map(len, plain), np.int64, len(plain))
            known = np.zeros(len(new), np.int64)
            if full.any() and self.model.languages:
                gram, start, code = _grams([w for w in plain if w])
                sums = np.add.reduceat(self.model.grams[gram], start, axis=0)
                scripts = _script_numbers(code)
                script = scripts[start]
                allowed = self.model.scripts[script] & (script >= 0)[:, None]
                some = allowed.any(1)
                lowest = sums.min(1, keepdims=True) - 10
                sums = np.where(allowed | ~some[:, None], sums, lowest)
                # Letters of a script that no known language uses say nothing.
                scores[full] = np.where(some[:, None], sums - sums.max(1, keepdims=True), 0)
                used = self.model.scripts.any(1)[scripts] & (scripts >= 0)
                known[full] = np.where(some, np.add.reduceat(used.astype(np.int64), start), 0)
            base = len(self.ids)
            self.ids.update(zip(new, range(base, base + len(new))))
            self.scores = np.concatenate([self.scores, scores])
            self.letters = np.concatenate([self.letters, letters])
            self.known = np.concatenate([self.known, known])
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))


def best_path(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, for many sequences at once.

    Sequence k covers sizes[k] > 0 rows of scores from starts[k]. A path earns the score of each label
    it takes and pays penalty at each change; ties go to staying, then to the first label.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # sequences longer than the step
    own = np.arange(scores.shape[1])
    back = np.zeros(scores.shape, np.int16)
    total = scores[starts].astype(np.float64)
    for t in range(1, steps):
        k = active[t]
        now = total[:k]
        top = now.argmax(1)
        switch = now[np.arange(k), top] - penalty
        stay = now >= switch[:, None]
        at = starts[:k] + t
        back[at] = np.where(stay, own, top[:, None])
        total[:k] = np.where(stay, now, switch[:, None]) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    label = total.argmax(1) if len(sizes) else np.zeros(0, np.int64)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = starts[:k] + t
        labels[at] = label[:k]
        label[:k] = back[at, label[:k]]
    return labels


def _label_texts(texts: list[str], words: _WordScores, penalty: float):
    """For each text: its language, the share of letters it covers, and its spans as flat arrays."""
    languages = words.model.languages
    split = [t.split() for t in texts]
    n = np.fromiter(map(len, split), np.int64, len(split))
    ids = words.of([w for s in split for w in s])
    first = np.cumsum(n) - n
    text = np.repeat(np.arange(len(texts)), n)
    letters, known = words.letters[ids], words.known[ids]
    cover = np.zeros((len(texts), max(1, len(languages))))
    if len(ids) and languages:
        labels = best_path(words.scores[ids], first[n > 0], n[n > 0], penalty)
        np.add.at(cover, (text, labels), known)
        labels[(letters > 0) & (known == 0)] = len(languages)
    else:
        labels = np.zeros(len(ids), np.int16)
    total = np.bincount(text, weights=letters, minlength=len(texts))
    top = cover.argmax(1)
    score = cover[np.arange(len(texts)), top] / np.maximum(total, 1)
    names = [languages[k] if languages and n > 0 else UNDETERMINED for k, n in zip(top, total)]
    change = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])]) if len(ids) else np.zeros(0, np.int64)
    spans = (text[change], labels[change], change - first[text[change]], np.diff([*change, len(ids)]) if len(ids) else change)
    return names, score, spans


def _label_batches(batches: Iterable[pa.RecordBatch], text: str, words: _WordScores, penalty: float) -> Iterator[tuple]:
    """Slices of the batches, each with what _label_texts gives for it."""
    for batch in text_slices(batches, text, SLICE_BYTES):
        yield batch, _label_texts(texts_of(batch, text), words, penalty)


def label_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", penalty: float = 12.0) -> DataFrame:
    """key, lang_pred, score and spans of every text.

    score is the share of the text's letters that lang_pred covers. spans lists (lang, first_word,
    n_words) over the text's words between white space. Words in a script that no known language uses are
    `und` in the spans and covered by no language; a text of such words alone gets a language with score 0. A text that
    is null, empty or without letters is `und` with score 0; so is every text when the model knows no language. Equal covers go to the
    first language in name order. Repeated rows are labelled each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordScores(shared.value)
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch, (lang, score, (of, label_, first, n)) in _label_batches(batches, "text", words, penalty):
            offsets = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            items = pa.StructArray.from_arrays(
                [pa.array(names[label_], pa.string()), pa.array(first, pa.int64()), pa.array(n, pa.int64())], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)], names=[key, "lang_pred", "score", "spans"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        label, f"`{key}` {kind}, lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,n_words:bigint>>")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """The rows, unchanged, whose text has one language for at least min_score of its letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordScores(shared.value)
        for batch, (_, score, _) in _label_batches(batches, text, words, penalty):
            yield batch.filter(pa.array((score > 0) & (score >= min_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id"):
    """True for the third of the rows that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
