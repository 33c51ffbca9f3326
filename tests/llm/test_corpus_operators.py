"""Operators against brute force, exact round trips or held-out accuracy, on small tables with odd rows."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlens.llm import exact_dedup, language, licences, near_dedup, packing, pieces, quality, sharding, token_records
from airlens.llm.bpe import read_vocabulary, tokenizer_file
from airlens.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_file())


@pytest.fixture(scope="module")
def texts(odd_docs):
    return {r.doc_id: r.text or "" for r in odd_docs.select("doc_id", "text").collect()}


def reference_ids(vocabulary, text):
    return Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids


def brute_groups(texts, words, percent):
    sets = {}
    for k, t in texts.items():
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in t))
        sets[k] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_match_brute_force(odd_docs, no_docs, texts):
    rules = near_dedup.NearDuplicateRules(words=3, similarity=85)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.group_near_duplicates(odd_docs, rules).collect()}
    assert got == brute_groups(texts, 3, 85)
    assert near_dedup.group_near_duplicates(no_docs, rules).count() == 0
    kept = near_dedup.drop_near_duplicates(odd_docs, rules)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, (_, g) in got.items() if k == g}


def test_large_clusters_are_compared_block_by_block(spark):
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(200)]
    texts = {}
    for n in range(60):
        words = list(base)
        for k in rng.choice(200, n % 12, replace=False):
            words[k] = f"x{n}_{k}"
        texts[n] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for limit in ({"block": 3000}, {"sets": 9}):
        rules = near_dedup.NearDuplicateRules(words=3, similarity=85, **limit)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.group_near_duplicates(docs, rules).collect()}
        assert got == brute_groups(texts, 3, 85)


def test_blocks_of_short_texts_are_bounded_in_sets(spark):
    clusters = spark.range(41_000).selectExpr("id node", "0L component")
    sets = spark.range(41_000).selectExpr("id", "48L n_shingles")
    rules = near_dedup.NearDuplicateRules()
    assert near_dedup.count_blocks(clusters, sets, rules).first().n_blocks == -(-41_000 // rules.sets)


def test_equal_texts(odd_docs, no_docs, texts):
    same = defaultdict(list)
    for k, t in texts.items():
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(k)
    want = {k: (min(g), len(g)) for g in same.values() for k in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.group_equal_texts(odd_docs).collect()} == want
    assert exact_dedup.group_equal_texts(no_docs).count() == 0
    kept = exact_dedup.drop_equal_texts(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(same)


def test_digest_index_inserts_grows_and_deletes(spark):
    rows = spark.range(5000).select(F.unhex(F.sha2((F.col("id") % 4000).cast("string"), 256)).alias("digest"), "id")
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "test"), per_bucket=100, bits=1)
    index.insert(rows.where("id < 2000"))
    index.insert(rows.where("id >= 2000"))
    live = {bytes(r.digest): (r.keep_id, r.group_size) for r in index.entries().collect()}
    assert len(live) == 4000 and index.bits > 1 and Counter(n for _, n in live.values()) == {1: 3000, 2: 1000}
    index.delete(rows.where("id < 1500"))
    assert index.entries().count() == 2500
    index.insert(rows.where("id < 10"))
    assert index.entries().count() == 2510


def test_cuckoo_filter_forgets_only_deleted_keys():
    keys = [np.random.default_rng(k).bytes(32) for k in range(3000)]
    found = exact_dedup.CuckooFilter.for_keys(keys)
    assert all(k in found for k in keys)
    for k in keys[:1000]:
        found.delete(k)
    assert all(k in found for k in keys[1000:])
    assert sum(k in found for k in keys[:1000]) < 20


def test_packing_places_every_id_once(odd_docs, no_docs, texts, vocabulary):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_docs, vocabulary).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, text in texts.items():
        found = sorted(by_doc[k], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found]).tolist()
        assert ids == [*reference_ids(vocabulary, text), 0]
        assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found[:-1])]).tolist()
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows[:-1])]).tolist()
        assert sum(r.length for r in rows) <= 1024
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        at = np.cumsum(rng.integers(1, 6, 12))
        price = rng.integers(0, 5, 12)
        best = {0: 0}
        for end, fee in zip(at.tolist(), price.tolist()):
            best[end] = min(c + (0 if end == at[-1] else 10 - (end - s) + fee) for s, c in best.items() if end - s <= 10)
        ends = packing.choose_cuts(at, price, 10)
        fees = dict(zip(at.tolist(), price.tolist()))
        cost = sum(10 - (e - s) + fees[e] for s, e in zip([0, *ends], ends[:-1]))
        assert cost == best[int(at[-1])] and ends[-1] == at[-1] and max(np.diff([0, *ends])) <= 10


def test_token_records_round_trip(spark, odd_docs, no_docs, texts, vocabulary):
    folder = new_run_dir(spark, "test")
    token_records.write_records(odd_docs, vocabulary, folder)
    at = 0
    for r in sorted(token_records.read_records(spark, folder).collect(), key=lambda r: r.key):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, ids) == (at, [*reference_ids(vocabulary, texts[r.key]), 2])
        at += len(ids)
    drawn = [r.key for r in token_records.shuffled_records(spark, folder, 1).orderBy("position").collect()]
    assert sorted(drawn) == sorted(texts) and drawn != sorted(drawn)
    empty = new_run_dir(spark, "test")
    token_records.write_records(no_docs, vocabulary, empty)
    assert token_records.read_records(spark, empty).count() == 0


def test_damaged_records_are_noticed():
    import io

    data = bytearray(token_records.frame(7, bytes(range(20)), 2))
    assert token_records.read_frame(io.BytesIO(data))[0] == 7
    data[25] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(io.BytesIO(data))


def test_shards_fit_their_limit(spark, odd_docs, no_docs, texts):
    docs = sharding.write_shards(odd_docs, new_run_dir(spark, "test"), 2000)
    shards = defaultdict(list)
    for r in docs.select("doc_id", "shard").collect():
        shards[r.shard].append(r.doc_id)
    assert sorted(k for g in shards.values() for k in g) == sorted(texts)
    assert all(len(g) == 1 or sum(len(texts[k].encode()) for k in g) <= 2000 for g in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.write_shards(no_docs, new_run_dir(spark, "test"), 2000).count() == 0
    with pytest.raises(ValueError):
        sharding.write_shards(docs, new_run_dir(spark, "test"), 2000)


def test_languages(spark, odd_docs, no_docs, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train(docs.where(~language.held_out()))
    unseen = docs.where(language.held_out())
    right = language.label_languages(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").where("lang = lang_pred")
    assert right.count() >= 0.99 * unseen.count()
    found = {r.doc_id: r for r in language.label_languages(odd_docs, model).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (4, 5, 6, 7, 10, 11))
    assert found[12].lang_pred == "de"
    assert found[13].lang_pred in model.languages and (found[13].score, [s.lang for s in found[13].spans]) == (0, ["und"])
    assert 13 not in {r.doc_id for r in language.keep_identified(odd_docs, model).collect()}
    assert language.label_languages(no_docs, model).count() == 0
    blank = language.train(no_docs)
    assert {r.lang_pred for r in language.label_languages(odd_docs, blank).collect()} == {"und"}
    assert language.keep_identified(odd_docs, model).columns == odd_docs.columns


def test_mixed_text_becomes_spans(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train(docs)
    parts = [docs.where(f"lang = '{k}' and n_chars > 600").orderBy("doc_id").first().text.split()[:40] for k in ("en", "fr")]
    mixed = spark.createDataFrame([(1, " ".join(parts[0] + parts[1]))], "doc_id long, text string")
    spans = language.label_languages(mixed, model).first().spans
    assert [s.lang for s in spans] == ["en", "fr"] and abs(spans[1].first_word - 40) <= 2
    assert sum(s.n_words for s in spans) == 80


def test_last_word_is_labelled_alike_after_any_number_of_words(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train(docs)
    english, french = (docs.where(f"lang = '{k}' and n_chars > 600").orderBy("doc_id").first().text.split()[:64] for k in ("en", "fr"))
    rows = [(n, " ".join(english * times + [word])) for times in (2, 8) for n, word in enumerate(french)]
    spans = [[s.lang for s in r.spans] for r in language.label_languages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), model).collect()]
    assert spans[:len(french)] == spans[len(french):] and ["en"] in spans


def test_text_statistics_match_plain_python(odd_docs, no_docs, texts):
    judged = quality.judge_documents(odd_docs)
    for r in judged.collect():
        text = texts[r.doc.doc_id]
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(r.stats) == tuple(dict(zip(quality.STATISTICS, want))[f] for f in r.stats.asDict())
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge_documents(no_docs).count() == 0
    assert quality.keep_quality_documents(odd_docs).columns == odd_docs.columns


def test_outliers_are_rejected_and_usual_documents_kept(spark):
    """Made-up texts of random words; every tenth has symbols after each word."""
    rng = np.random.default_rng(2)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(2000)]
    rows = []
    for n in range(600):
        words = rng.choice(vocabulary, rng.integers(60, 200))
        rows.append((n, " ".join(f"{w}$$%" if n % 10 == 0 else w for w in words), "en", "hot" if n % 3 else "rare"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc.doc_id for r in quality.judge_documents(docs).where("kept").collect()}
    assert kept == {n for n in range(600) if n % 10}


def test_distances_change_little_with_each_document_of_a_group(spark):
    """Made-up texts: a usual source beside small ones of 1 to 120 documents whose words are a little longer."""
    rng = np.random.default_rng(4)
    rows = []
    for source, count in (("large", 400), *((str(n), n) for n in (1, 99, 100, 120))):
        for _ in range(count):
            least = 2 if source == "large" else 3
            rows.append((len(rows), " ".join("x" * k + str(rng.integers(1000)) for k in rng.integers(least, 9, 150)), "en", source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality.judge_documents(docs, keep_text=True).groupBy("doc.source").agg(F.avg("distance").alias("d"), F.min("kept").alias("kept"))
    found = {r.source: r for r in judged.collect()}
    assert all(r.kept for r in found.values())
    assert abs(found["99"].d - found["100"].d) < 0.2 * found["100"].d + 0.5


def test_licences(spark, odd_docs, no_docs):
    digests = licences.known_digests(spark)
    assert all(not r.licences for r in licences.scan_licences(odd_docs, digests).collect())
    assert licences.scan_licences(no_docs, digests).count() == 0
    isc = next(t for k, t in licences.KNOWN if k == "ISC")
    rows = [(1, "Copyright (c) 2001 A Person\n\n" + isc.lower().replace("merchantability", "merchantibility")),
            (2, "Some words.\nLICENSED under the Apache Licence -- version 2.0\nMore."), (3, isc + " Or not.")]
    found = {r.doc_id: (r.whole_licence, r.licences) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), digests).collect()}
    assert found == {1: ("ISC", ["ISC"]), 2: (None, ["Apache-2.0"]), 3: (None, [])}


def test_licences_do_not_depend_on_line_ends(spark):
    """Any word of a licence text may begin a line."""
    mit = next(t for k, t in licences.KNOWN if k == "MIT")
    words = mit.split()
    rows = [(n, " ".join(words[:n]) + "\n" + " ".join(words[n:])) for n in range(1, len(words))]
    rows.append((0, "Copyright 2001 A Person\nCopyright The Authors\n(c) 2002 B\nAll rights reserved.\n\n" + mit))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_digests(spark))
    assert found.where("whole_licence = 'MIT'").count() == len(rows)


def test_whole_licence_files_are_found(spark):
    """Licence files as works carry them: with a title, a notice and made-up names, or without an appendix."""
    stored = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    texts = {name.removesuffix(".txt"): open(os.path.join(stored, name), encoding="utf-8").read() for name in os.listdir(stored)}
    mit = next(t for k, t in licences.KNOWN if k == "MIT")
    bsd = texts["BSD-3-Clause"].split("\n", 2)[2].replace("the University", "Some Company").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    rows = [*texts.items(), ("MIT", "MIT License\n\nCopyright (c) 2020 A Person\n\n" + mit),
            ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some Company\n" + bsd),
            ("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0])]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, lang string, text string")
    found = licences.scan_licences(docs, licences.known_digests(spark)).join(docs, "doc_id")
    assert [r.lang for r in found.where("not whole_licence <=> lang").collect()] == []


def test_pieces_agree_with_the_original_library(odd_docs, no_docs, texts):
    model = pieces.read_model()
    original = pieces.PieceEncoder(model).original
    encoded = pieces.encode_pieces(odd_docs, model)
    for r in pieces.decode_pieces(encoded, model).collect():
        assert r.parity and np.frombuffer(r.ids, "<u4").tolist() == original.encode(texts[r.doc_id])
        assert r.text == texts[r.doc_id].replace("▁", " ")
    assert pieces.encode_pieces(no_docs, model).count() == 0


def test_every_stage_keeps_the_columns(spark, odd_docs):
    import corpus_pipeline

    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 0
