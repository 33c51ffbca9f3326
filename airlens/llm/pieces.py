"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message. Its pieces and scores, normaliser, white-space marker and byte
fallback are rebuilt as a tokenizer of the tokenizers library, for unigram and for BPE models. While it
encodes, its ids are compared with those of the sentencepiece library itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from airlens.llm.batches import text_slices, texts_of
from airlens.sources.tables import read_table

MARKER = "▁"
# What an unknown piece decodes to.
UNKNOWN = " \u2047 "
# Distinct words whose ids a worker remembers.
REMEMBERED = 500_000


@dataclass
class PieceModel:
    """What the tokenizer needs from a model file. kinds: 1 normal, 2 unknown, 3 control, 6 byte."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    bpe: bool = False
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of a protobuf message's fields: whole numbers, or bytes for all other kinds."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind)
        size = number() if size is None else size
        yield tag >> 3, data[at:at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read a SentencePiece model file. Only unigram and BPE models are supported."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append(piece[1].decode())
            model.scores.append(float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]))
            model.kinds.append(piece.get(3, 1))
        elif number == 2:
            trainer = dict(_fields(value))
            if trainer.get(3, 1) not in (1, 2):
                raise ValueError("neither a unigram nor a BPE model")
            model.bpe, model.byte_fallback = trainer.get(3, 1) == 2, bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def _merges(model: PieceModel, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every pair of pieces that makes another piece, best score first."""
    pairs = []
    for piece, score, kind in zip(model.pieces, model.scores, model.kinds):
        if kind == 1:
            halves = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            pairs.extend((-score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids)
    return [(a, b) for *_, a, b in sorted(pairs)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same encoding and decoding as a tokenizer of the tokenizers library."""
    ids = {p: n for n, p in enumerate(model.pieces)}
    unknown = model.kinds.index(2)
    if model.bpe:
        core = models.BPE(ids, _merges(model, ids), unk_token=model.pieces[unknown], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores)), unknown, model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.Replace(model.pieces[unknown], UNKNOWN), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


class PieceEncoder:
    """Encodes and decodes batches of texts.

    In a model that merges pairs, and where no piece crosses the start of a word, a text's ids are those of its words:
    each distinct word is then encoded once, and compared with the sentencepiece library's ids. A unigram model weighs
    whole texts, whose sums can tie or round otherwise than a word's, so it encodes and compares them whole.
    """

    def __init__(self, data: bytes, threads: int = 1):
        # The library encodes a batch with this many threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.threads = threads
        crossing = any(MARKER in p.lstrip(MARKER) for p in model.pieces)
        self.by_word = model.bpe and model.dummy_prefix and not (crossing or model.charsmap or model.squeeze_spaces)
        self.known: dict[str, tuple[bytes, bool]] = {}

    def _both(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        ours = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        theirs = self.original.encode(texts, num_threads=self.threads)
        return [(np.array(a.ids, "<u4").tobytes(), a.ids == b) for a, b in zip(ours, theirs)]

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Each text's ids as unsigned 32-bit little-endian numbers, and whether both libraries agree."""
        if not self.by_word:
            return self._both(texts)
        # Texts with other than single spaces between words are encoded whole.
        usual = [bool(t) and "  " not in t and t[0] != " " and t[-1] != " " and MARKER not in t for t in texts]
        split = [t.split(" ") if ok else () for t, ok in zip(texts, usual)]
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set(chain.from_iterable(split))
        new = list(new)
        for at in range(0, len(new), 20_000):
            self.known.update(zip(new[at:at + 20_000], self._both(new[at:at + 20_000])))
        rest = iter(self._both([t for t, ok in zip(texts, usual) if not ok]))
        out = []
        for words, ok in zip(split, usual):
            found = [self.known[w] for w in words]
            out.append((b"".join([ids for ids, _ in found]), all([same for _, same in found])) if ok else next(rest))
        return out

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(i, "<u4").tolist() for i in ids], skip_special_tokens=False)


_encoders: dict[tuple[int, int], PieceEncoder] = {}


def piece_encoder(data: bytes, threads: int) -> PieceEncoder:
    """This worker's encoder for a model; tasks that follow in the same worker find its words again."""
    key = hash(data), threads
    if key not in _encoders:
        _encoders[key] = PieceEncoder(data, threads)
    return _encoders[key]


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", threads: int = 1) -> DataFrame:
    """(key, ids, parity) of every row: piece ids as unsigned 32-bit little-endian numbers, and whether the
    sentencepiece library gives the same.

    A null or empty text has no ids. Repeated rows are encoded each; other columns are ignored. threads
    is for executors with more cores than tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value, threads)
        for batch in text_slices(batches, "text", 4 << 20):
            ids, same = zip(*encoder.encode(texts_of(batch, "text")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(ids, pa.binary()), pa.array(same)], names=[key, "ids", "parity"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, f"`{key}` {kind}, ids binary, parity boolean")


def decode_pieces(encoded: DataFrame, model: bytes, threads: int = 1) -> DataFrame:
    """The rows with a text column decoded from ids; null ids decode to an empty text. A text comes back as
    the model's normaliser leaves it."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value, threads)
        for batch in text_slices(batches, "ids", 4 << 20):
            texts = encoder.decode([i or b"" for i in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: number and digest of its ids, whether the sentencepiece library
    agrees, and a digest of the decoded text."""
    model = read_model()
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
                          "parity", F.sha1("text").alias("decoded_sha1"))
