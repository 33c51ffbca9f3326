"""Order-preserving packing of documents into training sequences.

The token streams of consecutive documents are cut into windows of at most one sequence length. Cuts
fall at the ends of documents and sentences, or inside a long sentence at a higher price. Dynamic
programming finds the cuts with the least padding plus penalties; because the padding of a window is
linear in its start, a monotone queue holds the starts worth considering and every position costs
constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.batches import text_slices, texts_of
from airlens.llm.bpe import encoder, read_vocabulary, tokenizer_file
from airlens.sources.tables import read_table


@dataclass(frozen=True)
class PackingCosts:
    """Prices in padding tokens. length: the longest sequence. sentence: cutting a document at a sentence
    end. inside: cutting it elsewhere, which is possible after every `stride` tokens without a sentence
    end. end_id: the id that closes every document. block: about how many tokens are packed together; only
    a block's last sequence can be much shorter than the others."""

    length: int = 1024
    sentence: int = 4
    inside: int = 8
    stride: int = 32
    end_id: int = 0
    block: int = 2_000_000


def choose_cuts(at: np.ndarray, price: np.ndarray, length: int) -> list[int]:
    """The cheapest ends of windows over a token stream, the last one included.

    at: ascending positions where the stream may be cut, its end last; no two are further apart than
    length, nor is the first from 0. price: what each cut costs. A window of n tokens also costs
    length - n, but for the last window, whose padding no choice of cuts could fill.
    """
    total, positions = int(at[-1]), at.tolist()
    back: list[int] = []
    queue: deque[tuple[float, int, int]] = deque([(0, 0, -1)])  # (cost + position, position, cut), best first
    for k, (end, fee) in enumerate(zip(positions, price.tolist())):
        while queue[0][1] < end - length:
            queue.popleft()
        # All starts pay the same for the last window, so the cheapest way to reach one counts alone.
        value, _, cut = queue[0] if end < total else min(queue, key=lambda s: s[0] - s[1])
        back.append(cut)
        if end < total:
            value += length + fee  # cost + position, since the end cancels out of length - (end - start)
            while queue and queue[-1][0] >= value:
                queue.pop()
            queue.append((value, end, k))
    ends, k = [], len(positions) - 1
    while k >= 0:
        ends.append(positions[k])
        k = back[k]
    return ends[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, costs: PackingCosts) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut and at what price; ends: where its documents end, the last one included.

    closes tells for every id whether it closes a sentence.
    """
    sentence = np.flatnonzero(closes[ids]) + 1
    marks = np.union1d(sentence, ends)
    before = np.concatenate([[0], marks[:-1]])
    more = (marks - before - 1) // costs.stride
    step = np.arange(int(more.sum())) - np.repeat(np.cumsum(more) - more, more) + 1
    inside = np.repeat(before, more) + step * costs.stride
    at = np.concatenate([marks, inside])
    price = np.concatenate([np.where(np.isin(marks, ends, assume_unique=True), 0, costs.sentence), np.full(len(inside), costs.inside)])
    order = np.argsort(at, kind="stable")
    return at[order], price[order]


def padded_length(n: int, length: int) -> int:
    """What a sequence of n tokens takes: a power of two stays as it is, everything else is filled up."""
    return n if n & (n - 1) == 0 else length


def tail_windows(size: int, length: int) -> list[int]:
    """Sizes of the windows that the last, short window of a block becomes.

    It is split into powers of two, largest first, which need no padding, as long as each is at least a
    sixteenth of a sequence; what remains is a sequence of its own.
    """
    out = []
    while size:
        power = 1 << (size.bit_length() - 1)
        if power < length // 16:
            out.append(size)
            break
        out.append(power)
        size -= power
    return out


def pack_documents(docs: DataFrame, vocabulary: str, costs: PackingCosts = PackingCosts(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: key, start, length, ids, doc_tokens, sequence_id, offset.

    ids holds the piece's token ids as unsigned 32-bit little-endian numbers. start counts the document's
    ids before the piece and doc_tokens all of them, with the closing id that every document gets; a null
    or empty text consists of that id alone. Pieces keep the order in which the table is read and fill
    their sequence without gaps from offset 0. Repeated rows are packed each; other columns are ignored,
    and an empty table gives no pieces. vocabulary is a byte-level BPE tokenizer's JSON.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_block(keys: list, streams: list[np.ndarray], closes: np.ndarray, first: int):
        sizes = np.array([len(s) for s in streams])
        ids = np.concatenate(streams)
        ends = np.cumsum(sizes)
        windows = choose_cuts(*cut_places(ids, ends, closes, costs), costs.length)
        last = windows[-2] if len(windows) > 1 else 0
        windows[-1:] = (last + np.cumsum(tail_windows(int(ends[-1]) - last, costs.length))).tolist()
        cuts = np.union1d(windows, ends)
        starts = np.concatenate([[0], cuts[:-1]])
        doc = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(windows, starts, side="right")
        opens = np.concatenate([[0], windows])[window]
        raw, wide = ids.astype("<u4").tobytes(), 4
        for lo in range(0, len(cuts), 4096):
            part = slice(lo, lo + 4096)
            yield pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in doc[part]]), pa.array(starts[part] - (ends - sizes)[doc[part]]), pa.array(cuts[part] - starts[part]),
                pa.array([raw[a * wide:b * wide] for a, b in zip(starts[part], cuts[part])], pa.binary()),
                pa.array(sizes[doc[part]]), pa.array(first + window[part]), pa.array(starts[part] - opens[part]),
            ], names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return first + len(windows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        closes = np.array([encode.text_of(i).endswith((".", "!", "?", "\n")) for i in range(encode.tokenizer.get_vocab_size())])
        sequence = TaskContext.get().partitionId() << 40
        keys, streams, held = [], [], 0
        end = np.array([costs.end_id], encode.dtype)
        for batch in text_slices(batches, "text", 4 << 20):
            for k, raw in zip(batch.column("key").to_pylist(), encode.encode(texts_of(batch, "text"))):
                keys.append(k)
                streams.append(np.concatenate([np.frombuffer(raw, encode.dtype), end]))
                held += len(streams[-1])
                if held >= costs.block:
                    sequence = yield from pack_block(keys, streams, closes, sequence)
                    keys, streams, held = [], [], 0
        if keys:
            yield from pack_block(keys, streams, closes, sequence)

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens: the pieces with a digest of their ids."""
    docs = read_table(spark, data_dir, "documents")
    return digest_pieces(pack_documents(docs, read_vocabulary(tokenizer_file())))
