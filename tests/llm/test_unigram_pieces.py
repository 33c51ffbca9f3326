"""Unigram models against the sentencepiece library. The models are made up for the test: pieces with scores by rule."""

import struct

import numpy as np
import pytest
import sentencepiece

from airlens.llm import pieces

WORDS = "the quick brown fox jumps over lazy dog near quiet river bank while seven small birds sing about rain old stones".split()


def _field(number, value):
    """One field of a protobuf message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n):
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def unigram_model(byte_fallback, keep_spaces):
    listed = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    if byte_fallback:
        listed += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    marked = ["▁" + w for w in WORDS]
    parts = {w[i:j] for w in marked for i in range(len(w)) for j in range(i + 1, len(w) + 1)} | {"▁", "▁▁"}
    listed += [(p, -3.0 - (sum(map(ord, p)) % 97) / 10 - (0 if len(p) > 1 else 5), 1) for p in sorted(parts)]
    body = b"".join(_field(1, _field(1, p.encode()) + _field(2, s) + _field(3, k)) for p, s, k in listed)
    trainer = _field(3, 1) + _field(35, int(byte_fallback)) + _field(40, 0) + _field(41, 1) + _field(42, 2)
    normalizer = _field(1, b"identity") + _field(3, 1) + _field(4, int(not keep_spaces)) + _field(5, 1)
    return body + _field(2, trainer) + _field(3, normalizer)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("keep_spaces", [False, True])
@pytest.mark.parametrize("threads", [1, 4])
def test_parity_tells_whether_whole_texts_agree(byte_fallback, keep_spaces, threads):
    data = unigram_model(byte_fallback, keep_spaces)
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 40))) for _ in range(300)]
    texts += ["", "fox  dog", " fox ", "thefoxdog quickbrown", "Fox Ж dog", "Ж", "Жfox", "fox Ж", "fox ЖЖ", "ox\tdog"]
    encoder = pieces.PieceEncoder(data, threads)
    found = encoder.encode(texts)
    for text, (ids, same) in zip(texts, found):
        assert same == (np.frombuffer(ids, "<u4").tolist() == original.encode(text)), text
    assert sum(same for _, same in found) >= 0.95 * len(texts)
    decoded = encoder.decode([ids for ids, _ in found])
    assert decoded == [original.decode(np.frombuffer(ids, "<u4").tolist()) for ids, _ in found]
