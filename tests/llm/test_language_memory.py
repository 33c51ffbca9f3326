"""Labelling a large batch needs memory for a part of it at a time."""

import tracemalloc

import numpy as np
import pyarrow as pa

from airlens.llm import language


def test_a_large_batch_is_labelled_in_small_parts():
    names = tuple(f"l{n:02}" for n in range(16))
    model = language.LanguageModel(names, np.zeros((1 << language.GRAM_BITS, 16), np.float32), np.ones((len(language.SCRIPTS), 16), bool))
    batch = pa.RecordBatch.from_pydict({"text": ["some words of text " * 50] * 8_000})
    words, rows = language._WordScores(model), 0
    tracemalloc.start()
    try:
        for part, (names, _, _) in language._label_batches([batch], "text", words, 12.0):
            rows += len(names)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 8_000
    assert peak < 20 * batch.nbytes
