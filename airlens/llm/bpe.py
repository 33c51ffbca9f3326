"""Byte-level BPE token ids of many texts, by the tokenizers library.

Byte-level BPE never merges across the start of a run of white space, so a text's ids are the ids of
its words (each with the white space before it), one after another. Words repeat far more often than
texts do: the tokenizer only sees words that a worker has not met yet.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# White space other than the space and the line feed.
_OTHER_SPACE = re.compile(f"[{''.join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in ' \n')}]")
_ENDINGS = ".,;:!?"
# Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 bytes stand
    for themselves, the others for the code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def _plainly_spaced(text: str) -> bool:
    """Whether single spaces and line feeds, and nothing else, stand between the words."""
    return len(text.split()) == text.count(" ") + text.count("\n") + 1 and not _OTHER_SPACE.search(text)


class WordEncoder:
    """Encodes texts to little-endian ids, two bytes each when the vocabulary allows, else four."""

    def __init__(self, vocabulary: str, spell_out: bool = False):
        """vocabulary: the tokenizer's JSON, as text. With spell_out, the names of special tokens in a text are spelled
        out like other text; else they become those tokens, as in the library's own call."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = spell_out
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _run(self, letters: str) -> bytes:
        """The ids of letters alone, or of one space and letters: the model merges such a run as one."""
        mapped = letters if letters.isascii() else letters.encode().decode("latin-1")
        n, order = self.dtype.itemsize, "little"
        return b"".join([t.id.to_bytes(n, order) for t in self.model.tokenize(mapped.translate(self.letters))])

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces: a word after a space (written without it), or a line feed and a word."""
        known, rest = self.known, []
        for piece in pieces:
            stem = piece.rstrip(_ENDINGS)
            if not stem.isalpha():
                rest.append(piece)
            elif stem is piece or len(stem) == len(piece):
                known[piece] = self._run(" " + piece)
            else:
                if stem not in known:
                    known[stem] = self._run(" " + stem)
                ending = "\n" + piece[len(stem):]  # after a line feed stands what follows no space
                if ending not in known:
                    known[ending] = self._whole(ending)
                known[piece] = known[stem] + known[ending][len(self.feed):]
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            encoded = self.tokenizer.encode_batch_fast([p if p[:1] == "\n" else " " + p for p in part], add_special_tokens=False)
            known.update((p, self._pack(e.ids)) for p, e in zip(part, encoded))

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of self.dtype."""
        self.feed = self._whole("\n")
        usual = [_plainly_spaced(t) for t in texts]
        split = [("\n" + t).replace("\n", " \n").split(" ")[1:] if ok else () for t, ok in zip(texts, usual)]
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set(chain.from_iterable(split))
        self._learn(new)
        get, feed = self.known.__getitem__, len(self.feed)
        return [b"".join(map(get, pieces))[feed:] if ok else self._whole(t) for t, pieces, ok in zip(texts, split, usual)]

    def text_of(self, token: int) -> str:
        return self.tokenizer.decode([token], skip_special_tokens=False)


_encoders: dict[tuple[str, bool], WordEncoder] = {}


def encoder(vocabulary: str, spell_out: bool = False) -> WordEncoder:
    """This worker's encoder for a vocabulary; tasks that follow in the same worker find its words again."""
    if (vocabulary, spell_out) not in _encoders:
        _encoders[vocabulary, spell_out] = WordEncoder(vocabulary, spell_out)
    return _encoders[vocabulary, spell_out]
