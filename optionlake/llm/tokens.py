"""Token ids of whole texts by a public tokenizer file, fast enough for a corpus.

A text is cut where the tokenizer surely cuts it too: at white space, and
between letters, ASCII digits and ASCII punctuation.  Each distinct piece is encoded
once per worker; texts are then put together from those ids.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from optionlake.llm import words

# Classes of bytes between which word_bpe_49k.json always cuts.  Apostrophes,
# controls and other non-ASCII stay joined to what is beside them (class 0).
_KINDS = np.zeros(256, np.uint8)
for _b in range(0x21, 0x7F):
    _KINDS[_b] = 1 if chr(_b).isalpha() else 2 if chr(_b).isdigit() else 3
_KINDS[ord("'")] = 0


def _kinds(data: np.ndarray) -> np.ndarray:
    """The class of each byte; the two-byte letters from À to ɿ are letters as well."""
    kinds = _KINDS[data]
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC9))
    lead = lead[(data[lead] > 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]  # not the signs × and ÷
    kinds[lead] = kinds[lead + 1] = 1
    return kinds

_JOINED = 1000  # new pieces given to the tokenizer as one string


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes Arrow string arrays; equal to the tokenizer's own ids without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = words.WordMemo(self._learn)
        self._reset()

    def _reset(self) -> None:
        self.ids, self.n_ids = np.zeros(1 << 16, np.uint32), 0
        self.first, self.count, self.n = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64), 0

    def _learn(self, new: list[str], first: int) -> None:
        if first == 0:
            self._reset()
        for lo in range(0, len(new), _JOINED):
            part = new[lo : lo + _JOINED]
            sizes = np.fromiter(map(len, part), np.int64, len(part)) + 1
            got = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.asarray(got.ids, np.uint32)
            at = np.fromiter((o[0] for o in got.offsets), np.int64, len(ids))
            count = np.bincount(np.searchsorted(np.cumsum(sizes), at, "right"), minlength=len(part))
            self.ids = _room(self.ids, self.n_ids + len(ids))
            self.ids[self.n_ids : self.n_ids + len(ids)] = ids
            self.first, self.count = _room(self.first, self.n + len(part)), _room(self.count, self.n + len(part))
            self.first[self.n : self.n + len(part)] = self.n_ids + np.cumsum(count) - count
            self.count[self.n : self.n + len(part)] = count
            self.n, self.n_ids = self.n + len(part), self.n_ids + len(ids)

    def encode(self, texts: pa.Array):
        """Each text's ids in order, as uint32 arrays; a null text has none."""
        for _, data, offsets in words.slices(texts):
            raw = data.tobytes()
            if any(s in raw for s in self.special):  # a special token's string is one token wherever it stands
                for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    yield np.asarray(self.tokenizer.encode(raw[lo:hi].decode(), add_special_tokens=False).ids, np.uint32)
                continue
            data = words.LOWER[data]
            starts, ends, before = words.spans(data, offsets, _kinds(data))
            number = self.memo.numbers(data, starts, ends)
            count = self.count[number]
            ids = self.ids[words.ranges(self.first[number], count)]
            at = np.concatenate([[0], np.cumsum(count)])[before].tolist()
            for lo, hi in zip(at[:-1], at[1:]):
                yield ids[lo:hi]


def _room(a: np.ndarray, n: int) -> np.ndarray:
    return a if n <= len(a) else np.concatenate([a, np.zeros(max(len(a), n - len(a)), a.dtype)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder of a tokenizer file; its memo lives as long as the worker."""
    return Encoder(path)
