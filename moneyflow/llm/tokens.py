"""Token ids of whole texts, with a bounded per-process memory of pieces already encoded."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moneyflow.llm.words import hash_spans, words

#: White space beyond blanks and line ends, on which libraries differ: such texts are encoded in one go.
UNUSUAL_SPACE = r"[\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class PieceEncoder:
    """Encodes texts as ``Tokenizer.encode`` does without special tokens.

    The tokenizers handled here never join another character with white space that follows it, so a text is cut
    there and its pieces, white space and a word, are encoded on their own. Pieces are known by a 64-bit hash;
    each new one is encoded once. ``remembered`` bounds the memory: beyond it, all are forgotten. Strings that look
    like special tokens are ordinary text.
    """

    apart: str | None = UNUSUAL_SPACE  # texts with a match are cut into ``_sections`` only

    def __init__(self, path: str, remembered: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.width = self.type.itemsize
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.type)  # of all known pieces, end to end

    def _raw(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings, end to end, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], self.type), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = self._raw(pieces)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids])
        keys, starts, lengths = np.concatenate([self.keys, keys]), np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        order = np.argsort(keys)
        self.keys, self.starts, self.lengths = keys[order], starts[order], lengths[order]

    def _sections(self, text: str) -> list[str]:
        """The parts in which a text with a match of ``apart`` may be encoded."""
        return [text]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, ``width`` bytes each; a null text counts as empty."""
        unusual = pc.fill_null(pc.match_substring_regex(texts, self.apart), False) if self.apart else pa.array(np.zeros(len(texts), bool))
        usual = pc.if_else(unusual, "", pc.fill_null(texts, ""))
        found = words(usual)
        ends = np.asarray(pc.binary_length(usual), np.int64).cumsum()
        # a piece reaches from the end of the one before, or the text's start, to its word's end
        begins = np.concatenate([[0], found.ends[:-1]])
        filled = np.flatnonzero(np.diff(found.bounds))
        begins[found.bounds[filled]] = np.concatenate([[0], ends[:-1]])[filled]
        stops, owner = found.ends, np.repeat(np.arange(len(texts)), np.diff(found.bounds))
        # white space at a text's end is a piece, too
        last = np.concatenate([[0], ends[:-1]])
        last[filled] = found.ends[found.bounds[filled + 1] - 1]
        rest = np.flatnonzero(last < ends)
        order = np.argsort(np.concatenate([owner, rest]), kind="stable")
        begins, stops, owner = (np.concatenate(x)[order] for x in ((begins[:len(stops)], last[rest]), (stops, ends[rest]), (owner, rest)))

        at, keys = pd.factorize(hash_spans(found.data, begins, stops))
        if len(self.keys) + len(keys) > self.remembered:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            first = np.zeros(len(keys), np.int64)
            first[at[::-1]] = np.arange(len(at))[::-1]
            data = found.data.tobytes()
            self._learn(keys[new], [data[a:b].decode() for a, b in zip(begins[first[new]].tolist(), stops[first[new]].tolist())])
        slot = np.searchsorted(self.keys, keys)[at]
        lengths = self.lengths[slot]
        total = np.cumsum(lengths)
        raw = self.ids[np.repeat(self.starts[slot] - (total - lengths), lengths) + np.arange(total[-1] if len(total) else 0)].tobytes()
        bounds = np.concatenate([[0], total])[np.searchsorted(owner, np.arange(len(texts) + 1))] * self.width
        out = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for i in np.flatnonzero(np.asarray(unusual)):
            out[i] = self._raw(self._sections(texts[int(i)].as_py()))[0].tobytes()
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and process; Spark's Python workers live on from task to task."""
    return PieceEncoder(path)
