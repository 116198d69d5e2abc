"""SentencePiece encoding and decoding of whole columns by matching the vocabulary against a suffix array.

Texts are cut before white space, where no piece reaches across. The segments not yet known are laid end to end and all their suffixes sorted; two binary searches then give every place where a piece occurs. Each place
is an edge from its first to behind its last byte. The edges are sorted by where they end and relaxed position by
position: an edge extends what was found up to its start if the two pieces that meet there stay apart when the
model's merges are applied to them alone. That is the condition for the whole path to be what merging the segment
gives, and only one edge fulfils it. Characters without a piece become bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moneyflow.llm.storage import table
from moneyflow.llm.tokens import PieceEncoder
from moneyflow.llm.words import in_parts

BLANK = "▁"  # how the model writes a blank


class PieceVocabulary(PieceEncoder):
    """The pieces of a model with byte fallback, and the segments encoded before (``remembered`` at most)."""

    def __init__(self, path: str, remembered: int = 2_000_000):
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        is_text = [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(n)]
        self.first_byte = model.piece_to_id("<0x00>")  # the ids of all bytes follow
        self.spelling = [model.id_to_piece(i).replace(BLANK, " ").encode() if is_text[i] else b"" for i in range(n)]
        self.spelling[self.first_byte:self.first_byte + 256] = [bytes([i]) for i in range(256)]
        self.is_text = np.array(is_text)
        self.score = {self.spelling[i]: model.get_score(i) for i in range(n) if is_text[i]}
        self.widths = np.array([len(s) for s in self.spelling])
        padded = [(s + bytes(16))[:16] for s in self.spelling]
        self.heads = np.frombuffer(b"".join(padded), ">u8").reshape(n, 2).astype(np.uint64)
        # line ends and tabs that stand within a piece: texts aren't cut before them, but before other white space
        inner = sorted({c for s in self.score for c in s[1:] if 9 <= c <= 13})
        self.apart = "[" + "".join(f"\\x{c:02x}" for c in inner) + "]" if inner else None
        self.cut = re.compile(r"(?<=[^\t-\r ])(?=[" + "".join(f"\\x{c:02x}" for c in (*range(9, 14), 32) if c not in inner) + "])")
        self.separate: dict[int, bool] = {}  # whether two pieces, as one number, stay as they are when they meet
        self.type, self.width, self.remembered = np.dtype("<u4"), 4, remembered
        self._forget()

    def _sections(self, text: str) -> list[str]:
        return self.cut.split(text)

    def merged(self, text: bytes) -> list[bytes]:
        """Apply the model's merges to a few characters: best score first, leftmost of equals."""
        parts = [c.encode() for c in text.decode()]
        while True:
            scores = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merges leave each pair of adjacent pieces as it is; bytes and text starts (-1) always do."""
        out = np.ones(len(left), bool)
        open_ = np.flatnonzero((left >= 0) & self.is_text[left] & self.is_text[right])
        pairs, at = np.unique(left[open_] << 32 | right[open_], return_inverse=True)
        answers = np.empty(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            answer = self.separate.get(pair)
            if answer is None:
                a, b = self.spelling[pair >> 32], self.spelling[pair & 0xFFFFFFFF]
                answer = self.separate[pair] = self.merged(a + b) == [a, b]
            answers[i] = answer
        out[open_] = answers[at]
        return out

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of a piece in ``data``."""
        wide = np.concatenate([data, np.zeros(24, np.uint8)])
        head = np.zeros(len(data) + 8, np.uint64)
        for i in range(8):
            head = head << np.uint64(8) | wide[i:i + len(head)]
        suffixes = np.lexsort((head[8:], head[:-8]))  # by the first 16 bytes
        first, second = head[:-8][suffixes], head[8:][suffixes]
        pieces = np.flatnonzero(self.is_text)
        free = np.uint64(64) - np.uint64(8) * np.minimum(self.widths[pieces], 8).astype(np.uint64)
        last = self.heads[pieces, 0] | np.where(free > 0, (np.uint64(1) << free) - np.uint64(1), np.uint64(0))
        low, high = np.searchsorted(first, self.heads[pieces, 0]), np.searchsorted(first, last, "right")
        for i in np.flatnonzero((self.widths[pieces] > 8) & (high > low)):  # longer pieces: search on among those
            rest, own = int(self.heads[pieces[i], 1]), second[low[i]:high[i]]
            fill = (1 << 8 * max(0, 16 - int(self.widths[pieces[i]]))) - 1
            low[i], high[i] = low[i] + np.searchsorted(own, np.uint64(rest)), low[i] + np.searchsorted(own, np.uint64(rest | fill), "right")
        counts = high - low
        piece = np.repeat(pieces, counts)
        start = suffixes[np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(piece))]
        right = np.ones(len(piece), bool)
        for i in np.flatnonzero(self.widths[piece] > 16):
            right[i] = data[start[i]:start[i] + self.widths[piece[i]]].tobytes() == self.spelling[piece[i]]
        return start[right], piece[right]

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """The ids of each segment, as unsigned 32-bit integers."""
        spelled = [s.encode("utf-8", "replace") for s in segments]
        data = np.frombuffer(b"\0".join(spelled) + b"\0", np.uint8)
        sizes = np.array([len(s) for s in spelled])
        begins = np.cumsum(sizes + 1) - sizes - 1
        depth = np.arange(len(data)) - np.repeat(begins, sizes + 1)  # how far into its segment each byte is
        start, piece = self.edges(data)

        # characters without a piece of their own: an edge for each byte
        is_first = (data & 0xC0) != 0x80
        character = np.cumsum(is_first) - 1
        width = np.bincount(character)
        has_piece = np.zeros(len(width), bool)
        single = self.widths[piece] == width[character[start]]
        has_piece[character[start[single]]] = True
        loose = np.flatnonzero(~has_piece[character] & (depth < np.repeat(sizes, sizes + 1)))
        start, piece = np.concatenate([start, loose]), np.concatenate([piece, data[loose].astype(np.int64) + self.first_byte])

        end = start + self.widths[piece]
        order = np.lexsort((start, end, depth[end]))
        start, piece, end = start[order], piece[order], end[order]
        found = np.full(len(data), -1, np.int64)  # the piece that ends before each byte, on the path from the segment's start
        levels = np.searchsorted(depth[end], np.arange(1, sizes.max(initial=0) + 2))
        for a, b in zip(levels[:-1], levels[1:]):
            before = found[start[a:b]]
            fits = np.flatnonzero((before >= 0) | (depth[start[a:b]] == 0))
            fits = fits[self.stay_apart(before[fits], piece[a:b][fits])]
            found[end[a:b][fits][::-1]] = piece[a:b][fits][::-1]  # of several the longest

        steps, at, own = [], begins + sizes, np.arange(len(segments))
        while len(own := own[at[own] > begins[own]]):
            last = found[at[own]]
            steps.append((own, last))
            at[own] -= self.widths[last]
        if not steps:
            return [b""] * len(segments)
        owner, ids = np.concatenate([s for s, _ in steps])[::-1], np.concatenate([i for _, i in steps])[::-1]
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(segments))) * 4
        raw = ids[order].astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _raw(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [ids for i in range(0, len(strings), 12_000) for ids in self.encode_segments(strings[i:i + 12_000])]
        return np.frombuffer(b"".join(found), self.type), np.array([len(ids) // self.width for ids in found], np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as the model itself gives them."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
        led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))  # the model puts a blank first
        return [np.frombuffer(ids, self.type).astype(np.int32) for ids in super().encode(led)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a series of ids; blanks stand where the model has its sign for them."""
        text = b"".join([self.spelling[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    """One vocabulary for each file and process."""
    return PieceVocabulary(path)


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """``documents`` with ``piece_ids`` in place of ``text`` (and of a column of that name).

    Null and empty texts have no ids. Whole texts are encoded, repeated rows as often as they occur.
    """
    columns = [c for c in documents.columns if c not in ("text", "piece_ids")]
    plain = documents.select(*columns, F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_path)
        for batch in batches:
            for own in in_parts(batch, most_bytes=2_000_000):
                ids = pa.array(pieces.encode(own.column("text")), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], ids], [*columns, "piece_ids"])

    return plain.mapInArrow(run, plain.select(*columns, F.array(F.lit(0)).alias("piece_ids")).schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the text of its ``piece_ids`` added as ``text`` (a column of this name is replaced)."""
    columns = [c for c in encoded.columns if c != "text"]
    plain = encoded.select(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_path)
        for batch in batches:
            ids = batch.column("piece_ids").fill_null([])
            texts = [pieces.decode(i.values.to_numpy()) for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return plain.mapInArrow(run, plain.select("*", F.lit("").alias("text")).schema)


def documents_in_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: doc_id, piece_ids, text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(table(spark, data_dir, "documents").select("doc_id", "text"), path), path)
