"""Exact encoding with merge-type SentencePiece models, and decoding back to text.

Such a model is defined by merging neighbours step by step, the best piece
first. A row of pieces is what merging gives exactly when merging leaves every
two neighbours apart. So the longest piece found at each place is taken, and
shorter ones are tried where it does not fit what stands before it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_KNOWN = 1_000_000  # stretches, and pairs of pieces, whose result a worker remembers
_REMEMBERED = 64  # characters up to which a stretch is remembered
_NEVER = float("-inf")  # score of neighbours that form no piece
_GAP = "▁"  # stands for a blank in pieces
# ways to part a text, the finest first; one is exact if every piece is a single stretch by it
_STRETCHES = [
    re.compile(rf"{_GAP}*[^\W\d_²³¹]+|{_GAP}*(?:[^\w{_GAP}]|[\d_²³¹])+|{_GAP}+"),  # words apart from digits and marks
    re.compile(f"{_GAP}+[^{_GAP}]*|[^{_GAP}]+"),  # before blanks
    re.compile("(?s:.+)"),  # not at all
]


@lru_cache(maxsize=1024)
def _packed(n: int) -> struct.Struct:
    return struct.Struct(f"<{n}I")


class PieceEncoder:
    """Token ids of whole texts for one model file with byte fallback or an unknown piece."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        m = self.model
        special = [m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i) for i in range(m.get_piece_size())]
        self.ids = {m.id_to_piece(i): i for i, other in enumerate(special) if not other}
        self.scores = {piece: m.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = m.is_byte(self.bytes[0])
        # pieces that merging can never build do not occur in its results
        pieces = [p for p in self.ids if len(p) == 1 or self.merge(p) == [p]]
        self.finder = ahocorasick.Automaton()
        for piece in pieces:
            self.finder.add_word(piece, piece)
        self.finder.make_automaton()
        known = set(pieces)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in known), p[0]) for p in pieces if len(p) > 1}
        self.stretches = next(way for way in _STRETCHES if all(map(way.fullmatch, pieces)))
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, the best piece first and the leftmost of equals, until none is left to merge."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > _NEVER:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives these two again; nothing before a piece always fits."""
        if len(self.pairs) > _KNOWN:
            self.pairs.clear()
        found = self.pairs[left, right] = not left or self.merge(left + right) == [left, right]
        return found

    def split(self, text: str) -> list[str]:
        """The pieces of one stretch of text; a character that no piece covers stands alone."""
        longest = list(text)
        for end, piece in self.finder.iter(text):  # ends ascend, so the longest piece of a place comes last
            longest[end - len(piece) + 1] = piece
        apart, shorter = self.pairs.get, self.shorter.get
        failed = bytearray(len(text) // 8 + 1)  # a bit per place that no row of pieces leads on from
        pieces = [""]
        at, piece = 0, longest[0]
        while True:
            before = pieces[-1]
            while piece:
                end = at + len(piece)
                fits = apart((before, piece))
                if fits is None:
                    fits = self.stay_apart(before, piece)
                if fits and not failed[end >> 3] >> (end & 7) & 1:
                    break
                piece = shorter(piece)
            if piece:
                pieces.append(piece)
                if end == len(text):
                    return pieces[1:]
                at, piece = end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(before)
                piece = shorter(pieces.pop())

    def _stretch(self, text: str) -> bytes:
        """Ids of one stretch as little-endian 32-bit numbers."""
        pieces = self.split(text)
        ids = list(map(self.ids.get, pieces))
        if None in ids:  # characters without a piece: their bytes, or one unknown piece for all neighbours
            ids, pieces = [], zip(ids, pieces)
            for known, piece in pieces:
                if known is not None:
                    ids.append(known)
                elif self.fallback:
                    ids.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
                elif not ids or ids[-1] != self.model.unk_id():
                    ids.append(self.model.unk_id())
        return _packed(len(ids)).pack(*ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text between the model's begin and end ids."""
        plain = self.model.normalize(text or "")
        stretches = self.stretches.findall(plain)
        try:
            body = b"".join(map(self.known.__getitem__, stretches))
        except KeyError:
            if len(self.known) > _KNOWN:
                self.known.clear()
            new = {s: self._stretch(s) for s in set(stretches) if s not in self.known}
            body = b"".join([new[s] if s in new else self.known[s] for s in stretches])
            self.known.update((s, ids) for s, ids in new.items() if len(s) <= _REMEMBERED)
        return np.concatenate([[self.model.bos_id()], np.frombuffer(body, "<u4"), [self.model.eos_id()]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once per worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` and ``decoded`` to the ``keep`` columns (all but the text by default).

    ``ids`` is binary: the token ids one after another as little-endian unsigned
    32-bit numbers. ``model`` is the path of a model file that every executor can read. A null
    text counts as empty: it gets the begin and end ids and decodes to an empty
    text. Columns of ``docs`` that already have the new names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "decoded") and (keep or c != text)]
    shape = docs.select(*keep).schema.add("ids", "binary").add("decoded", "string")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        for frame in frames:
            found = [encoder.encode(t) for t in frame.pop("_text")]
            yield frame.assign(ids=[x.tobytes() for x in found], decoded=[encoder.decode(x) for x in found])

    return docs.select(*keep, F.col(text).alias("_text")).mapInPandas(encode, shape)
