"""Packing of tokenized documents into fixed-length training sequences.

A document that fits is never cut. Pieces go where they leave the least room
(best fit, longest first). Pieces of equal length and sequences with equal room
are interchangeable, so the rounds of matching run over lengths instead of rows:
the state is bounded by the sequence length, whatever the number of documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from lakeshore.llm.common import staged

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
Frames = Iterator[pd.DataFrame]
_KNOWN = 500_000  # words whose ids a worker remembers, in about 130 MB that it keeps between tasks
_ROWS = 1000  # documents whose pieces are held at a time
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


class WordTokenizer:
    """Token ids of whole texts, for BPE tokenizers that ignore case and never join what white space parts.

    Each word is encoded once by the tokenizer and remembered.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        model = self.tokenizer.model
        model._resize_cache(1)  # its own memory of words only costs time beside ours
        self.tokenizer.model = model
        self.known: dict[str, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(model.end_of_word_suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words; a plain word and the mark behind it are encoded apart, as the tokenizer parts them too."""
        plain, marked, other = set(), [], []
        for word in words:
            parts = _PLAIN_WORD.fullmatch(word)
            if parts:
                stem, mark = parts[1].lower(), parts[2]
                marked.append((word, stem, mark))
                plain.update((stem, mark) if mark else (stem,))
            else:
                other.append(word)
        new = [p for p in plain if p not in self.known]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        raw = ids.tobytes()
        self.known.update(zip(new, (raw[a:b] for a, b in zip([0, *stops], stops)), strict=True))
        self.known.update((word, self.known[stem] + (self.known[mark] if mark else b"")) for word, stem, mark in marked)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = (text or "").replace("\n", " ").split(" ")
        if len(self.known) > _KNOWN:
            self.known.clear()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn([w for w in set(words) if w not in self.known])
            return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _cutting(docs: DataFrame, tokenizer: str, key: str, text: str, length: int, end: int) -> tuple[DataFrame, Callable[[Frames], Frames], StructType]:
    """What ``tokenized_pieces`` runs on: the rows, the function that cuts them into pieces, and the columns of these."""
    shape = docs.select(key).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long").add("ids", "binary")
    last = np.array([end], "<u4").tobytes()

    def cut(frames: Frames) -> Frames:
        encode = _tokenizer(tokenizer)
        for frame in frames:
            for i in range(0, len(frame), _ROWS):
                part, rows = frame.iloc[i : i + _ROWS], []
                for at, body in zip(part[key], part["_text"]):
                    ids = encode(body) + last
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        some = ids[start : start + 4 * length]
                        rows.append((at, piece, start // 4, len(some) // 4, crc32(some), some))
                yield pd.DataFrame(rows, columns=shape.names).astype({key: frame[key].dtype})

    return docs.select(key, F.col(text).alias("_text")), cut, shape


def tokenized_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document's pieces: key, piece, start, length, ids_crc32 and the ids themselves (binary).

    The ids end with ``end``; a null text has only that. Only documents longer
    than ``length`` are cut, into full pieces and a rest.
    """
    rows, cut, shape = _cutting(docs, tokenizer, key, text, length, end)
    return rows.mapInPandas(cut, shape)


def plan_best_fit(lengths: Mapping[int, int], capacity: int = SEQUENCE_LENGTH) -> pd.DataFrame:
    """Place counts of equal pieces, longest first, each where the least room stays.

    ``lengths`` maps a length to its number of pieces. Each row of the plan puts
    the ``n`` pieces of one length from number ``first`` on, one each, into the
    ``n`` sequences from number ``sequence`` on, at ``offset``.
    """
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: runs of sequences (first, count)
    open_rooms = 0  # a bit for each room with sequences
    made, plan = 0, []
    for size in sorted(lengths, reverse=True):
        first, left = 0, lengths[size]
        while left:
            fitting = open_rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                start, count = rooms[room].pop()
                taken = min(left, count)
                if taken < count:
                    rooms[room].append((start + taken, count - taken))
            else:
                # as many new sequences as hold all that is left of this length
                room, taken = capacity, -(-left // (capacity // size))
                start, made = made, made + taken
            if not rooms[room]:
                open_rooms &= ~(1 << room)
            # the same sequences stay the best fit as long as they have room for this length
            while taken and room >= size:
                now = min(taken, left)
                plan.append((size, first, now, start, capacity - room))
                if now < taken:
                    rooms[room].append((start + now, taken - now))
                    open_rooms |= 1 << room
                first, left, taken, room = first + now, left - now, now, room - size
                if not left:
                    break
            if taken and room:
                rooms[room].append((start, taken))
                open_rooms |= 1 << room
    return pd.DataFrame(plan, columns=["length", "first", "n", "sequence", "offset"], dtype="int64")


def _numbering(shape: StructType, length: str, capacity: int) -> tuple[Callable[[Frames], Frames], StructType]:
    """A function that numbers the pieces of each length within the task that runs it, and the columns it returns."""

    def number(frames: Frames) -> Frames:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for frame in frames:
            sizes = frame[length].to_numpy()
            local = seen[sizes] + frame.groupby(length).cumcount().to_numpy()
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield frame.assign(_task=task, _local=local)

    return number, StructType([*shape, StructField("_task", IntegerType()), StructField("_local", LongType())])


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are filled without gaps from offset 0. Columns of these names are replaced.
    Pieces of equal length are numbered where they are written, and then moved up by the
    counts of the tasks before, so the pieces themselves are never shuffled.
    """
    pieces = pieces.drop("sequence_id", "offset")
    number, shape = _numbering(pieces.schema, length, capacity)
    return _placed(staged(pieces.mapInPandas(number, shape), "packing"), length, capacity)


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_LENGTH, end: int = END_OF_DOCUMENT, ids: bool = True
) -> DataFrame:
    """``pack`` of the documents' ``tokenized_pieces``, with or without their ``ids``.

    Pieces are cut and numbered in one pass, so that each task needs one Python process
    with the tokenizer and its known words, and not a second one beside it.
    """
    rows, cut, shape = _cutting(docs, tokenizer, key, text, capacity, end)
    number, shape = _numbering(shape, "length", capacity)
    pieces = rows.mapInPandas(lambda frames: number(cut(frames)), shape)
    return _placed(staged(pieces if ids else pieces.drop("ids"), "packing"), "length", capacity)


def _placed(written: DataFrame, length: str, capacity: int) -> DataFrame:
    """``sequence_id`` and ``offset`` of pieces that were numbered within their tasks."""
    columns = [c for c in written.columns if c not in ("_task", "_local")]
    before = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy(length, "_task").agg(F.count("*").alias("_n")).select(length, "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # a task has at most one start for each possible length
    rows = written.join(F.broadcast(starts), [length, "_task"]).select(*columns, (F.col("_start") + F.col("_local")).alias("_number"))
    # at most one count for each possible length reaches the driver
    counts = {r[0]: r[1] for r in written.groupBy(length).count().collect()}
    plan = rows.sparkSession.sparkContext.broadcast(plan_best_fit(counts, capacity))
    shape = rows.drop("_number").schema.add("sequence_id", "long").add("offset", "long")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = plan.value.sort_values(["length", "first"])
        span = int(steps["first"].max()) + int(steps["n"].max()) + 1 if len(steps) else 1
        starts = steps["length"].to_numpy() * span + steps["first"].to_numpy()
        for frame in frames:
            number = frame.pop("_number").to_numpy()
            at = np.searchsorted(starts, frame[length].to_numpy() * span + number, side="right") - 1
            step = steps.iloc[at]
            yield frame.assign(
                sequence_id=step["sequence"].to_numpy() + number - step["first"].to_numpy(), offset=step["offset"].to_numpy()
            )

    return rows.mapInPandas(place, shape)
