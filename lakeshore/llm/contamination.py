"""Passages of benchmark items in training documents, edited copies included.

All runs of three words of an item are its seeds, however often they occur. Where
a document has a seed and enough words of the item around it, these are aligned
with the whole item by the Smith-Waterman method; the score is the share of the
best possible one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import rows_of, staged
from lakeshore.llm.words import shingle_hashes, word_hashes

SEED_WORDS = 3
LEAST_SCORE = 0.4
_MATCH, _MISS, _GAP = 2, -1, 1
_BITS = 1 << 22


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, from 0 to 1 (the whole item, word for word)."""
    best, row = 0, np.zeros(len(passage) + 1, np.int64)
    slope = _GAP * np.arange(len(passage) + 1)
    for word in item:
        down = np.maximum(row - _GAP, 0)
        down[1:] = np.maximum(down[1:], row[:-1] + np.where(passage == word, _MATCH, _MISS))
        row = np.maximum.accumulate(down + slope) - slope  # gaps in the item
        best = max(best, int(row.max()))
    return best / (_MATCH * len(item)) if len(item) else 0.0


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds a copy of: key, item and score (``least`` to 1).

    Null and empty texts match nothing; rows with a null key are left out.
    Upper and lower case and ASCII punctuation do not count.
    """

    def item_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"item": frame["item"], "words": [h.view(np.int64) for h, _, _ in word_hashes(frame["text"], marks=False)]})

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingle_hashes(np.asarray(w, np.int64).view(np.uint64), SEED_WORDS).view(np.int64) for w in frame["words"]]
            sizes = list(map(len, found))
            yield pd.DataFrame({
                "item": np.repeat(frame["item"].to_numpy(), sizes), "length": np.repeat(list(map(len, frame["words"])), sizes),
                "at": np.concatenate([np.arange(n) for n in sizes]), "seed": np.concatenate(found),
            })

    source = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).dropna().distinct()
    kind = source.schema["item"].dataType.simpleString()
    items = staged(source.mapInPandas(item_words, f"item {kind}, words array<long>").where(F.size("words") > 0), "contamination")
    grams = staged(items.mapInPandas(runs, f"item {kind}, length int, at int, seed long"), "contamination")

    # a bit table of fixed size tells the tasks which runs of words can be an item's
    place = F.pmod("seed", F.lit(_BITS))
    set_bits = grams.select(place.alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    table = np.zeros(_BITS, bool)
    table[set_bits] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def spot(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(table.value).view(bool)
        for frame in frames:
            rows = []
            for name, (hashes, _, _) in zip(frame["key"], word_hashes(frame["text"], marks=False)):
                seeds = shingle_hashes(hashes, SEED_WORDS).view(np.int64)
                at = np.flatnonzero(wanted[seeds & (_BITS - 1)])
                if len(at):
                    rows.append(pd.DataFrame({"key": name, "seed": seeds[at], "spot": at}))
            if rows:
                yield pd.concat(rows)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    kind = rows.schema["key"].dataType.simpleString()
    spots = staged(rows.mapInPandas(spot, f"key {kind}, seed long, spot int"), "contamination")
    # where the item would start in the document, in steps of its own length
    step = F.floor((F.col("spot") - F.col("at")) / F.col("length")).cast("int")
    near = staged(spots.join(grams, "seed").select("key", "item", step.alias("step")).distinct(), "contamination")
    gathered = near.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("item", "step", "words")).alias("near"))
    gathered = staged(gathered.select("key", "near.item", "near.step", "near.words"), "contamination")

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = []
            candidates = zip(frame["key"], frame["item"], frame["step"], frame["words"])
            for (name, names, steps, contents), (hashes, _, _) in zip(candidates, word_hashes(frame["text"], marks=False)):
                hashes = hashes.view(np.int64)
                for benchmark_item, at, words in zip(names, steps, contents):
                    size = len(words)
                    passage = hashes[max(0, at * size - size // 4) : max(0, (at + 2) * size + size // 4)]
                    held = set(passage.tolist())
                    if sum(map(held.__contains__, words.tolist())) / size >= least:  # the score cannot exceed this share
                        score = alignment_score(words, passage)
                        if score >= least:
                            kept.append((name, benchmark_item, score))
            yield pd.DataFrame(kept, columns=["key", "item", "score"])

    scored = rows_of(rows, gathered).mapInPandas(align, f"key {kind}, item {near.schema['item'].dataType.simpleString()}, score double")
    best = scored.groupBy("key", "item").agg(F.max("score").alias("score"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "score")
