"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams (one to three
letters, words padded by a gap) in order of frequency. A document is compared
with every language by the out-of-place distance: how far each of its own
most frequent n-grams stands from its place in the language's list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import staged

UNDETERMINED = "und"
PROFILE_GRAMS = 3000  # n-grams kept per language
DOCUMENT_GRAMS = 400  # most frequent n-grams of a document that are compared
FIT_ROWS = 2000  # labelled documents per language that a profile is learned from, about


@lru_cache(maxsize=1)
def _letter_symbols() -> np.ndarray:
    """Symbol (1..255) of every code point that is a letter; 0 for all others."""
    points = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    folded = np.where(points < 256, points, (points * np.uint32(2654435761)) >> np.uint32(24))
    return np.where(letters, np.maximum(folded, 1), 0).astype(np.int32)


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a whole text as integer codes, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.zeros(len(points) + 2, np.int32)
    padded[1:-1] = _letter_symbols()[points]
    inside = padded != 0
    s = padded[inside | np.r_[True, inside[:-1]]]  # one gap between words, however wide
    if not inside.any():
        return np.empty(0, np.int32), np.empty(0, np.int64)
    pairs = (s[:-1] << 8) | s[1:]
    triples = (pairs[:-1] << 8) | s[2:]
    return np.unique(np.concatenate([s[s != 0], pairs | (1 << 24), triples | (2 << 24)]), return_counts=True)


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", fit_rows: int = FIT_ROWS) -> pd.DataFrame:
    """Learn one profile per language: columns lang, gram, place (0 is the most frequent).

    Rows without a text or language are left out, and equal texts of a language
    count once. About ``fit_rows`` texts of each language are used, picked by a
    hash; every language with fewer is used whole.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = rows.groupBy("lang").agg((F.lit(float(fit_rows)) / F.count_distinct(F.xxhash64("text"))).alias("share"))
    shares = staged(shares, "languages")  # Spark knows the size of a stored table, and moves no texts to join a small one
    draw = F.pmod(F.xxhash64("text", F.lit("profile")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(shares, "lang").where(draw < F.col("share")).select("lang", "text").distinct()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, group in frame.groupby("lang"):
                found = [letter_grams(t) for t in group["text"]]
                codes, where = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([f[1] for f in found])).astype(np.int64)
                yield pd.DataFrame({"lang": name, "gram": codes, "n": counts})

    totals = sample.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.withColumn("place", place).where(F.col("place") < PROFILE_GRAMS).select("lang", "gram", "place").toPandas()


class ProfileMatcher:
    """Out-of-place distances of documents to all language profiles at once."""

    def __init__(self, profiles: pd.DataFrame):
        self.langs = sorted(profiles["lang"].unique())
        self.grams = np.sort(profiles["gram"].unique()).astype(np.int32)
        # place of each n-gram in each language; one that a language lacks stands behind its whole list
        self.places = np.full((len(self.grams) + 1, len(self.langs)), PROFILE_GRAMS, np.float32)
        rows = np.searchsorted(self.grams, profiles["gram"])
        self.places[rows, [self.langs.index(x) for x in profiles["lang"]]] = profiles["place"]

    def __call__(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 (a tie) to 1; ``und`` and 0 without letters or profiles."""
        codes, counts = letter_grams(text)
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        top = np.lexsort((codes, -counts))[:DOCUMENT_GRAMS]
        rows = np.searchsorted(self.grams, codes[top])
        rows[self.grams[np.minimum(rows, len(self.grams) - 1)] != codes[top]] = len(self.grams)
        apart = np.abs(self.places[rows] - np.arange(len(top), dtype=np.float32)[:, None]).mean(axis=0)
        order = np.argsort(apart, kind="stable")
        best = apart[order[0]]
        second = apart[order[1]] if len(order) > 1 else float(PROFILE_GRAMS)
        return self.langs[order[0]], float((second - best) / second) if second > 0 else 0.0


def language_of(text: Column, profiles: pd.DataFrame) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a whole text; ``und`` and 0 if it is null, empty or without letters.

    Only the text goes to the Python workers, and it does not come back.
    """
    shared = SparkSession.active().sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        match = ProfileMatcher(shared.value)
        for texts in parts:
            yield pd.DataFrame([match(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, profiles: pd.DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (see ``language_of``) to the ``keep`` columns (all but the text by default).

    Columns of ``docs`` that already have these names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score") and (keep or c != text)]
    found = language_of(F.col(text), profiles)
    return docs.select(*keep, found["lang_pred"].alias("lang_pred"), found["score"].alias("score"))


def held_out(key: Column) -> Column:
    """Rows set aside for measuring: those whose key's CRC-32 leaves 2 when divided by 4. A null key is not set aside."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))
