"""Toxicity scores from compression distance.

Two Zstandard dictionaries are trained, one on what is typical of toxic texts
and one on ordinary text. Every window (a word with its spaces, or a stretch
of a very long one) is compressed with both; a window that the toxic
dictionary makes smaller speaks for toxicity. The two strongest different
windows of a text are added up, and a logistic curve fitted to labelled texts
turns that sum into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged

FIT_ROWS = 3000  # labelled documents of each class that the dictionaries and the curve are fitted to, at most
THRESHOLD = 0.3
_LEVEL = 5
_WINDOW = 64  # bytes
_PART = 5  # bytes of the parts of a word that tell toxic from ordinary text
_DICTIONARY = 32768  # bytes
_KNOWN = 1_000_000  # windows whose distance a worker remembers
# Ends both dictionaries and every window. A frame with one sure match is always
# compressed, so even a short word's length shows whether a dictionary has it.
_TAIL = bytes(range(128, 192))


def text_windows(text: str | None) -> set[bytes]:
    """Distinct windows of a whole text, lower-cased, without marks around the words."""
    found = set()
    for word in set((text or "").lower().encode("utf-8", "replace").split()):
        word = word.strip(b".,;:!?*#$%&|\"'()")
        if len(word) <= _WINDOW:
            found.add(b" " + word + b" ")
        else:
            found.update(word[i : i + _WINDOW] for i in range(0, len(word) - _WINDOW // 2, _WINDOW // 2))
    found.discard(b"  ")
    return found


def _parts(window: bytes) -> set[bytes]:
    return {window[i : i + _PART] for i in range(max(len(window) - _PART + 1, 1))}


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def distances(self):
        """A function from a text to its distance: the sum over its two strongest windows, 0 at least."""
        ordinary, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        known: dict[bytes, int] = {}

        def distance(text: str | None) -> int:
            first = second = 0
            for window in text_windows(text):
                gain = known.get(window)
                if gain is None:
                    framed = window + _TAIL
                    gain = len(ordinary.compress(framed)) - len(toxic.compress(framed))
                    if len(known) >= _KNOWN:
                        known.clear()
                    known[window] = gain
                if gain > second:
                    first, second = (gain, first) if gain > first else (first, gain)
            return first + second

        return distance

    def score(self, distance: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.asarray(distance, float), -30, 30)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=trained, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def _dictionary(pieces: list[bytes]) -> bytes:
    """The most typical pieces (first in the list) stand last, where matches are cheapest."""
    return b"".join(reversed(pieces))[-_DICTIONARY:] + _TAIL


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit dictionaries and curve to at most ``fit_rows`` labelled documents of each class.

    ``labels`` holds the rows that may be learned from. Rows with a null key or
    label are left out; a key labelled both ways counts as toxic. Without
    examples of both classes every text scores 0.
    """
    known = labels.select(F.col(key).alias("key"), F.col(toxic).alias("toxic")).dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("key"), "key").limit(fit_rows) for c in (0, 1)]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    # at most 2 * fit_rows keys and labels are broadcast
    sample = staged(rows.join(F.broadcast(drawn[0].unionByName(drawn[1])), "key").select("text", "toxic").dropDuplicates(["text"]), "toxicity")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[int, int], Counter] = {(c, k): Counter() for c in (0, 1) for k in (0, 1, 2)}
        for frame in frames:
            for body, label in zip(frame["text"], frame["toxic"]):
                windows = text_windows(body)
                seen[label, 0][b""] += 1
                seen[label, 1].update(windows)
                seen[label, 2].update({p for w in windows for p in _parts(w)})
        for (label, kind), counter in seen.items():
            yield pd.DataFrame({"toxic": label, "kind": kind, "piece": list(counter), "n": list(counter.values())})

    counts = (
        sample.mapInPandas(count, "toxic int, kind int, piece binary, n long")
        .groupBy("kind", "piece")
        .agg(*[F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)])
        .where("n1 >= 3 OR n0 >= 5 OR kind = 0")
        .toPandas()
    )
    counts["piece"] = counts["piece"].map(bytes)
    total0, total1 = (int(counts.loc[counts["kind"] == 0, f"n{c}"].sum()) for c in (0, 1))
    if not total0 or not total1:
        return ToxicityModel(_TAIL, _TAIL, intercept=-30.0)
    least = max(3, total1 * 6 // 1000)
    share = (counts["n1"] / total1) / ((counts["n0"] + 1) / total0)
    telling = set(counts.loc[(counts["kind"] == 2) & (counts["n1"] >= least) & (share >= min(30, total0 / 10)), "piece"])
    typical: Counter = Counter()
    windows = counts[counts["kind"] == 1]
    for window, n in zip(windows["piece"], windows["n1"]):
        at = [i for i in range(max(len(window) - _PART + 1, 1)) if window[i : i + _PART] in telling]
        if at and n:
            typical[window[at[0] : at[-1] + _PART]] += int(n)
    ordinary = windows.sort_values(["n0", "piece"], ascending=[False, True])["piece"].head(6000)
    model = ToxicityModel(_dictionary([w for w, n in typical.most_common() if n >= least]), _dictionary(list(ordinary)))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance = model.distances()
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "distance": [distance(t) for t in frame["text"]]})

    seen = sample.mapInPandas(measure, "toxic int, distance int").groupBy("toxic", "distance").count().toPandas()
    model.intercept, model.slope = _logistic(seen["distance"], seen["toxic"], seen["count"])
    return model


def _logistic(x: pd.Series, y: pd.Series, weight: pd.Series) -> tuple[float, float]:
    """Ridge-penalised logistic regression on one variable by Newton's method."""
    rows = np.column_stack([np.ones(len(x)), x.to_numpy(float)])
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - penalty @ beta
        step = np.linalg.solve((rows * (weight * p * (1 - p)).to_numpy()[:, None]).T @ rows + penalty, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``distance`` to the ``keep`` columns (all but the text by default).

    Null and empty texts have distance 0. Columns of ``docs`` with these names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("score", "distance") and (keep or c != text)]
    shape = docs.select(*keep).schema.add("score", "double").add("distance", "integer")

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance = model.distances()
        for frame in frames:
            found = np.fromiter((distance(t) for t in frame.pop("_text")), np.int32)
            yield frame.assign(score=model.score(found), distance=found)

    return docs.select(*keep, F.col(text).alias("_text")).mapInPandas(predict, shape)
