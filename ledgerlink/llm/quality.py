"""Text quality: a generalised additive model with pairwise interactions.

The score of a text is a sum of looked-up numbers: one for each measure of the text, by
the bin that its value falls in, and one for each of a few pairs of measures. The tables
are learned by boosting shallow trees on one measure at a time, in turns, and then on the
pairs that explain most of what is left. So every part of a score can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.texts import text_bytes, word_hashes, word_spans

MEASURES = (
    "words", "word_length", "capitals", "digits", "symbols", "stops", "exclamations",
    "repeated_words", "distinct_words", "repeated_lines", "line_length", "bare_words",
)


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256)
    for first, last in ranges:
        chosen[first : last + 1] = 1
    return chosen


_CAPITAL, _SMALL, _DIGIT = _bytes((65, 90)), _bytes((97, 122)), _bytes((48, 57))
_WRITTEN = (_CAPITAL + _SMALL + _DIGIT + _bytes((128, 255))) > 0  # bytes of letters and digits
_STOP = _bytes((44, 44), (46, 46), (58, 59))  # , . : ;
_SYMBOL = _bytes((35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126))


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a text, all 0 for one without words."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return [0.0] * len(MEASURES)
    counts, words = np.bincount(data, minlength=256), word_hashes(data, starts)
    n, capitals = len(words), counts @ _CAPITAL
    lines = [line for line in text.split("\n") if line]
    written = np.add.reduceat(_WRITTEN[data].astype(np.int64), starts)
    return [
        np.log2(n),
        float((ends - starts).mean()),
        capitals / max(1.0, capitals + counts @ _SMALL),
        counts @ _DIGIT / len(data),
        counts @ _SYMBOL / n,
        counts @ _STOP / n,
        (counts[33] + counts[63]) / n,
        float((words[1:] == words[:-1]).sum()) / n,
        len(np.unique(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log2(n / max(1, len(lines))),
        float((written == 0).mean()),
    ]


@dataclass
class AdditiveModel:
    """Bin edges and score tables; ``pairs`` maps two measures to a table over their bins."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, values[:, i], side="right") for i, edges in enumerate(self.edges)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for rows of measures."""
        bins = self.bins(values)
        total = np.full(len(values), self.start)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin from a tree that cuts the bins up to ``depth`` times deep."""
    step = slope.sum() / (weight.sum() + 1.0)
    if depth and len(slope) > 1:
        left, left_weight = slope.cumsum()[:-1], weight.cumsum()[:-1]
        gain = _gain(left, left_weight) + _gain(slope.sum() - left, weight.sum() - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), step)


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both measures of a pair at one value each: its gain and steps."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(x):
        low = x[:-1, :-1]
        return low, x[:-1, -1:] - low, x[-1:, :-1] - low, x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + low

    if min(slope.shape) < 2:
        return 0.0, np.zeros_like(slope)
    sums = list(zip(parts(s), parts(w)))
    gain = sum(_gain(a, b) for a, b in sums)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = [a[i, j] / (b[i, j] + 1.0) for a, b in sums]
    table = np.empty_like(slope)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = steps
    return float(gain[i, j]), table


def fit(
    values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.2, bins: int = 32, pairs: int = 6
) -> AdditiveModel:
    """Learn the tables from rows of measures and 0/1 labels.

    Without rows every score is one half; with one label only, scores lean to it.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(start=float(np.log(share / (1 - share))))
    if not len(labels) or labels.min() == labels.max():
        return model
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, quantiles)) for column in values.T]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    own = model.bins(values)
    total = np.full(len(labels), model.start)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(total)
        return np.bincount(index, labels - chance, size), np.bincount(index, chance * (1 - chance), size)

    for _ in range(rounds):
        for table, index in zip(model.tables, own):
            step = rate * _tree(*sums(index, len(table)))
            table += step
            total += step[index]

    def pair_sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return tuple(x.reshape(shape) for x in sums(own[i] * shape[1] + own[j], shape[0] * shape[1]))

    ranked = sorted(combinations(range(values.shape[1]), 2), key=lambda p: -_quadrants(*pair_sums(*p))[0])
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * _quadrants(*pair_sums(i, j))[1]
            table += step
            total += step[own[i], own[j]]
    return model


def _measured(texts: pa.Array) -> np.ndarray:
    return np.array([measure(t.as_py()) for t in texts], dtype=float).reshape(len(texts), len(MEASURES))


def train(labelled: DataFrame, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """Fit a model to at most ``sample_rows`` labelled documents.

    The sample is the rows whose ids have the smallest hashes, so reruns agree. Rows
    without a label are left out, null texts count as empty. Only the measures of the
    sample come to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], names=["measures", "label"])

    usable = labelled.where(F.col(label_col).isNotNull())
    chosen = (
        usable.select(F.xxhash64(id_col).alias("order")).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    )
    if chosen is None:
        return fit(np.empty((0, len(MEASURES))), np.empty(0))
    rows = (
        usable.where(F.xxhash64(id_col) <= chosen)
        .select(text_col, F.col(label_col).cast("double").alias("label"))
        .mapInArrow(run, "measures array<double>, label double")
        .collect()
    )
    rows.sort()
    return fit(np.array([r["measures"] for r in rows]), np.array([r["label"] for r in rows]))


def score(text: Column, model: AdditiveModel) -> Column:
    """The chance of label 1, from the text alone; null and empty ones have no words."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        values = np.array([measure(t) for t in texts], dtype=float).reshape(len(texts), len(MEASURES))
        return pd.Series(model.score(values))

    return run(text)


def in_fold(id_column: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds)) == 0
