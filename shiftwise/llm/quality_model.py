"""A quality score from how well a text compresses.

Two Zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text that resembles the good ones compresses better with theirs.  The
difference of its two compressed sizes, for each byte of text, becomes a
probability by a logistic curve fitted to labelled texts that the dictionaries
have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shiftwise.llm.batches import small
from shiftwise.llm.sampling import sample_classes
from shiftwise.llm.text import column

# Texts are compressed in parts of this many bytes, so that the dictionary
# matters in every part of a long text.
PART_BYTES = 512
DICTIONARY_BYTES = 32_768
LEVEL = 3
# Labelled texts of each class that the model is fitted to, about, if there are
# as many: half for the dictionaries and half for the curve.
FIT_TEXTS = 2_000


class Model(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def parts(text: str) -> list[bytes]:
    data = text.encode("utf-8")
    return [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]


def train_dictionary(texts: list[str]) -> bytes:
    """A dictionary for these texts; few or short texts serve as one themselves."""
    samples = [part for text in texts for part in parts(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class Comparison:
    """Compresses texts with both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data) if data else None
            if dictionary:
                dictionary.precompute_compress(LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
            ))

    def advantage(self, text: str) -> float:
        """Bytes that the good dictionary saves over the bad one, for each byte of text."""
        pieces = parts(text)
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors)
        return (bad - good) / max(1, sum(map(len, pieces)))


def fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the weighted logistic curve, by Newton's method."""
    scale = values.std() or 1.0
    x = np.c_[values / scale, np.ones(len(values))]
    # A slight pull towards zero keeps the slope finite when the classes don't overlap.
    pull = np.array([1e-4, 1e-6]) * weights.sum()
    solution = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
        gradient = x.T @ (weights * (chance - labels)) + pull * solution
        curvature = (x * (weights * chance * (1 - chance))[:, None]).T @ x + np.diag(pull)
        change = np.linalg.solve(curvature, gradient)
        solution -= change
        if np.abs(change).max() < 1e-8:
            break
    return float(solution[0] / scale), float(solution[1])


def fit_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from texts (doc_id, text) and labels (doc_id, label), where label 1 is good and 0 is bad.

    Documents without a text or label are left out.  Without any the score is 0.5.
    """
    rows, sizes = sample_classes(docs, labels.filter("label IN (0, 1)"), "label", FIT_TEXTS)
    if not rows:
        return Model(b"", b"", 0.0, 0.0)
    texts = {label: [row.text for row in rows if row.label == label] for label in sizes}
    good, bad = (train_dictionary(texts.get(label, [])[::2]) for label in (1, 0))
    compare = Comparison(good, bad)
    values, labels, weights = [], [], []
    for label, found in texts.items():
        unseen = found[1::2] or found
        values += [compare.advantage(text) for text in unseen]
        labels += [label] * len(unseen)
        # Each class counts as often as it occurs among all labelled texts.
        weights += [sizes[label] / len(unseen)] * len(unseen)
    return Model(good, bad, *fit_curve(np.array(values), np.array(labels, float), np.array(weights)))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the probability that its text is good.

    Null and empty texts get the score of a text that favours neither dictionary.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compare = Comparison(model.good, model.bad)
        for batch in small(batches):
            values = np.array([compare.advantage(text.as_py() or "") for text in batch.column(1)], float)
            scores = 1 / (1 + np.exp(-np.clip(model.slope * values + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).mapInArrow(
        each, "doc_id long, score double"
    )
