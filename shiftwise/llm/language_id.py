"""The language of a text, from a small convolutional network over its bytes.

The network reads windows of a fixed number of bytes.  Filters two to four
bytes wide slide over a window, each filter keeps its highest response, and a
softmax turns the responses into language probabilities.  A text is cut into
windows that cover all of it, and their evidence is averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftwise.llm.batches import small
from shiftwise.llm.sampling import sample_classes
from shiftwise.llm.text import column

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
# The network is fitted to about this many texts of each language, and to this
# many windows of each text, if there are as many.
FIT_TEXTS = 400
FIT_WINDOWS = 8
EPOCHS = 6

UNDETERMINED = "und"
# Also matches digits that are no decimal ones, such as ½.
LETTER_LIKE = re.compile(r"[^\W\d_]")
_REACH = max(WIDTHS) - 1


def windows(text: str) -> np.ndarray:
    """The bytes of a text as rows of WINDOW_BYTES.

    Neighbouring rows overlap so that every filter sees every place; the last
    row is filled up with zeros.
    """
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    step = WINDOW_BYTES - _REACH
    rows = max(1, -(-(len(data) - _REACH) // step))
    padded = np.zeros(rows * step + _REACH, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[::step]


def has_letter(text: str) -> bool:
    return any(match[0].isalpha() for match in LETTER_LIKE.finditer(text))


class Network:
    """Filters as one weight for each byte value, place in the filter and filter."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        self.languages = languages
        self.filters = random.normal(0, 0.1, (max(WIDTHS), 256, n)).astype(np.float32)
        for i, width in enumerate(WIDTHS):
            self.filters[width:, :, i * FILTERS:(i + 1) * FILTERS] = 0
        self.used = (np.abs(self.filters).sum(axis=1, keepdims=True) > 0).astype(np.float32)
        self.bias = np.zeros(n, np.float32)
        self.output = random.normal(0, 0.3, (n, len(languages))).astype(np.float32)
        self.output_bias = np.zeros(len(languages), np.float32)

    def compile(self) -> None:
        """Add up the weights of byte pairs, to look up two places at once."""
        first, second, third, fourth = self.filters
        self.pairs = [
            (a[:, None, :] + b[None, :, :]).reshape(1 << 16, -1) for a, b in ((first, second), (third, fourth))
        ]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """The response of each filter at each place of each row."""
        codes = (rows[:, :-1].astype(np.uint16) << 8) | rows[:, 1:]
        places = WINDOW_BYTES - _REACH
        found = self.pairs[0].take(codes[:, :places], axis=0)
        found += self.pairs[1].take(codes[:, 2:2 + places], axis=0)
        return found

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the languages for each row, up to a constant."""
        parts = [self.responses(rows[i:i + 64]).max(axis=1) for i in range(0, len(rows), 64)]
        return np.maximum(np.concatenate(parts) + self.bias, 0) @ self.output + self.output_bias

    def fit(self, rows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Minimise the cross-entropy with Adam."""
        random = np.random.default_rng(seed)
        weights = [self.filters, self.bias, self.output, self.output_bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for first in range(0, len(order), 128):
                batch = order[first:first + 128]
                gradients = self._gradients(rows[batch], labels[batch])
                step += 1
                for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    rate = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                    weight -= rate * mean / (np.sqrt(square) + 1e-7)
        self.compile()

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        self.compile()
        found = self.responses(rows)
        best = found.argmax(axis=1)
        pooled = np.take_along_axis(found, best[:, None, :], axis=1)[:, 0] + self.bias
        hidden = np.maximum(pooled, 0)
        error = softmax(hidden @ self.output + self.output_bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (pooled > 0)
        filters = np.zeros_like(self.filters)
        owner, which = np.indices(best.shape)
        for place in range(max(WIDTHS)):
            np.add.at(filters[place], (rows[owner, best + place], which), back)
        return [filters * self.used, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def softmax(x: np.ndarray) -> np.ndarray:
    odds = np.exp(x - x.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_network(labelled: DataFrame) -> Network:
    """A network for the values of ``lang``, fitted to a bounded sample of (doc_id, text, lang)."""
    sample, _ = sample_classes(labelled, labelled, "lang", FIT_TEXTS)
    languages = sorted({row.lang for row in sample})
    network, random = Network(languages), np.random.default_rng(0)
    rows, labels = [], []
    for row in sample:
        found = windows(row.text)
        chosen = found[random.permutation(len(found))[:FIT_WINDOWS]]
        rows.append(chosen)
        labels += [languages.index(row.lang)] * len(chosen)
    if len(languages) > 1:
        network.fit(np.concatenate(rows), np.array(labels))
    network.compile()
    return network


def predict_languages(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    The score is the probability of the predicted language.  Texts that are null
    or have no letter get ``und`` and score 0, as do all if no language is known.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            languages, scores = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                if not network.languages or not has_letter(text):
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = softmax(network.evidence(windows(text)).mean(axis=0, keepdims=True))[0]
                languages.append(network.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).mapInArrow(
        each, "doc_id long, lang_pred string, score double"
    )
