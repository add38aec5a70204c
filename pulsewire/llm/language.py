"""Tell a text's language with a small convolutional network over its bytes.

Filters two, three and four bytes wide slide over windows of 256 bytes; the highest
response of each filter in a window goes to a softmax over languages. The network is
trained in numpy on a bounded sample of labelled texts, then applied to every window
of every text. A text's probabilities are the means over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.workers import read_corpus, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: The training sample: at most so many documents of each language, and windows of each.
SAMPLE_DOCUMENTS = 500
SAMPLE_WINDOWS = 4
EPOCHS = 12
UNKNOWN = "und"
SLICE_CHARS = 400_000


def to_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as rows of bytes, zeros after the end, and each text's number of windows."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    counts = np.array([-(-len(x) // WINDOW) for x in encoded], np.int64)
    padded = b"".join(x.ljust(n * WINDOW, b"\0") for x, n in zip(encoded, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


class ByteNetwork:
    """The filters, as a row of responses for each byte at each place, and the output layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        for table in self.filters.values():
            table[:, 0] = 0  # padding
        self.output = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Each filter's response at each place of each window."""
        places = WINDOW - width + 1
        return sum(self.filters[width][j][windows[:, j:j + places]] for j in range(width))

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Train with Adam on windows of known language, languages weighted alike."""
        random = np.random.default_rng(seed)
        weights = 1 / np.bincount(labels, minlength=len(self.languages)).clip(1)
        weights = (weights / weights[labels].mean()).astype(np.float32)
        values = [*self.filters.values(), self.output, self.bias]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for start in range(0, len(order), 64):
                some = order[start:start + 64]
                gradients, step = self._gradients(windows[some], labels[some], weights), step + 1
                for value, gradient, mean, square in zip(values, gradients, means, squares):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        rows, pooled, places = np.arange(len(windows)), [], []
        for width in WIDTHS:
            found = self.responses(windows, width)
            places.append(found.argmax(1))
            pooled.append(found.max(1))
        hidden = np.tanh(np.concatenate(pooled, 1))
        error = self._softmax(hidden @ self.output + self.bias)
        error[rows, labels] -= 1
        error *= weights[labels][:, None] / len(windows)
        back = (error @ self.output.T) * (1 - hidden * hidden)
        gradients = []
        for n, width in enumerate(WIDTHS):
            gradient = np.zeros_like(self.filters[width])
            part = back[:, n * FILTERS:(n + 1) * FILTERS]
            for j in range(width):
                letters = windows[rows[:, None], places[n] + j]
                np.add.at(gradient[j], (letters, np.arange(FILTERS)[None, :]), part)
            gradient[:, 0] = 0
            gradients.append(gradient)
        return [*gradients, hidden.T @ error, error.sum(0)]

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def prepare(self) -> None:
        """Join the filters' tables for neighbouring bytes, which halves the look-ups."""
        joined = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)
        two, three, four = (self.filters[w] for w in WIDTHS)
        self.joined = joined(*two), joined(*three[:2]), three[2], joined(*four[:2]), joined(*four[2:])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The softmax of each window; :meth:`prepare` comes first."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        two, three, third, four, last = self.joined
        for start in range(0, len(windows), 64):
            some = windows[start:start + 64]
            pairs = some[:, :-1].astype(np.intp) * 256 + some[:, 1:]
            pooled = [two.take(pairs, 0).max(1),
                      (three.take(pairs[:, :-1], 0) + third.take(some[:, 2:], 0)).max(1),
                      (four.take(pairs[:, :-2], 0) + last.take(pairs[:, 2:], 0)).max(1)]
            out[start:start + 64] = self._softmax(np.tanh(np.concatenate(pooled, 1)) @ self.output + self.bias)
        return out


def train(labelled: DataFrame) -> ByteNetwork:
    """A network for the languages in ``labelled`` (doc_id, text, lang).

    It is fitted on up to SAMPLE_DOCUMENTS documents of each language, those whose ids
    hash lowest, and SAMPLE_WINDOWS stretches from anywhere in each.
    """
    key = F.xxhash64("doc_id")
    lowest = Window.partitionBy("lang").orderBy(key, "doc_id")
    chosen = (labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
                      .withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= SAMPLE_DOCUMENTS))
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    stretch = lambda i: F.substring("text", (F.pmod(F.xxhash64("doc_id", i), room) + 1).cast("int"), F.lit(WINDOW))
    rows = (labelled.select("doc_id", "text").join(chosen, "doc_id").where("text is not null")
                    .select("lang", F.explode(F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS)), stretch)).alias("text"))
                    .where(F.length("text") > 0).sort("lang", "text").toPandas())
    languages = sorted(set(rows["lang"]))
    network = ByteNetwork(languages)
    if len(rows):
        windows, counts = to_windows(rows["text"].tolist())
        firsts = np.cumsum(counts) - counts
        network.fit(windows[firsts], np.searchsorted(languages, rows["lang"].to_numpy()))
    network.prepare()
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``score`` is the probability of that language.

    Null texts and texts without a letter are ``und`` with score 0, as is everything
    when no language was learned. Repeated rows are judged each; columns besides
    doc_id and text aren't read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches, SLICE_CHARS):
            found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            lettered = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))] if network.languages else []
            if lettered:
                windows, counts = to_windows([texts[i] for i in lettered])
                sums = np.add.reduceat(network.probabilities(windows), np.cumsum(counts) - counts, axis=0)
                means = sums / counts[:, None]
                for i, best, score in zip(lettered, means.argmax(1), means.max(1)):
                    found[i], scores[i] = network.languages[best], min(float(score), 1.0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """Whether a document is kept from training: one in four, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents after training on three quarters of the labelled ones."""
    docs = read_corpus(spark, tables_dir)
    network = train(docs.where(~held_out()))
    return identify(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
