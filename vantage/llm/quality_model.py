"""A text-quality score from how well a text compresses with good and with bad example text.

Two zstandard dictionaries are trained, on pieces of texts labelled good and bad. A whole
text is compressed piece by piece with both, so that the dictionary and not the text's own
past does the work. The difference of the sizes and the size itself, each divided by the
text's length, are calibrated to a probability by logistic regression on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
#: From each text for a dictionary, so many pieces are taken, spread over the whole text.
PIECES_PER_TEXT = 6
#: Labelled texts of each class for fitting, half for the dictionary and half to calibrate.
MAX_LABELLED = 4000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, the range of each measure in the calibration texts (beyond it, its ends count), and the weights.

    Without examples of both classes there are no dictionaries and every score is ``prior``.
    """

    prior: float
    good: bytes = b""
    bad: bytes = b""
    lowest: tuple[float, ...] = ()
    highest: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _measures(good: bytes, bad: bytes) -> Callable[[str], tuple[float, float]]:
    """Measures of a text: how much smaller it gets with the good dictionary, and its size with it."""
    compressors = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=3)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def measure(text: str) -> tuple[float, float]:
        data = text.encode("utf-8", "replace")
        sizes = [sum(len(c.compress(piece)) for piece in _pieces(data)) for c in compressors]
        return (sizes[1] - sizes[0]) / max(len(data), 1), sizes[0] / max(len(data), 1)

    return measure


def _dictionary(texts: list[str]) -> bytes:
    pieces = []
    for text in texts:
        own = _pieces(text.encode("utf-8", "replace"))
        pieces += own[:: -(-len(own) // PIECES_PER_TEXT) or 1]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=3).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it serves as the dictionary itself
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (the constant first) of a lightly regularised logistic regression, by Newton's method."""
    mean, spread = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    x = np.c_[np.ones(len(x)), (x - mean) / spread]
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1e-3] * (x.shape[1] - 1))
    for _ in range(30):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) / len(y) + ridge @ weights
        curve = (x.T * (p * (1 - p))) @ x / len(y) + ridge + 1e-9 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return np.r_[weights[0] - weights[1:] @ (mean / spread), weights[1:] / spread]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on up to MAX_LABELLED labelled texts of each class, those with the lowest hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    """
    chosen = None
    for quality in (0, 1):
        own = labels.filter(F.col("quality") == quality).select("doc_id", "quality").distinct()
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
        chosen = own if chosen is None else chosen.unionByName(own)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.length("text") > 0)
    for_dictionary = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0

    # Of long texts, only the spread pieces that the dictionary can use come to the driver.
    step = F.greatest(F.ceil(F.length("text") / (PIECES_PER_TEXT * PIECE_BYTES)), F.lit(1)) * PIECE_BYTES
    starts = F.sequence(F.lit(1).cast("long"), F.length("text").cast("long"), step.cast("long"))
    spread = F.array_join(F.transform(starts, lambda at: F.col("text").substr(at.cast("int"), F.lit(PIECE_BYTES))), "")
    texts = sample.filter(for_dictionary).select("doc_id", "quality", spread.alias("text")).orderBy("doc_id").collect()
    by_class = [[row.text for row in texts if row.quality == quality] for quality in (0, 1)]
    if not all(by_class):
        return QualityModel(prior=1.0 if by_class[1] else 0.0 if by_class[0] else 0.5)
    bad, good = map(_dictionary, by_class)

    measured = _map_texts(
        sample.filter(~for_dictionary).select("quality", "text"), lambda: _measures(good, bad), "quality int"
    ).collect()
    prior = len(by_class[1]) / len(texts)
    if len({row.quality for row in measured}) < 2:
        return QualityModel(prior=prior)
    x, y = np.array([row.measures for row in measured]), np.array([row.quality for row in measured])
    lowest, highest = (tuple(np.quantile(x, q, axis=0).tolist()) for q in (0.002, 0.998))
    order = np.lexsort((*x.T, y))
    weights = _logistic(np.clip(x, lowest, highest)[order], y[order])
    return QualityModel(prior, good, bad, lowest, highest, tuple(weights.tolist()))


def _map_texts(rows: DataFrame, prepare: Callable, key: str) -> DataFrame:
    """The first column of ``rows`` and ``measures`` of the second, with what ``prepare`` returns once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            found = pa.array([list(measure(text.as_py() or "")) for text in batch[1]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch[0], found], names=[batch.schema.names[0], "measures"])

    return rows.mapInArrow(run, f"{key}, measures array<double>")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every document: the probability that its text is good.

    The whole text counts, and nothing else; a NULL text scores as an empty one.
    """

    def prepare() -> Callable[[str], tuple[float]]:
        if not model.weights:
            return lambda text: (model.prior,)
        measure, weights = _measures(model.good, model.bad), np.array(model.weights)

        def score(text: str) -> tuple[float]:
            within = np.clip(measure(text), model.lowest, model.highest)
            return (float(_sigmoid(weights[0] + within @ weights[1:])),)

        return score

    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    scored = _map_texts(docs.select("doc_id", "text"), prepare, key)
    return scored.select("doc_id", F.col("measures")[0].alias("score"))
