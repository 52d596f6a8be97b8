"""Quality scores from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.staging import staged, text_or_empty

#: Rows per label that the fit may draw, and characters of each that the dictionaries learn from; scores are calibrated on whole texts.
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 8192
DICTIONARY_BYTES = 65_536
#: A text is compressed in pieces of this size: the dictionary soon yields to what went before in the same text.
PIECE = 2048
LEVEL = 3
THRESHOLD = 0.3
#: A dictionary that helps no text.
BLANK = bytes(8)


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the weights that turn sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


class Sizes:
    """Compressed sizes of texts under both dictionaries and under none."""

    def __init__(self, good: bytes, bad: bytes):
        raw = (zstandard.ZstdCompressionDict(d) for d in (good, bad))
        options = dict(level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.coders = []
        for dictionary in raw:
            dictionary.precompute_compress(level=LEVEL)
            self.coders.append(zstandard.ZstdCompressor(dict_data=dictionary, **options).compress)
        self.plain = zstandard.ZstdCompressor(**options).compress

    def features(self, text: str) -> tuple[float, ...]:
        """Size difference over the sum, its pull on longer texts, and how far a text repeats itself."""
        data = text.encode()
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [b""]
        good, bad = (sum(len(coder(p)) for p in pieces) for coder in self.coders)
        difference = (bad - good) / (bad + good)
        return 1.0, difference, difference * np.log1p(len(data)), len(self.plain(data)) / (len(data) + 16)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on ``samples``; the texts themselves where training has too few."""
    whole = b"".join(samples)
    if len(whole) <= 4 * DICTIONARY_BYTES:
        return whole[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on the labelled rows of ``docs``.

    At most ``SAMPLE_ROWS`` rows per label are chosen by a hash of the id.  Half
    of them build the dictionaries; the first ``SAMPLE_CHARS`` characters of
    each reach the driver.  The others calibrate the score, so that it isn't
    judged by texts the dictionaries know: they are measured whole, as in
    scoring, where they lie.  Rows without a text, id or label are no help and
    are left out; repeated rows count once.  With fewer than two texts of either
    label, all texts score the same: the share of good labels, one of each kind added.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    text, order = F.col(text_col), ["_order", "_key"]
    rows = docs.where(text.isNotNull()).select(F.col(id_col).alias("_id"), F.xxhash64(id_col).alias("_order"), F.xxhash64(text).alias("_key"), text.alias("text"))
    # Only ids and hashes meet the labels; the texts of the chosen rows follow.
    labelled = staged(rows.select("_id", *order).join(known.dropDuplicates(["_id"]), "_id").distinct(), "labelled")
    bad_ids, good_ids = (labelled.where(F.col("label") == k).orderBy(*order).limit(SAMPLE_ROWS) for k in (0, 1))
    halves = bad_ids.union(good_ids).withColumn("half", F.row_number().over(Window.partitionBy("label").orderBy(*order)) % 2)
    chosen = staged(rows.join(F.broadcast(halves), ["_id", *order]).dropDuplicates(["_id", *order]), "quality-sample")
    counts = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    bad, good = (counts.get(k, 0) for k in (0, 1))
    if min(bad, good) < 2:
        return QualityModel(BLANK, BLANK, (float(np.log((good + 1) / (bad + 1))), 0.0, 0.0, 0.0))
    learnt = chosen.where("half = 1").orderBy(*order).select("label", F.substring("text", 1, SAMPLE_CHARS).alias("text")).toArrow().to_pylist()
    split = lambda texts: [p for t in texts for d in (t.encode(),) for p in (d[i : i + PIECE] for i in range(0, len(d), PIECE)) if len(p) >= 8]
    bad, good = (_dictionary(split(r["text"] for r in learnt if r["label"] == k)) or BLANK for k in (0, 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(good, bad)
        for batch in batches:
            x = [list(map(float, sizes.features(t.as_py()))) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(x, pa.list_(pa.float64()))], ["label", *order, "x"])

    measured = chosen.where("half = 0").select("label", *order, "text").mapInArrow(measure, "label int, _order long, _key long, x array<double>")
    found = sorted(measured.toArrow().to_pylist(), key=lambda r: (r["label"], r["_order"], r["_key"]))
    x, y = np.array([r["x"] for r in found]), np.array([float(r["label"]) for r in found])
    return QualityModel(good, bad, tuple(_logistic(x, y)))


def _judge(model: QualityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores whole texts; a null text is scored like the empty one."""
    sizes, weights = Sizes(model.good, model.bad), np.array(model.weights)

    def score(texts: pa.Array) -> np.ndarray:
        x = np.array([sizes.features(t.as_py() or "") for t in texts]).reshape(-1, len(weights))
        return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))

    return score


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: ``id``, ``score`` (0 to 1, higher is better), ``predicted``.

    A null text is scored like the empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(model)
        for batch in batches:
            p = judge(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, predicted int")


def good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns.

    Each row is judged and kept or dropped in place, so no text is shuffled.
    A null text is scored like the empty one; an empty table stays empty.
    """
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(model)
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(place)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
