"""Document quality from text statistics, by a kernel ridge model with calibrated scores.

Random Fourier features turn the Gaussian kernel over a few statistics of a text into a linear
model, whose normal equations are sums over partitions.  Isotonic regression on other labelled
rows then turns its output into the probability of good quality.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.texts import id_and_text, id_type, slices
from tabsmith.session import cut_lineage

STATISTICS = (
    "log_words", "word_length", "distinct_words", "commonest_word", "upper", "digits", "marks", "symbols", "beyond_ascii", "line_words", "repeated_lines", "log_longest_word",
)
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[[*range(65, 91)]] = 1
_CLASS[[*range(97, 123)]] = 2
_CLASS[[*range(48, 58)]] = 3
_CLASS[[*b" \t\n\v\f\r"]] = 4
_CLASS[[*b"#*$%&|<>{}[]\\^~=+_@"]] = 5
_CLASS[[*b"!?.,;:'\"()-/`"]] = 6
_CLASS[128:] = 7


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS``; all 0 for a text without words."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, counts = len(words), Counter(words)
    classes = np.bincount(_CLASS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 8)
    shown = classes.sum() - classes[4]
    lines = [line for line in raw.split(b"\n") if line]
    return [
        float(np.log1p(n)), shown / n, len(counts) / n, max(counts.values()) / n,
        classes[1] / shown, classes[3] / shown, classes[6] / shown, classes[5] / shown, classes[7] / shown,
        float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines), float(np.log1p(max(map(len, words)))),
    ]


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = [text_statistics(t) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("fold"), pa.array(rows, pa.list_(pa.float64()))], names=["id", "fold", "stats"])


@dataclass(frozen=True)
class KernelRidge:
    """Scaling, random directions and weights of the fitted model, and its calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    score_steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(((stats - self.centre) / self.spread) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.raw_steps, self.score_steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _equations(batches: Iterable[pa.RecordBatch], model: KernelRidge) -> Iterator[pa.RecordBatch]:
    size = len(model.weights)
    total = np.zeros((size, size + 1))
    for batch in batches:
        x = model.features(_matrix(batch.column("stats")))
        total += x.T @ np.column_stack([x, batch.column("label").to_numpy().astype(float)])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])


def _raw(batches: Iterable[pa.RecordBatch], model: KernelRidge) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column("stats")))), batch.column("label").cast(pa.float64())], names=["raw", "label"])


def fit_quality(known: DataFrame, calibration_fold: int, waves: int = 200, width: float = 3.0, penalty: float = 1e-2, seed: int = 11, steps: int = 2000) -> KernelRidge:
    """Fit on rows ``(fold, stats, label)``; those of ``calibration_fold`` only calibrate.

    Each partition adds up its own normal equations.  Calibration sums its rows in ``steps``
    equal intervals of the output before the isotonic fit, so its size does not grow.
    Without labelled rows every score is 0.5.
    """
    d = len(STATISTICS)
    rng = np.random.default_rng(seed)
    directions, phases = rng.standard_normal((d, waves)) / width, rng.uniform(0, 2 * np.pi, waves)
    moments = known.select(*[f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for i in range(d) for f in (F.avg, F.stddev_pop)], F.count("*").alias("n")).first()
    if not moments["n"]:
        return KernelRidge(np.zeros(d), np.ones(d), directions, phases, np.zeros(waves + 1), np.zeros(1), np.full(1, 0.5))
    centre, spread = (np.array([moments[f"{f}{i}"] for i in range(d)]) for f in ("avg", "stddev_pop"))
    blank = KernelRidge(centre, np.where(spread > 0, spread, 1.0), directions, phases, np.zeros(waves + 1), np.zeros(1), np.zeros(1))
    rows = known.filter(F.col("fold") != calibration_fold).mapInArrow(partial(_equations, model=blank), "row int, sums array<double>")
    sums = np.zeros((waves + 1, waves + 2))
    for r in rows.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("s")).collect():
        sums[r["row"], r["pos"]] = r["s"]
    weights = np.linalg.solve(sums[:, :-1] + penalty * np.eye(waves + 1), sums[:, -1])
    model = KernelRidge(blank.centre, blank.spread, directions, phases, weights, np.zeros(1), np.full(1, 0.5))
    held = known.filter(F.col("fold") == calibration_fold).mapInArrow(partial(_raw, model=model), "raw double, label double")
    step = F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * steps / 3) * 3 / steps
    points = cut_lineage(held.groupBy(step.alias("at")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n")).withColumn("features", array_to_vector(F.array("at"))))
    if points.isEmpty():
        return model
    curve = IsotonicRegression(labelCol="label", weightCol="n").fit(points)
    return KernelRidge(blank.centre, blank.spread, directions, phases, weights, curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1))


def _score(batches: Iterable[pa.RecordBatch], model: KernelRidge) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("fold"), pa.array(model.score(_matrix(batch.column("stats"))))], names=["id", "fold", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, fold, held_out: int = 0, calibration_fold: int = 4, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``fold`` and ``score``, the probability of label 1.

    ``fold`` is a column of whole numbers; rows of fold ``held_out`` are never learned from.
    Texts are read once for their statistics, which serve fitting and scoring alike.  Null and
    empty texts have statistics of 0 and are scored by them.  An id labelled twice counts with
    its smallest label.  Repeated rows each get a result row; other columns are left out.
    """
    kind = id_type(docs, id_col)
    stats = cut_lineage(id_and_text(docs, id_col, text_col, fold=fold.cast("int")).mapInArrow(_statistics, f"id {kind}, fold int, stats array<double>"))
    marks = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    known = cut_lineage(stats.filter(F.col("fold") != held_out).join(marks, "id").select("fold", "stats", "label"))
    model = fit_quality(known, calibration_fold)
    return stats.mapInArrow(partial(_score, model=model), f"id {kind}, fold int, score double").select(F.col("id").alias(id_col), "fold", "score")
