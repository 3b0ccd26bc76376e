"""Toxicity as a severity grade, by ordinal regression over the shares of marked stems.

An insult keeps its stem through its endings, so features are the first letters of words.
One weight per stem moves a text along a single scale; ordered cuts on that scale separate
the grades, so all thresholds share the weights.  ``P(grade <= k) = sigmoid(cut_k - score)``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.texts import id_and_text, id_type, label_sample, letter_words, slices
from tabsmith.session import cut_lineage


#: Letters of a word that count as its stem, in characters.
STEM = 5
#: Words added to a text's length, so that one chance word in a short text weighs little.
DAMPING = 50


def stem_counts(text: str) -> tuple[Counter, int]:
    """Occurrences of each stem, and the number of words."""
    words = letter_words(text)
    return Counter(w.decode("utf-8", "replace")[:STEM] if len(w) > STEM else w.decode("utf-8", "replace") for w in words), len(words)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    """Stems with their weights per hundredth of the text, and the rising cuts between grades 0, 1, 2 and so on."""

    weights: dict[str, float]
    cuts: tuple[float, ...]

    def above(self, score: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for each cut ``k``, shape (texts, cuts)."""
        return 1 - _sigmoid(np.array(self.cuts)[None, :] - np.asarray(score)[:, None])


def fit_ordinal(features: np.ndarray, grades: np.ndarray, times: np.ndarray, grades_known: int, penalty: float = 1.0, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts that maximise the penalised likelihood, by Adam over whole batches.

    ``times`` says how often each row of features and grade occurs.
    """
    _, d = features.shape
    gaps = np.concatenate([[1.0], np.zeros(grades_known - 2)])
    w, total = np.zeros(d), times.sum()
    state, m, v = np.concatenate([w, gaps]), 0.0, 0.0
    for step in range(1, steps + 1):
        w, gaps = state[:d], state[d:]
        rises = np.exp(gaps[1:])
        cuts = np.concatenate([[gaps[0]], gaps[0] + np.cumsum(rises)])
        score = features @ w
        below = _sigmoid(cuts[None, :] - score[:, None])
        edges = np.concatenate([np.zeros((len(score), 1)), below, np.ones((len(score), 1))], axis=1)
        slope = edges * (1 - edges)
        rows = np.arange(len(score))
        share = times / np.maximum(edges[rows, grades + 1] - edges[rows, grades], 1e-12)
        up, down = share * slope[rows, grades + 1], share * slope[rows, grades]
        to_cuts = np.bincount(grades, up, grades_known)[:-1] - np.bincount(grades, down, grades_known)[1:]
        later = np.cumsum(to_cuts[::-1])[::-1]
        gradient = np.concatenate([features.T @ (down - up) - penalty * w, [later[0]], later[1:] * rises]) / total
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        state = state + 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    gaps = state[d:]
    return state[:d], np.concatenate([[gaps[0]], gaps[0] + np.cumsum(np.exp(gaps[1:]))])


def _stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = [stem_counts(t) for t in part.column("text").to_pylist()]
        names = pa.array([list(c) for c, _ in found], pa.list_(pa.string()))
        shares = pa.array([[100 * x / (n + DAMPING) for x in c.values()] for c, n in found], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([part.column("id"), names, shares], names=["toxic", "stems", "shares"])


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 20_000,
    most_stems: int = 200,
    least_share: float = 0.03,
    least_lift: float = 5.0,
) -> SeverityModel:
    """Learn the severity of texts from 0/1 labels of at most ``sample`` documents.

    Marked stems occur in at least ``least_share`` of the toxic documents and ``least_lift``
    times as often there as in the others.  A clean document has grade 0; toxic ones have
    grade 1 with up to 2 in 100 words marked, 2 with up to 4 and 3 beyond, since the labels
    themselves know no degrees.  Without toxic labels nothing is ever called toxic.
    """
    chosen = label_sample(labels, id_col, label_col, sample).select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("toxic"))
    known = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select(F.col("toxic").alias("id"), "text")
    sets = cut_lineage(known.mapInArrow(_stems, "toxic int, stems array<string>, shares array<double>"))
    sizes = {r["toxic"]: r["n"] for r in sets.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return SeverityModel({}, (40.0, 41.0, 42.0))
    uses = sets.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    lift = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / (clean + 1))
    marked = uses.filter((F.col("bad") >= max(2, least_share * toxic)) & (lift >= least_lift)).orderBy(F.desc("bad"), "stem").limit(most_stems)
    stems = [r["stem"] for r in marked.collect()]
    held = F.filter(F.arrays_zip("stems", "shares"), lambda x: x["stems"].isin(stems)).alias("held")
    texts = sets.select("toxic", held).groupBy("toxic", "held").count().collect()
    column = {w: i for i, w in enumerate(stems)}
    features = np.zeros((len(texts), len(stems)))
    for row, text in enumerate(texts):
        for x in text["held"]:
            features[row, column[x["stems"]]] = x["shares"]
    total = features.sum(axis=1)
    grades = np.array([t["toxic"] for t in texts]) * (1 + (total > 2) + (total > 4))
    weights, cuts = fit_ordinal(features, grades, np.array([t["count"] for t in texts], dtype=float), 4)
    return SeverityModel({w: float(x) for w, x in zip(stems, weights, strict=True)}, tuple(cuts.tolist()))


def _score(batches: Iterable[pa.RecordBatch], model: SeverityModel) -> Iterator[pa.RecordBatch]:
    stems = sorted(model.weights)
    for part in slices(batches):
        scores = []
        for text in part.column("text").to_pylist():
            counts, words = stem_counts(text)
            scores.append(100 * sum(model.weights[s] * counts[s] for s in stems if s in counts) / (words + DAMPING))
        above = model.above(np.array(scores, dtype=float))
        columns = [part.column("id"), pa.array(above.sum(axis=1)), pa.array((above >= 0.5).sum(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "severity", "grade", "toxic"])


def grade_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``grade`` is the highest one that the text reaches at even odds, and ``toxic`` says that it
    is not 0.  Null and empty texts are scored as texts without marked stems.  Repeated rows
    each get a result row; other columns are left out.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(partial(_score, model=model), f"id {id_type(docs, id_col)}, severity double, grade int, toxic boolean").select(F.col("id").alias(id_col), "severity", "grade", "toxic")


def without_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not toxic, in one pass and with all their columns.

    Null and empty texts stay, and so does every copy of a repeated row.
    """
    columns = docs.columns

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text_col).fill_null(""), pa.array(np.arange(batch.num_rows))], names=["text", "id"])
            toxic = np.concatenate([part.column("toxic").to_numpy(zero_copy_only=False) for part in _score([texts], model)] or [np.zeros(0, bool)])
            yield batch.filter(pa.array(~toxic))

    return docs.mapInArrow(keep, docs.schema).select(*columns)
