"""Quality scores of documents from statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics.  Ridge
regression on them needs only sums over the rows, which every partition contributes; an
isotonic curve then turns the regression's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.cells import column_sets
from panelkit.llm.tables import materialise
from panelkit.llm.words import hash_words, slices

#: Random Fourier features, width of the kernel in standard deviations, and ridge penalty per row.
FEATURES, WIDTH, RIDGE = 128, 2.0, 1e-4
#: Steps of the isotonic curve at most.
STEPS = 500

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": [32], "line": [10],
    "stop": b".,;:?", "other": [c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,;:?'\"-()"], "wide": range(128, 256),
}
_MEMBER = np.zeros((len(_CLASSES), 256), dtype=np.int64)
for _row, _codes in enumerate(_CLASSES.values()):
    _MEMBER[_row, list(_codes)] = 1


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of statistics per text: length, shares of character classes, and how words vary.

    All but the length are shares or means, so they don't depend on language or size.
    """
    rows = []
    for part in slices(texts):
        word, ends, size = hash_words(part)
        start = 0
        for text, end in zip(part, ends):
            counts = _MEMBER @ np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            own, sizes, n = word[start:end], size[start:end], max(1, end - start)
            distinct = len(np.unique(own))
            rows.append([
                np.log1p(len(text)), *(counts / max(1, len(text))), counts[0] / max(1, counts[0] + counts[1]),
                sizes.sum() / n / 10, sizes.std() / 10 if len(sizes) else 0, np.log1p(distinct) / np.log1p(n), (own[1:] == own[:-1]).sum() / n,
            ])
            start = end
    return np.array(rows, dtype=np.float64).reshape(len(texts), -1)


def _statistics(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(text_statistics(texts.to_pylist()).tolist(), pa.list_(pa.float64()))

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing sequence nearest to `values` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 7) -> QualityModel:
    """Learn the score from labelled documents (label 0 or 1); other rows are ignored.

    Three quarters of the rows fit the regression, the rest its calibration.  Without rows
    of both labels the score is the share of label 1, or 0.5 without any row.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id is not null and label in (0, 1)")
    rows = materialise(
        docs.select(F.col(id_col).alias("id"), _statistics(text_col).alias("x")).join(known, "id").select("x", "label", (F.xxhash64("id") % 4 == 0).alias("held")),
        "quality-statistics",
    )
    width = text_statistics([""]).shape[1]
    sums = rows.agg(F.count("*"), F.avg("label"), *(f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    n, share = sums[0], sums[1] if sums[0] else 0.5
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array(sums[2 : 2 + width] if n else np.zeros(width), dtype=float), np.maximum(np.array(sums[2 + width :] if n else np.ones(width), dtype=float), 1e-6),
        random.normal(size=(width, FEATURES)) / (WIDTH * np.sqrt(width / 4)), random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([share]),
    )
    if not 0 < share < 1:
        return model

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.array(column_sets(pa.Table.from_batches([batch]), "x")))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    equations = np.zeros((FEATURES + 1, FEATURES + 2))
    for i, j, v in rows.where("not held").mapInArrow(products, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        equations[i, j] = v
    penalty = RIDGE * max(1.0, equations[-1, -2]) * np.eye(FEATURES + 1)
    model = QualityModel(*(getattr(model, k) for k in ("mean", "scale", "directions", "phases")), np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1]), model.raw, model.probability)

    @F.arrow_udf("double")
    def regression(x: pa.Array) -> pa.Array:
        return pa.array(model.features(np.array(column_sets(pa.table({"x": pa.chunked_array([x])}), "x"))) @ model.weights)

    step = F.round(F.least(F.greatest(regression("x"), F.lit(-0.5)), F.lit(1.5)) * (STEPS / 2))
    curve = np.array(rows.where("held").groupBy(step.alias("step")).agg(F.avg("label"), F.count("*")).orderBy("step").collect(), dtype=float)
    if len(curve):
        model = QualityModel(*list(model.__dict__.values())[:5], curve[:, 0] / (STEPS / 2), isotonic(curve[:, 1], curve[:, 2]))
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts.to_pylist())))

    return score(text)
