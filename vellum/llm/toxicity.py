"""Toxicity from two Kneser-Ney models of the bytes in words, one of toxic and one of ordinary texts.

Both models back off to shared counts, so rare expressions count for neither side,
and word parts carry what is known of one word to its other forms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vellum.llm import kneser_ney as KN, words as W


@dataclass
class ToxicityModel:
    """The likelihood ratios, and the logistic curve from their mean to a score.

    Small differences between the two models are chance, and a long text has thousands
    of them; a word therefore counts by how far its log10 ratio exceeds ``margin``.
    """

    contrast: KN.Contrast
    margin: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def means(self, texts: pa.Array) -> np.ndarray:
        """Per text, the evidence for toxicity for each word (0 without words)."""
        out = np.zeros(len(texts))
        for block in W.blocks(texts):
            found = W.split(block)
            values, _ = KN.score_words(self.contrast, block, found)
            out[block.first:block.last] = found.sums(np.maximum(values - self.margin, 0)) / np.maximum(found.counts(), 1)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.means(texts) + self.shift, -30, 30)))


def fit(labelled: DataFrame, order: int = 5, most_grams: int = 3_000_000, most_calibration: int = 20_000) -> ToxicityModel:
    """Fit on ``(doc_id, text, toxic)``; rows without a label are left out.

    Three quarters of the rows give the n-gram counts, or an even sample of these if they
    hold more than ``most_grams`` different n-grams.  The logistic curve is fitted on
    the rest, at most ``most_calibration`` rows, because a text looks too typical of its
    class to a model that has counted it.  Without rows of both classes every score is
    the share of toxic rows.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).select(
        "text", F.col("toxic").cast("long").alias("label"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(4)).alias("fold"))
    keys, n0, n1 = KN.fit_counts(rows.where("fold > 0"), order, True, most_grams)
    model = ToxicityModel(KN.Contrast(keys, n0, n1, order))
    mean = _column(labelled, model, "means")
    held = (rows.where("fold = 0").orderBy(F.xxhash64("text")).limit(most_calibration)
            .select(mean(F.col("text")).alias("x"), F.col("label").alias("y")).toPandas())
    model.slope, model.shift = _logistic(held["x"].to_numpy(float), held["y"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and shift of a logistic regression, by Newton's method with a small ridge."""
    scale = float(x.std()) if len(x) and x.std() > 0 else 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    weights = np.array([0.0, start])
    for _ in range(30 if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + ridge * len(x) * np.array([weights[0], 0]) / 100
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([ridge * len(x) / 100, 1e-9])
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] / scale), float(weights[1])


def _column(df: DataFrame, model: ToxicityModel, method: str):
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(getattr(shared.value, method)(texts))

    return apply


def toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column with the score (0 to 1) of each whole text; null and empty texts get the curve's value at 0."""
    return _column(documents, model, "scores")(F.col(text))
