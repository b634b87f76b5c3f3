"""Mixing documents to target weights of domains that each document belongs to in part."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vellum.llm import words as W
from vellum.sources.intermediate import saved


def profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and the square roots of its byte frequencies."""
    words, shares = np.zeros(len(texts), np.int64), np.zeros((len(texts), 256), np.float32)
    for block in W.blocks(texts, 1 << 20):
        sizes = np.diff(block.offsets)
        text = np.repeat(np.arange(len(sizes)) * 256, sizes)
        counts = np.bincount(text + block.data, minlength=256 * len(sizes)).reshape(-1, 256)
        shares[block.first:block.last] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
        words[block.first:block.last] = W.split(block).counts()
    return words, shares


@dataclass
class DomainModel:
    """Softmax regression from byte frequencies to domain posteriors."""

    domains: list[str]
    weights: np.ndarray

    def posteriors(self, shares: np.ndarray) -> np.ndarray:
        values = np.column_stack([shares, np.ones(len(shares), np.float32)]) @ self.weights
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: list[str], most: int = 8_000, steps: int = 400) -> DomainModel:
    """Fit on ``(text, domain)`` rows, at most ``most`` of them, chosen by a hash of the text.

    Rows of other or null domains are left out.  A domain without rows keeps a small posterior.
    """
    @F.arrow_udf("array<float>")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array(list(profiles(texts)[1]), pa.list_(pa.float32()))

    rows = (labelled.where(F.col("domain").isin(*domains)).select("text", "domain")
            .orderBy(F.xxhash64("text", "domain")).limit(most).select(shares("text").alias("x"), "domain").toPandas())
    weights = np.zeros((257, len(domains)))
    if len(rows):
        x = np.column_stack([np.stack(rows["x"]), np.ones(len(rows))])
        y = (rows["domain"].to_numpy()[:, None] == np.array(domains)).astype(float)
        momentum = np.zeros_like(weights)
        for _ in range(steps):
            values = np.exp((v := x @ weights) - v.max(axis=1, keepdims=True))
            slope = x.T @ (values / values.sum(axis=1, keepdims=True) - y) / len(x) + 1e-5 * weights
            momentum = 0.9 * momentum - 1.0 * slope
            weights += momentum
    return DomainModel(domains, weights.astype(np.float32))


@dataclass
class Rates:
    """How often to use a document: the steps of a projected gradient descent, replayed on its posteriors.

    Every document starts at rate 1. Each step moves its rate by the posterior-weighted
    relative errors of the domains' token totals, and stops at 0.
    """

    steps: list[np.ndarray] = field(default_factory=list)

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.ones(len(posteriors))
        for step in self.steps:
            rates = np.maximum(rates - posteriors @ step, 0)
        return rates


def fit_rates(documents: DataFrame, weights: list[float], shrinks: list[bool], spare: float = 1.1,
              tolerance: float = 0.005, most_steps: int = 60) -> Rates:
    """Nonnegative least squares over ``(tokens, posteriors)`` rows.

    The targets are ``weights`` times a total that asks every domain for at least ``spare`` times
    what it has, but for those that ``shrinks`` marks: so the documents of the others are repeated
    rather than left out.  Each step is one aggregation to a number for each domain; only these
    numbers reach the driver.  Domains without tokens are skipped.
    """
    rates, target = Rates(), None
    for _ in range(most_steps):
        totals = _totals(documents, rates, len(weights))
        if target is None:
            held = totals > totals.sum() * 1e-6
            share = np.where(held, weights, 0) / max(np.where(held, weights, 0).sum(), 1e-9)
            grows = (share > 0) & ~np.array(shrinks)
            if not share.any():
                break
            target = share * (spare * np.max(totals[grows] / share[grows]) if grows.any() else totals.sum())
        error = np.where(target > 0, totals / np.maximum(target, 1e-9) - 1, 0)
        if np.abs(error).max() < tolerance:
            break
        rates.steps.append(error)
    return rates


def _totals(documents: DataFrame, rates: Rates, domains: int) -> np.ndarray:
    """Expected tokens of each domain when every document is used at its rate."""

    def part(batches):
        total = np.zeros(domains)
        for batch in batches:
            posteriors = _matrix(batch.column("posteriors"), domains)
            total += (rates.of(posteriors) * batch.column("tokens").to_numpy()) @ posteriors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(domains, dtype=np.int32)), pa.array(total)], ["domain", "tokens"])

    rows = (documents.select("tokens", "posteriors").mapInArrow(part, "domain int, tokens double")
            .groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect())
    out = np.zeros(domains)
    for row in rows:
        out[row["domain"]] = row["tokens"]
    return out


def _matrix(column: pa.Array, domains: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, domains).astype(float)


def mixture(documents: DataFrame, model: DomainModel, weights: list[float], shrinks: list[bool]) -> Column:
    """A column over ``text``: ``tokens`` (words), ``posteriors``, ``rate`` and whole ``copies`` of each document.

    The part of a rate after the decimal point becomes one more copy for that share of
    documents, chosen by a hash of the text, so equal texts are treated alike.  Empty texts
    have no tokens and get the rate of their posteriors.
    """
    context = documents.sparkSession.sparkContext
    classifier = context.broadcast(model)

    @F.arrow_udf("struct<tokens: long, posteriors: array<double>>")
    def assess(texts: pa.Array) -> pa.Array:
        tokens, shares = profiles(texts)
        return pa.StructArray.from_arrays(
            [pa.array(tokens), pa.array(list(classifier.value.posteriors(shares).astype(float)), pa.list_(pa.float64()))],
            ["tokens", "posteriors"])

    rates = context.broadcast(fit_rates(saved(documents.select(assess("text").alias("x")).select("x.*"), "posteriors"),
                                        weights, shrinks))

    @F.arrow_udf("struct<tokens: long, posteriors: array<double>, rate: double, copies: int>")
    def mix(texts: pa.Array, draws: pa.Array) -> pa.Array:
        tokens, shares = profiles(texts)
        posteriors = classifier.value.posteriors(shares).astype(float)
        rate = rates.value.of(posteriors)
        copies = np.floor(rate + draws.to_numpy()).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(tokens), pa.array(list(posteriors), pa.list_(pa.float64())),
                                           pa.array(rate), pa.array(copies)], ["tokens", "posteriors", "rate", "copies"])

    draw = F.pmod(F.xxhash64("text", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return mix(F.col("text"), draw)


def repeated(documents: DataFrame, copies: Column) -> DataFrame:
    """Each row as often as ``copies`` says."""
    return documents.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy")
