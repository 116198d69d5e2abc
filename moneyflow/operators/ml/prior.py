"""Learning from known positives when their share among the other rows is assumed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scaled_logs(rows: DataFrame, features: list[str], reference: DataFrame) -> DataFrame:
    """Add ``x``: a 1, then the logarithm of each feature and its square, in standard deviations from ``reference``'s mean.

    Features are amounts and counts of at least 0; nulls count as 0.
    """
    log = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in features}
    stats = reference.agg(*(F.avg(e).alias(f"mean_{c}") for c, e in log.items()), *(F.stddev(e).alias(f"sd_{c}") for c, e in log.items())).first()
    z = [(e - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"sd_{c}"]) for c, e in log.items() if stats[f"sd_{c}"]]
    return rows.withColumn("x", F.array(F.lit(1.0), *z, *(v * v for v in z)))


def sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, list[np.ndarray]]:
    """What one step needs of the known rows (true) and of the others (false): how many there are, their losses as positives
    and as negatives, their slope as either, and their curvature. Tasks add up their own rows first."""
    d = len(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 3 + 2 * d + d * d))
        for batch in batches:
            for known, own in batch.groupby("s"):
                x = np.stack(own["x"].to_numpy())
                f = x @ weights
                p = 1 / (1 + np.exp(-np.clip(f, -500, 500)))
                curvature = (x * (p * (1 - p))[:, None]).T @ x
                total[int(known)] += np.concatenate([[len(x), np.logaddexp(0, -f).sum(), np.logaddexp(0, f).sum()], (p - 1) @ x, p @ x, curvature.ravel()])
        yield pd.DataFrame({"known": np.repeat([False, True], total.shape[1]), "i": np.tile(np.arange(total.shape[1]), 2), "v": total.ravel()})

    found = rows.select("s", "x").mapInPandas(run, "known boolean, i long, v double").groupBy("known", "i").agg(F.sum("v").alias("v")).toPandas()
    out = {}
    for known, own in found.groupby("known"):
        v = own.sort_values("i")["v"].to_numpy()
        v = np.concatenate([v[:1], v[1:] / max(v[0], 1.0)])
        out[bool(known)] = [v[0], v[1], v[2], v[3:3 + d], v[3 + d:3 + 2 * d], v[3 + 2 * d:].reshape(d, d)]
    return out


def fit(rows: DataFrame, prior: float, ridge: float = 1e-3) -> np.ndarray | None:
    """Weights of a logistic model of ``rows`` (s: known positive; x) when a share ``prior`` of the others is positive, too.

    With P1 and P0 the mean log loss of known rows as positives and as negatives, and U0 that of the others as negatives,
    it minimises prior x P1 + max(0, U0 - prior x P0). Both branches are convex. If the second term would fall below 0, its
    weight is lowered until it is exactly 0, which is the minimum of the whole. ``ridge`` x prior holds the weights finite.
    The others' mean probability is then ``prior`` in the first case and somewhat higher in the second.

    Each step is one pass over the rows. None if no row, or each, is known.
    """
    counts = {r["s"]: r["count"] for r in rows.groupBy(F.col("s").cast("boolean").alias("s")).count().collect()}
    if len(counts) < 2:
        return None
    width = rows.select(F.size("x")).first()[0]
    pull = np.full(width, ridge * prior)
    pull[0] = 0.0

    def lowest(weights: np.ndarray, share: float) -> tuple[np.ndarray, float]:
        """The minimum of prior x P1 + share x (U0 - prior x P0) by Newton's method, and that second term there."""
        best, at, step = math.inf, weights, np.zeros_like(weights)
        while True:
            _, p1, p0, up, down, bend = (s := sums(rows, weights))[True]
            _, _, u0, _, rise, curve = s[False]
            loss = prior * p1 + share * (u0 - prior * p0) + pull @ weights**2 / 2
            if loss > best + 1e-12:  # too far: halve the step
                step = step / 2
                if np.abs(step).max() < 1e-9:
                    return at, second
                weights = at - step
                continue
            best, at, second = loss, weights, u0 - prior * p0
            slope = prior * (up - share * down) + share * rise + pull * weights
            step = np.linalg.lstsq(prior * (1 - share) * bend + share * curve + np.diag(pull), slope, rcond=None)[0]
            if slope @ step < 1e-6 * prior:
                return at, second
            weights = at - step

    start = np.zeros(width)
    start[0] = math.log(prior / (1 - prior))
    weights, second = lowest(start, 1.0)
    if second < 0:
        low, high = 0.0, 1.0
        while abs(second) > 1e-3 * prior and high - low > 1e-6:
            share = (low + high) / 2
            weights, second = lowest(weights, share)
            low, high = (low, share) if second < 0 else (share, high)
    return weights


def probability(rows: DataFrame, weights: np.ndarray | None, out: str) -> DataFrame:
    """Add the model's probability of a positive; 0 without a model."""
    if weights is None:
        return rows.withColumn(out, F.lit(0.0))
    f = F.aggregate(F.zip_with("x", F.array(*(F.lit(float(w)) for w in weights)), lambda x, w: x * w), F.lit(0.0), lambda total, v: total + v)
    return rows.withColumn(out, 1 / (1 + F.exp(-f)))
