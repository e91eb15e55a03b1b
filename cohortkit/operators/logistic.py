"""Logistic regression with standard errors, fitted by Newton steps over the whole table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir

ROUNDS = 100
#: A feature that others explain up to this share of its variance has no effect of its own.
COLLINEAR = 1e-10


@dataclass
class LogisticFit:
    """Effects on the log-odds when a feature rises by its standard deviation.

    rows: rows used; effects: (effect, standard error) of each feature with more than
    one value, or None if the likelihood has no unique finite maximum.
    """

    rows: int
    effects: dict[str, tuple[float, float]] | None


def _newton_sums(rows: DataFrame, beta: np.ndarray, step: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float, float]:
    """Log-likelihood, gradient and information at beta, and the range of what step adds to the right side's log-odds."""
    z = [F.lit(1.0), *(F.col(c) for c in rows.columns if c != "label")]

    def dot(by: np.ndarray) -> Column:
        return sum((float(b) * x for b, x in zip(by[1:], z[1:], strict=True)), F.lit(float(by[0])))

    sign = F.when(F.col("label"), 1.0).otherwise(-1.0)
    rows = rows.withColumns({"_eta": dot(beta), "_moved": sign * dot(step)})
    rows = rows.withColumn("_p", 1 / (1 + F.exp(-F.col("_eta"))))
    margin = sign * F.col("_eta")
    likelihood = F.least(margin, F.lit(0.0)) - F.log1p(F.exp(-F.abs(margin)))
    n = len(z)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = rows.agg(
        F.sum(likelihood),
        F.min("_moved"),
        F.max("_moved"),
        *(F.sum((F.col("label").cast("double") - F.col("_p")) * x) for x in z),
        *(F.sum(F.col("_p") * (1 - F.col("_p")) * z[i] * z[j]) for i, j in pairs),
    ).first()
    information = np.zeros((n, n))
    for (i, j), value in zip(pairs, sums[3 + n :], strict=True):
        information[i, j] = information[j, i] = value
    return sums[0], np.array(sums[3 : 3 + n]), information, sums[1], sums[2]


def fit_logistic(df: DataFrame, label: Column, features: list[str]) -> LogisticFit:
    """Maximum-likelihood fit, without penalty, of a true/false label on numeric features.

    Every Newton step is one pass that returns a few sums. Rows with a NULL among
    features or label are left out. Features with one value stay out of the model.
    There is no unique finite maximum if the label has one value, if features are
    linear functions of others, or if some combination of features parts the labels;
    a Newton step in such a direction moves no row towards the wrong side.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(label.alias("label"), *(F.col(c).alias(f"x{i}") for i, c in enumerate(features))).dropna()
    rows = rows.checkpoint()
    names = [f"x{i}" for i in range(len(features))]
    found = rows.agg(F.count("*"), F.count_if("label"), *(f(c) for c in names for f in (F.avg, F.stddev_samp, F.min, F.max))).first()
    n, positive, stats = found[0], found[1], np.array(found[2:], dtype=object).reshape(-1, 4)
    used = {c: (s[0], s[1]) for c, s in zip(names, stats, strict=True) if n and s[2] < s[3]}
    if positive in (0, n):
        return LogisticFit(n, None)

    rows = rows.select("label", *(((F.col(c) - mean) / deviation).alias(c) for c, (mean, deviation) in used.items()))
    beta, step = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    likelihood, gradient, information, *_ = _newton_sums(rows, beta, step)
    if np.linalg.eigvalsh(information)[0] < COLLINEAR * information[0, 0]:
        return LogisticFit(n, None)
    for _ in range(ROUNDS):
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-9:
            errors = np.sqrt(np.diag(np.linalg.inv(information)))
            return LogisticFit(n, {features[int(c[1:])]: (float(b), float(e)) for c, b, e in zip(used, beta[1:], errors[1:], strict=True)})
        while True:
            ahead = _newton_sums(rows, beta + step, step)
            if ahead[3] >= -1e-6 * ahead[4]:
                return LogisticFit(n, None)
            if ahead[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        beta, (likelihood, gradient, information, *_) = beta + step, ahead
    raise RuntimeError(f"the fit has not settled after {ROUNDS} steps")
