"""Iterative regression imputation of several numeric columns.

Missing values start at their column mean. Each round regresses every column
on all the others (ordinary least squares with an intercept, fitted on the
rows where that column was observed) and replaces its missing cells with the
fitted values; rounds repeat until no imputed cell moves by more than ``tol``
times its column's standard deviation, or ``max_rounds`` is reached.

Each round is one grouped aggregate pass. Rows are grouped by their pattern of
missing columns (at most 2^k patterns for k columns, usually far fewer) and
each group returns the sums of all pairwise products of ``[1, x_1 .. x_k]``
plus how far the previous round moved its cells. Only these sums reach the
driver (bounded by the number of patterns, whatever the data size). For each
target column the driver adds up the patterns where it was observed, which
gives its normal equations, and solves the small system. The coefficients go
back into Column expressions; every round's table is checkpointed to the
shared folder, so the lineage stays one round long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_to_null
from cohortkit.session import ensure_checkpoint_dir


@dataclass
class IterativeResult:
    """Imputed table (keys and columns, missing cells filled) and run facts."""

    table: DataFrame
    rounds: int
    last_change: float | None


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _pattern_sums(cur: DataFrame, columns: list[str], with_change: bool) -> list[dict]:
    """Per missingness pattern: products of [1, x...] summed, and cell moves."""
    z = [F.lit(1.0)] + [_c(c) for c in columns]
    aggs = []
    for i in range(len(z)):
        for j in range(i, len(z)):
            aggs.append(F.sum(z[i] * z[j]).alias(f"g_{i}_{j}"))
    if with_change:
        aggs += [F.max(F.abs(_c(c) - _c(f"_prev_{c}"))).alias(f"move_{c}") for c in columns]
    flags = [f"_missing_{c}" for c in columns]
    return [r.asDict() for r in cur.groupBy(*flags).agg(*aggs).collect()]


def _gram(patterns: list[dict], columns: list[str], target: str) -> np.ndarray:
    """Sum of the product matrices of the patterns where ``target`` was observed."""
    n = len(columns) + 1
    g = np.zeros((n, n))
    for p in patterns:
        if p[f"_missing_{target}"]:
            continue
        for i in range(n):
            for j in range(i, n):
                v = p[f"g_{i}_{j}"] or 0.0
                g[i, j] += v
                if i != j:
                    g[j, i] += v
    return g


def _coefficients(g: np.ndarray, columns: list[str], target: str) -> np.ndarray | None:
    t = columns.index(target) + 1
    keep = [i for i in range(len(columns) + 1) if i != t]
    xtx, xty = g[np.ix_(keep, keep)], g[keep, t]
    if xtx[0, 0] == 0:
        return None
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef


def iterative_impute(
    df: DataFrame,
    columns: list[str],
    keys: list[str],
    max_rounds: int = 100,
    tol: float = 1e-3,
    bounds: dict[str, tuple[float, float]] | None = None,
) -> IterativeResult:
    """Fill missing (NULL or NaN) values of ``columns`` by iterated regressions.

    ``keys`` are carried through unchanged. Observed values never change;
    ``bounds`` limits the fills of a column. Raises if the fills have not settled
    after ``max_rounds``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cur = df.select(*[_c(k) for k in keys], *[nan_to_null(_c(c)).alias(c) for c in columns])
    cur = cur.withColumns({f"_missing_{c}": _c(c).isNull() for c in columns})
    stats = cur.agg(
        *[F.avg(_c(c)).alias(f"m_{c}") for c in columns], *[F.stddev_pop(_c(c)).alias(f"s_{c}") for c in columns]
    ).first().asDict()
    cur = cur.withColumns({c: F.coalesce(_c(c), F.lit(stats[f"m_{c}"] or 0.0)) for c in columns})
    targets = [c for c in columns if stats[f"m_{c}"] is not None]
    scale = {c: (stats[f"s_{c}"] or 0.0) or 1.0 for c in columns}
    cur = cur.checkpoint()
    rounds, change = 0, None
    for _ in range(max_rounds + 1):
        patterns = _pattern_sums(cur, columns, with_change=rounds > 0)
        if rounds > 0:
            change = max(
                ((p[f"move_{c}"] or 0.0) / scale[c] for p in patterns for c in columns), default=0.0
            )
            if change <= tol:
                break
            if rounds == max_rounds:
                raise RuntimeError(f"fills still move by {change:.2g} deviations after {rounds} rounds")
        updates = {}
        for t in targets:
            if not any(p[f"_missing_{t}"] for p in patterns):
                continue
            coef = _coefficients(_gram(patterns, columns, t), columns, t)
            if coef is None:
                continue
            fitted = F.lit(float(coef[0]))
            for b, c in zip(coef[1:], [c for c in columns if c != t]):
                fitted = fitted + F.lit(float(b)) * _c(c)
            updates[t] = F.when(_c(f"_missing_{t}"), fitted).otherwise(_c(t))
        if not updates:
            break
        prev = {f"_prev_{c}": _c(c) for c in columns}
        base = cur.drop(*[c for c in cur.columns if c.startswith("_prev_")])
        nxt = base.select(
            *[_c(c) for c in base.columns if c not in updates],
            *[e.alias(t) for t, e in updates.items()],
            *[v.alias(k) for k, v in prev.items()],
        )
        cur = nxt.checkpoint()
        rounds += 1
    clipped = {
        c: F.when(_c(f"_missing_{c}"), F.least(F.lit(high), F.greatest(F.lit(low), _c(c)))).otherwise(_c(c))
        for c, (low, high) in (bounds or {}).items()
    }
    table = cur.select(*[_c(k) for k in keys], *[clipped.get(c, _c(c)).alias(c) for c in columns])
    return IterativeResult(table, rounds, change)
