"""Distribution tails and seeded random draws as Spark expressions.

P-values call the special functions of Apache Commons Math, which ships with
Spark, through ``try_reflect``. They are meant for aggregate rows (one call per
test), not for every input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    p = _reflect(
        "org.apache.commons.math3.special.Beta", "regularizedBeta", x, dof / 2.0, F.lit(0.5)
    )
    return F.when((dof > 0) & t.isNotNull() & ~F.isnan(t), p)


def chi2_upper_p(chi2: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, chi2/2)."""
    q = _reflect(
        "org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof / 2.0, chi2 / 2.0
    )
    return F.when((dof > 0) & chi2.isNotNull(), q)


def md5_uniform(seed: Column | str | int, row_id: Column, k: int) -> Column:
    """Uniform draw in (0, 1) from ``md5('<seed>:<id>:<k>')``.

    The first 8 hex digits are read as an unsigned 32-bit integer; adding 0.5
    keeps the draw away from 0 and 1. The draw depends only on its inputs, not on
    partitioning, so every engine that can compute md5 reproduces it.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", seed_col.cast("string"), row_id.cast("string"), F.lit(str(k)))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (word + F.lit(0.5)) / F.lit(_TWO_POW_32)


def normal_draw(row_id: Column, mean: float, sd: float, seed: int | str = 42) -> Column:
    """Normal(mean, sd) draw by Box-Muller over two md5 uniforms of ``row_id``."""
    u1 = md5_uniform(seed, row_id, 1)
    u2 = md5_uniform(seed, row_id, 2)
    return F.lit(mean) + F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(
        F.lit(2.0 * math.pi) * u2
    )
