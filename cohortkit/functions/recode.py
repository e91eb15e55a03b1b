"""Recodes from the interview survey's codes to the response survey's codes.

Interview (household survey) codes:
  HISPAN_I  0-11 Hispanic subgroups, 12 not Hispanic.
  MRACBPI2  1 White, 2 Black, 3 American Indian/Alaska Native, 6 Chinese,
            7 Filipino, 12 Asian Indian, 16 other race, 17 multiple races.
  AGE_P     age in years.
Response (telephone survey) codes:
  _IMPRACE  1 White, 2 Black, 3 Asian, 4 American Indian/Alaska Native,
            5 Hispanic, 6 other (all non-Hispanic except 5).
  _AGEG5YR  1 is 18-24, 2 is 25-29, ... five-year bands ... 12 is 75-79,
            13 is 80+, 14 unknown.

All recodes are ``when`` chains that stay inside whole-stage code generation.
A NULL input gives NULL (the row then never links).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interview race code -> response race/ethnicity code, for non-Hispanic rows.
RACE_TO_IMPRACE = {1: 1, 2: 2, 6: 3, 7: 3, 12: 3, 3: 4, 16: 6, 17: 6}

# Ethnicity codes for which the listed-ethnicity rule uses the race code: 1-8 and 12.
RACE_BY_CODE_ETHNICITY = [1, 2, 3, 4, 5, 6, 7, 8, 12]

HISPANIC_IMPRACE = 5
OTHER_IMPRACE = 6
NOT_HISPANIC = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _race_lookup(race: Column, default: int | None) -> Column:
    expr = None
    for code in sorted(set(RACE_TO_IMPRACE.values())):
        sources = [k for k, v in RACE_TO_IMPRACE.items() if v == code]
        cond = race.isin(sources)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def race_code(hispan: Column | str, mrace: Column | str) -> Column:
    """Race/ethnicity code by the listed-ethnicity rule.

    Rows whose ethnicity code is 1-8 or 12 are mapped by race code; every other
    row, and every unknown race code, is filed as Hispanic (5). NULL in either
    input gives NULL.
    """
    h, r = _col(hispan), _col(mrace)
    by_race = _race_lookup(r, HISPANIC_IMPRACE)
    return (
        F.when(h.isNull() | r.isNull(), F.lit(None).cast("int"))
        .when(h.isin(RACE_BY_CODE_ETHNICITY), by_race)
        .otherwise(F.lit(HISPANIC_IMPRACE))
        .cast("int")
    )


def race_code_corrected(hispan: Column | str, mrace: Column | str) -> Column:
    """Race/ethnicity code with the Hispanic-origin rule its code list intends.

    Ethnicity 0-11 is Hispanic (5); ethnicity 12 maps by race, with any other
    known race code as "other" (6); everything else is NULL.
    """
    h, r = _col(hispan), _col(mrace)
    return (
        F.when(h.between(0, 11), F.lit(HISPANIC_IMPRACE))
        .when((h == NOT_HISPANIC) & r.isNotNull(), _race_lookup(r, OTHER_IMPRACE))
        .otherwise(F.lit(None))
        .cast("int")
    )


def age_band(age: Column | str) -> Column:
    """Five-year age band code of an age in years (truncated to an integer).

    18-24 -> 1, 25-29 -> 2, ... 75-79 -> 12, 80 and over -> 13, 7-9 -> 14,
    anything else -> -1, NULL -> NULL (also NaN or values beyond the integer
    range, which cannot be truncated).
    """
    a = _col(age).try_cast("int")
    return (
        F.when(a.isNull(), F.lit(None))
        .when(a >= 80, F.lit(13))
        .when(a >= 25, F.floor(a / 5).cast("int") - 3)
        .when(a >= 18, F.lit(1))
        .when(a.between(7, 9), F.lit(14))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def case_flag(answer: Column | str, case_code: int = 1) -> Column:
    """1 when the answer equals ``case_code``, else 0 (NULL included)."""
    return F.when(_col(answer) == case_code, F.lit(1)).otherwise(F.lit(0))
