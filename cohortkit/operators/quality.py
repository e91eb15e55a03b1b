"""Record validation: keep valid records, quarantine the rest with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A named validity rule; ``condition`` is True for a valid value."""

    name: str
    condition: Column


def with_reason(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Add ``reason``: the name of the first failed check, NULL when valid.

    A check whose condition evaluates to NULL (a NULL input) counts as failed.
    """
    reason = None
    for check in checks:
        failed = ~F.coalesce(check.condition, F.lit(False))
        reason = (
            F.when(failed, F.lit(check.name))
            if reason is None
            else reason.when(failed, F.lit(check.name))
        )
    return df.withColumn("reason", reason)


def split_valid(df: DataFrame, checks: list[Check]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with their own columns, invalid rows plus ``reason``)."""
    tagged = with_reason(df, checks)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def in_codes(c: str, codes: list[int]) -> Column:
    return F.col(c).isin(codes)


def is_integral(c: str) -> Column:
    col = F.col(c)
    return ~F.isnan(col) & (col == F.floor(col))


def interview_checks() -> list[Check]:
    """Validity checks of an interview record, in reporting order."""
    return [
        Check("SEX not 1 or 2", in_codes("SEX", [1, 2])),
        Check("HISPAN_I not in 0-12", F.col("HISPAN_I").between(0, 12)),
        Check("MRACBPI2 not a race code", in_codes("MRACBPI2", [1, 2, 3, 6, 7, 12, 16, 17])),
        Check("AGE_P not in 0-85", F.col("AGE_P").between(0, 85)),
        Check("DIBEV1 not an answer code", in_codes("DIBEV1", [1, 2, 3, 7, 8, 9])),
    ]


def response_checks() -> list[Check]:
    """Validity checks of a response record, in reporting order."""
    return [
        Check("SEX not 1 or 2", ~F.isnan("SEX") & F.col("SEX").isin([1.0, 2.0])),
        Check("_AGEG5YR not an integer in 1-14", is_integral("_AGEG5YR") & F.col("_AGEG5YR").between(1, 14)),
        Check("_IMPRACE not an integer in 1-6", is_integral("_IMPRACE") & F.col("_IMPRACE").between(1, 6)),
        Check("_LLCPWT not positive", ~F.isnan("_LLCPWT") & (F.col("_LLCPWT") > 0)),
    ]
