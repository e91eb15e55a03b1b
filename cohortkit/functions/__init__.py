"""Column-level helpers; each returns a native Spark ``Column`` (no Python UDFs)."""

from cohortkit.functions.recode import age_band, case_flag, race_code, race_code_corrected
from cohortkit.functions.missing import (
    is_missing,
    is_sentinel,
    nan_to_null,
    normalize_nan,
    replace_sentinel,
    text_group,
)
from cohortkit.functions.distributions import (
    chi2_upper_p,
    md5_uniform,
    normal_draw,
    t_two_sided_p,
)

__all__ = [
    "age_band",
    "case_flag",
    "chi2_upper_p",
    "is_missing",
    "is_sentinel",
    "md5_uniform",
    "nan_to_null",
    "normal_draw",
    "normalize_nan",
    "race_code",
    "race_code_corrected",
    "replace_sentinel",
    "t_two_sided_p",
    "text_group",
]
