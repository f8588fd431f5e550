"""Column helpers built from Spark's built-in functions (JVM-side, code-generated)."""

from tabula.functions.columns import (
    DAY_NAMES_LONG,
    DAY_NAMES_SHORT,
    auc_grade,
    fingerprint,
    hash_bucket,
    model_quality,
    round_half_away,
    utc_year_range,
    weekday_name,
)
