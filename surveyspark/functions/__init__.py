"""Column expressions: everything here returns a ``Column`` and stays JVM-side."""

from surveyspark.functions.text import (
    is_ascii_digits,
    sanitize_name,
    slice_field,
    trim_columns,
    trim_spaces,
    trim_spaces_and_tabs,
)
from surveyspark.functions.codes import (
    all_of_flag,
    binary_label,
    bucket_codes,
    categorize_text,
    interaction_feature,
    recode,
    sum_feature,
    threshold_flag,
    to_numeric,
)
from surveyspark.functions.metrics import (
    hundredths_to_double,
    int_div,
    mean_of_hundredths,
    percent_hundredths,
    percentage,
    round_metric,
    rounded_percentage,
    safe_ratio,
    utc_date,
)

__all__ = [
    "interaction_feature",
    "percentage",
    "round_metric",
    "sum_feature",
    "trim_columns",
    "all_of_flag",
    "binary_label",
    "bucket_codes",
    "categorize_text",
    "hundredths_to_double",
    "int_div",
    "is_ascii_digits",
    "mean_of_hundredths",
    "percent_hundredths",
    "recode",
    "rounded_percentage",
    "safe_ratio",
    "sanitize_name",
    "slice_field",
    "threshold_flag",
    "to_numeric",
    "trim_spaces",
    "trim_spaces_and_tabs",
    "utc_date",
]
