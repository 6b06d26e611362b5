"""Column expressions shared by the operators."""

from quayside.functions.columns import (
    cents,
    date_parts,
    dataset_from_file_name,
    half_up_hundredths,
    money_sum,
    null_pct_text,
    parse_ntz,
    raw_object_key,
    to_double_hundredths,
)

__all__ = [
    "cents", "date_parts", "dataset_from_file_name", "half_up_hundredths", "money_sum",
    "null_pct_text", "parse_ntz", "raw_object_key", "to_double_hundredths",
]
