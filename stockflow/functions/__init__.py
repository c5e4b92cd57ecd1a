"""Column expressions: parsing, cleaning, labels and exact rounding."""

from stockflow.functions.exact import ceil_ratio, round_half_even_ratio
from stockflow.functions.parsing import (
    amount,
    day_first_date,
    is_blank_code,
    month_label,
    nan_to_null,
    quantity,
    read_decimal,
    strict_date,
)
from stockflow.functions.text import (
    clean_dashes,
    clean_issue_text,
    short_label,
)
from stockflow.functions.labels import currency_label, date_label

__all__ = [
    "amount", "ceil_ratio", "clean_dashes", "clean_issue_text", "currency_label",
    "date_label", "day_first_date", "is_blank_code", "month_label", "nan_to_null",
    "quantity", "read_decimal", "round_half_even_ratio", "short_label", "strict_date",
]
