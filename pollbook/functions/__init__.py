"""Column expressions that clean and parse feed values; all run as native Spark expressions."""

from pollbook.functions.amounts import amount_as_float, amount_sums, is_positive, parse_amount, total_amount
from pollbook.functions.dates import parse_date, parse_time
from pollbook.functions.text import clean, is_blank, name_key, text_length, too_long

__all__ = [
    "amount_as_float", "amount_sums", "clean", "is_blank", "is_positive", "name_key", "parse_amount",
    "parse_date", "parse_time", "text_length", "too_long", "total_amount",
]
