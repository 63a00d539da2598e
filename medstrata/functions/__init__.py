"""Column expressions shared by the models and jobs: dates, names, amounts."""

from medstrata.functions.amounts import amount_text_is_valid, parse_amount_text
from medstrata.functions.dates import strict_date, strict_date_sql

__all__ = [
    "amount_text_is_valid",
    "parse_amount_text",
    "strict_date",
    "strict_date_sql",
]
