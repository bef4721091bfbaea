"""Column-level rules: ``Column -> Column`` functions built from Spark expressions."""

from ledgerflow.functions.cleanse import (
    GENDER_DOMAIN,
    arrival_date,
    currency_int,
    currency_int_documented,
    decimal_amount,
    duration_in_years,
    epoch_time_of_day,
    floor_divide,
    lenient_int,
    packed_time_of_day,
    parse_short_date,
    parse_short_date_documented,
    parse_short_date_raw,
    recode,
    recode_gender,
    recode_gender_documented,
    remove_currency,
    round_amount,
    strip_currency,
    text_over_limit,
)
from ledgerflow.functions.text import canonical_location, canonical_text

__all__ = [
    "GENDER_DOMAIN",
    "arrival_date",
    "canonical_location",
    "canonical_text",
    "currency_int",
    "currency_int_documented",
    "decimal_amount",
    "floor_divide",
    "lenient_int",
    "packed_time_of_day",
    "parse_short_date",
    "parse_short_date_documented",
    "parse_short_date_raw",
    "recode",
    "recode_gender_documented",
    "remove_currency",
    "round_amount",
    "strip_currency",
    "text_over_limit",
]
