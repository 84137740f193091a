"""Column expressions: casts, keys, fingerprints, decoders and date helpers."""

from fareline.functions.columns import (
    PAYMENT_TYPE_LABELS,
    day_range,
    decode_payment_type,
    file_month,
    money,
    month_start,
    plain_number_text,
    row_fingerprint,
    strict_cast,
    surrogate_key,
    value_text,
)
from fareline.functions.sql import register_payment_type_function

__all__ = [
    "PAYMENT_TYPE_LABELS", "day_range", "decode_payment_type", "file_month", "money",
    "month_start", "plain_number_text", "register_payment_type_function", "row_fingerprint",
    "strict_cast", "surrogate_key", "value_text",
]
