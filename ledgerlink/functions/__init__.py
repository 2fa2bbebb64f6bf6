"""Column-level helpers built from Spark's built-in functions."""

from ledgerlink.functions.columns import (
    code_text,
    concat_strict,
    day_diff,
    display_name,
    flag,
    is_live,
    normalize_email,
    normalize_iban,
    normalize_invoice_number,
    zero_if_null,
)

__all__ = [
    "code_text", "concat_strict", "day_diff", "display_name", "flag", "is_live",
    "normalize_email", "normalize_iban", "normalize_invoice_number", "zero_if_null",
]
