"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(col: Column | str) -> Column:
    """A presence flag that was not found becomes 0."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(0))


def concat_strict(*parts: Column) -> Column:
    """Concatenate strings; any NULL part makes the whole value NULL."""
    return F.concat(*parts)


def display_name(last: Column, first: Column) -> Column:
    """Last name, one space, first name, as stored; NULL if either is NULL."""
    return concat_strict(last, F.lit(" "), first)


def code_text(id_col: Column | str) -> Column:
    """An integer id written in plain decimal digits, as dictionary codes are."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return col.cast("string")


def is_live(flag_col: Column | str, *, null_is_live: bool) -> Column:
    """Soft-delete test: a 0 flag is live; whether NULL is live differs by source."""
    col = F.col(flag_col) if isinstance(flag_col, str) else flag_col
    if null_is_live:
        return col.isNull() | (col == 0)
    return col == 0


def normalize_iban(col: Column | str) -> Column:
    """Delete all white space and upper-case, so spacing and case do not matter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"(?U)\s+", ""))


def normalize_email(col: Column | str) -> Column:
    """Trim surrounding spaces and lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def normalize_invoice_number(col: Column | str) -> Column:
    """Drop trailing spaces and case; leading and inner spaces still matter.

    Upper case comes first: some letters, such as the Greek sigma, have two lower-case
    forms and one upper-case form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.upper(F.rtrim(c)))


def day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later``, time of day ignored."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(a), F.to_date(b))
