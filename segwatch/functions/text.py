"""Scalar text and date expressions used to derive the dimensions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: str | Column) -> Column:
    """Trailing blanks removed, then upper-cased by Unicode rules; NULL stays NULL.

    Values that differ only in letter case or trailing blanks compare equal
    afterwards; leading blanks still count.
    """
    return F.upper(F.rtrim(_col(c)))


def bank_code(iban: str | Column, length: int = 5) -> Column:
    """Characters 5 to 9 of a bank account number (fewer if it is shorter), canonical."""
    return canon(F.substring(_col(iban), 5, length))


def postal_region(postcode: str | Column, keep: int = 2) -> Column:
    """Department of a postcode: trimmed, zero-padded (or cut) to 5, first ``keep`` characters."""
    padded = F.lpad(F.trim(_col(postcode)), 5, "0")
    return F.upper(F.substring(padded, 1, keep))


def email_domain(email: str | Column) -> Column:
    """Second non-empty '@'-separated piece, canonical; NULL when there is none."""
    pieces = F.filter(F.split(_col(email), "@", -1), lambda p: p != F.lit(""))
    return canon(F.get(pieces, 1))


def to_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp without time zone (no session time-zone shift)."""
    return F.to_date(_col(ts))


def day_text(day: str | Column) -> Column:
    """A date written day first, ``dd/MM/yyyy``."""
    return F.date_format(_col(day), "dd/MM/yyyy")


def parse_day_text(text: str | Column) -> Column:
    """Parse the day-first text form back to a date; NULL when it does not parse."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit("dd/MM/yyyy")))


def day_start(day: str | Column) -> Column:
    """Midnight of a date, as a timestamp without time zone."""
    return _col(day).cast("timestamp_ntz")


def signed_parts(risk: str | Column) -> tuple[Column, Column]:
    """Negative and non-negative parts of a signed amount.

    The negative part keeps NULL as NULL; the non-negative part reads NULL as 0,
    so that its mean is taken over every row.
    """
    r = _col(risk)
    neg = F.when(r.isNull(), F.lit(None).cast("double")).when(r < 0, r).otherwise(F.lit(0.0))
    pos = F.when(r >= 0, r).otherwise(F.lit(0.0))
    return neg.cast("double"), pos.cast("double")
