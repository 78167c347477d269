"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """An empty string counts as NULL; a string of blanks does not."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes (an accented letter counts two)."""
    return F.octet_length(c)


def padded_tax_id(c: Column | str) -> Column:
    """Blank-pad a tax id to 11 bytes, as a CHAR(11) column stores it.

    ``rpad`` counts characters, so the target length is shifted by the number
    of extra bytes that multi-byte characters take.
    """
    c = F.col(c) if isinstance(c, str) else c
    target = F.char_length(c) + (F.lit(11) - F.octet_length(c))
    return F.when(F.octet_length(c) < 11, F.rpad(c, target, " ")).otherwise(c)


def audit_number(c: Column | str) -> Column:
    """Print a decimal as the audit log does: '.' separator, no trailing zeros,
    no trailing point and no zero before the point of a value below one.

    12.00 prints 12, 11.40 prints 11.4, 0.5330 prints .533, 0.0000 prints 0.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    stripped = F.when(text.contains("."), F.regexp_replace(text, r"[.]?0+$", "")).otherwise(text)
    stripped = F.when(stripped == F.lit(""), F.lit("0")).otherwise(stripped)
    return F.regexp_replace(F.regexp_replace(stripped, r"^0[.]", "."), r"^-0[.]", "-.")


def trip_audit_text(trip_id: Column | str, credits: Column | str, co2: Column | str) -> Column:
    """History text of an accrued trip."""
    return F.concat(
        F.lit("Viagem "), F.col(trip_id).cast("string") if isinstance(trip_id, str) else trip_id.cast("string"),
        F.lit(" gerou "), audit_number(credits),
        F.lit(" créditos e evitou "), audit_number(co2),
        F.lit(" kg de CO2."),
    )


def redemption_audit_text(reward_id: Column | str, cost: Column | str) -> Column:
    """History text of an accepted reward request."""
    rid = F.col(reward_id) if isinstance(reward_id, str) else reward_id
    return F.concat(
        F.lit("Resgatou recompensa "), rid.cast("string"),
        F.lit(" por "), audit_number(cost), F.lit(" créditos."),
    )


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date (no time zone involved)."""
    return F.trunc(F.to_date(c), "month")


def cents(c: Column | str) -> Column:
    """A 2-place decimal amount as a whole number of cents."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(100)).cast("decimal(20,0)").cast("long")


def from_cents(c: Column | str, precision: int = 10) -> Column:
    """Whole cents back to a 2-place decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")
