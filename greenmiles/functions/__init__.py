"""Column expressions shared by the operators; all run inside the JVM."""

from greenmiles.functions.columns import (
    audit_number,
    blank_to_null,
    byte_length,
    cents,
    from_cents,
    month_start,
    padded_tax_id,
    trip_audit_text,
    redemption_audit_text,
)

__all__ = [
    "audit_number",
    "blank_to_null",
    "byte_length",
    "cents",
    "from_cents",
    "month_start",
    "padded_tax_id",
    "trip_audit_text",
    "redemption_audit_text",
]
