"""Reusable column expressions."""

from tessera.functions.exprs import (
    DECIMAL_TEXT_PATTERN,
    hash_uniform,
    numeric_measure,
    revenue,
    stored_width,
    text_number,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN",
    "hash_uniform",
    "numeric_measure",
    "revenue",
    "stored_width",
    "text_number",
]
