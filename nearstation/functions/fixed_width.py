"""Fixed-width text fields as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(text: Column, dtype: str) -> Column:
    """``text`` as a number if it is a plain decimal, else null; ``NaN`` and ``45.5D`` are not."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast(dtype))


def fixed_field(line: Column, start: int, end: int, dtype: str = "string") -> Column:
    """Characters ``start..end`` (0-based, half-open) of ``line``, trimmed.

    A slice past the end of a short line is empty, an empty field is null,
    and text that does not parse as ``dtype`` is null.
    """
    text = F.nullif(F.trim(F.substring(line, start + 1, end - start)), F.lit(""))
    return text if dtype == "string" else plain_number(text, dtype)


def fixed_width_fields(line: Column, layout: list[tuple[str, int, int, str]]) -> list[Column]:
    """One named column per ``(name, start, end, type)`` entry of ``layout``."""
    return [fixed_field(line, start, end, dtype).alias(name) for name, start, end, dtype in layout]
