"""Text rules of the source tables: key layout, lengths and one-line addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid_text(c: Column | str) -> Column:
    """True when the text is in 8-4-4-4-12 hexadecimal layout."""
    return _col(c).rlike(UUID_PATTERN)


def longer_than(c: Column | str, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (not bytes; no trimming)."""
    return F.char_length(_col(c)) > limit


def flatten_lines(c: Column | str) -> Column:
    """Replace each newline (U+000A) by one space; length in characters is unchanged."""
    return F.translate(_col(c), "\n", " ")


def random_uuid() -> Column:
    """A new random lower-case version 4 UUID per row (non-deterministic)."""
    return F.lower(F.uuid())
