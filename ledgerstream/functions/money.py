"""Money columns: cents-exact decimals, their base64 wire form and their text form.

Change events carry DECIMAL(15,2) values as base64 of the unscaled (cents) integer in
big-endian two's complement.  Everything here is built from Spark SQL built-ins so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(15,2)"
SUM_TYPE = "decimal(25,2)"
MEAN_TYPE = "decimal(19,6)"
MAX_MONEY_BYTES = 8

# Canonical base64 (RFC 4648 alphabet, with padding).  Spark's decoder alone is lenient
# about missing padding and embedded spaces, so the pattern decides what is valid.
_BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# A decimal number as text: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent, with surrounding white space allowed.
_NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero(type_name: str = SUM_TYPE) -> Column:
    """A typed decimal zero, used where an empty sum must read 0.00."""
    return F.lit(Decimal("0")).cast(type_name)


def decode_cents(encoded: Column | str, max_bytes: int = MAX_MONEY_BYTES) -> Column:
    """Base64 big-endian two's-complement cents -> decimal(15,2).

    NULL when the text is NULL, empty, not canonical base64, longer than ``max_bytes``
    bytes, or when the value does not fit decimal(15,2).
    """
    text = _col(encoded)
    raw = F.try_to_binary(text, F.lit("base64"))
    digits = F.hex(raw)
    n_bytes = F.octet_length(raw)
    negative = F.substring(digits, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    widened = F.when(negative, F.lpad(digits, 16, "F")).otherwise(F.lpad(digits, 16, "0"))
    signed = F.conv(widened, 16, -10).try_cast("decimal(20,0)")
    cents = (signed * F.lit(Decimal("0.01"))).try_cast(MONEY_TYPE)
    ok = (
        text.rlike(_BASE64_PATTERN)
        & (n_bytes > 0)
        & (n_bytes <= max_bytes)
    )
    return F.when(ok, cents)


def encode_cents(amount: Column | str) -> Column:
    """decimal -> base64 of the cents as a minimal big-endian two's-complement integer."""
    cents = (_col(amount) * 100).try_cast("bigint")
    width = F.lit(8)
    for n_bytes in range(7, 0, -1):
        bound = 1 << (8 * n_bytes - 1)
        width = F.when((cents >= -bound) & (cents < bound), F.lit(n_bytes)).otherwise(width)
    # hex() of a negative bigint is already the 16-digit two's-complement form.
    full = F.lpad(F.hex(cents), 16, "0")
    taken = F.call_function("substring", full, 17 - 2 * width, 2 * width)
    return F.when(cents.isNotNull(), F.base64(F.unhex(taken)))


def parse_money_text(text: Column | str) -> Column:
    """Decimal text -> decimal(15,2), rounded half up (away from zero) to cents.

    Surrounding white space is allowed, as are a sign and an exponent ('1e3' is 1000).
    NULL when the text is not such a number or needs more than 13 integer digits.
    """
    number = F.regexp_extract(_col(text), _NUMBER_PATTERN, 1)
    return F.when(_col(text).rlike(_NUMBER_PATTERN), number.try_cast(MONEY_TYPE))


def money_sum(amount: Column | str) -> Column:
    """Gross sum of amounts as decimal(25,2); 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(_col(amount)).cast(SUM_TYPE), zero(SUM_TYPE))


def money_mean(amount: Column | str) -> Column:
    """Mean of the non-null amounts as decimal(19,6); NULL when there are none."""
    return F.avg(_col(amount)).cast(MEAN_TYPE)
