"""JSON documents: strict validity, parsing to VARIANT and serialising rows.

A landed line or broker message is usable only when it is one whole JSON document.
``try_parse_json`` stops after the first value and ignores what follows, so
``is_json_document`` adds two wrapper checks: the text placed inside ``[...]`` must be an
array of exactly one element and inside ``{"k": ...}`` an object of exactly one key.
Trailing text would have to begin with ``]`` to survive the first wrapper and with ``}``
to survive the second, so no trailing text survives both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_one_value(t: Column) -> Column:
    """The two wrapper checks; NULL or false where something follows the first value."""
    as_array = F.concat(F.lit("["), t, F.lit("]"))
    as_object = F.concat(F.lit('{"k":'), t, F.lit("}"))
    return (F.json_array_length(as_array) == 1) & (F.size(F.json_object_keys(as_object)) == 1)


def is_json_document(text: Column | str) -> Column:
    """True when the text is exactly one JSON document (surrounding white space allowed).

    NULL text, empty text, truncated documents and trailing junk all give false.
    """
    t = _col(text)
    return F.coalesce(F.try_parse_json(t).isNotNull() & _is_one_value(t), F.lit(False))


def evaluate_once(expensive: Column) -> Column:
    """Keep an expensive expression in its own projection, evaluated once per row.

    Catalyst pushes filters below projections by substituting the projected expression
    into each predicate, so a filter on three fields of a parsed document would parse
    it three more times.  An always-true nondeterministic guard stops that substitution
    (measured: three times faster reducing bronze to the fact).
    """
    return F.when(F.spark_partition_id() >= 0, expensive)


def parse_document(text: Column | str) -> Column:
    """Text -> VARIANT when it is one whole JSON document, else NULL (parsed once)."""
    t = _col(text)
    return evaluate_once(F.when(_is_one_value(t), F.try_parse_json(t)))


def is_valid_utf8_bytes(raw: Column | str) -> Column:
    """True when binary data decodes as UTF-8."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def variant_type(doc: Column, path: str) -> Column:
    """The type name of the value at ``path`` ('BIGINT', 'STRING', 'VOID', ...)."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def variant_integer(doc: Column, path: str) -> Column:
    """A JSON integer at ``path`` as bigint; NULL for any other JSON type or no value."""
    return F.when(
        variant_type(doc, path).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.try_variant_get(doc, path, "bigint"),
    )


def variant_text(doc: Column, path: str) -> Column:
    """The value at ``path`` as text; JSON null and absent paths give NULL."""
    return F.try_variant_get(doc, path, "string")


def to_json_object(columns: list[str], alias_map: dict[str, Column] | None = None) -> Column:
    """Serialise the named columns as one JSON object, keeping NULLs as JSON null."""
    alias_map = alias_map or {}
    fields = [alias_map.get(c, F.col(c)).alias(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
