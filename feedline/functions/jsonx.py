"""JSON column helpers built on Spark's VARIANT type.

Records, pages and transport bodies stay raw JSON text; these helpers parse
them into VARIANT (``try_parse_json``) and read nested members with
``try_variant_get``, which tolerates missing keys and type mismatches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """VARIANT of JSON text; SQL null when the text is not valid JSON."""
    return F.try_parse_json(_col(text))


def is_valid(text) -> Column:
    """Text is exactly one JSON value.

    The parser stops after the first value, so the text is parsed as the only
    element of an array and as a member of an object: what follows a first
    value breaks one or the other.
    """
    t = _col(text)
    element = F.try_variant_get(parse(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    member = parse(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.coalesce((F.size(element) == 1) & member.isNotNull(), F.lit(False))


def first_char(text) -> Column:
    """First non-blank character of a text."""
    return F.substring(F.regexp_replace(_col(text), r"^\s+", ""), 1, 1)


def text_kind(text) -> Column:
    """'object', 'array' or 'scalar' for valid JSON text, null when the text is not valid JSON."""
    head = first_char(text)
    return F.when(is_valid(text), F.when(head == "{", "object").when(head == "[", "array").otherwise("scalar"))


def is_object(v) -> Column:
    """A VARIANT is a JSON object.  Cast to an empty struct, so no member is read or described."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "struct<>").isNotNull(), F.lit(False))


def kind(v) -> Column:
    """Top-level JSON kind of a VARIANT: 'object', 'array', 'null' or a scalar type name."""
    s = F.schema_of_variant(_col(v))
    return (
        F.when(_col(v).isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lower(s))
    )


def get(v, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(_col(v), path, type_)


def get_variant(v, path: str) -> Column:
    return F.try_variant_get(_col(v), path, "variant")


def array_of(v, path: str) -> Column:
    """ARRAY<VARIANT> at path, null when missing, JSON null or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def text_of(v, path: str) -> Column:
    """A member as text only when it is a JSON string (null for objects, numbers, null)."""
    member = get_variant(v, path)
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def scalar_text(v, path: str) -> Column:
    """A scalar member rendered as text (numbers too); null for objects, arrays and null."""
    member = get_variant(v, path)
    s = F.schema_of_variant(member)
    return F.when(~(s.startswith("OBJECT") | s.startswith("ARRAY") | (s == "VOID")), F.try_variant_get(member, "$", "string"))


def encode(v) -> Column:
    """Canonical compact JSON text of a VARIANT (keys sorted, nulls kept)."""
    return F.to_json(_col(v))


def canonical(text) -> Column:
    """Canonical JSON text of raw JSON text, for comparing parsed values."""
    return F.to_json(parse(text))


def one_line(text) -> Column:
    """JSON text with raw line breaks (legal only between tokens) turned into spaces."""
    t = _col(text)
    broken = F.contains(t, F.lit("\n")) | F.contains(t, F.lit("\r"))  # far cheaper than the pattern, and rarely true
    return F.when(broken, F.regexp_replace(t, r"[\r\n]+", " ")).otherwise(t)


def quote(s) -> Column:
    """JSON string literal of a text column (null -> null)."""
    return F.to_json(F.array(_col(s))).substr(F.lit(2), F.length(F.to_json(F.array(_col(s)))) - 2)


def embed(text) -> Column:
    """Text as one value inside other JSON, such that reading it back as text gives the same text.

    Objects, arrays and other plain values go in unchanged.  Anything that is
    not valid JSON, JSON strings and ``null``, which would read back as no text
    at all, go in as string literals.
    """
    t = _col(text)
    plain = is_valid(t) & ~first_char(t).isin('"', "n")
    return F.coalesce(F.when(plain, one_line(t)).otherwise(quote(t)), F.lit("null"))
