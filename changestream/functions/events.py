"""Column expressions that decode and shape change events.

Events arrive as JSON text whose fields may be missing or of any type.  The
decoders follow the rules of a Python consumer (``json.loads`` then
``dict.get``, ``int()`` and ``bool()``) but run as native Spark expressions
over a variant column, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range a
# calendar timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# JSON texts of the values Python treats as false; numbers are handled apart.
_FALSY_JSON = ["null", "false", '""', "[]", "{}"]


def utf8_text(value: Column) -> Column:
    """Message bytes as text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strict_json(text: Column) -> Column:
    """Variant of ``text`` when it holds exactly one strict JSON value.

    ``try_parse_json`` already refuses single quotes, NaN and bare control
    characters but ignores text after the first value.  So the text is parsed
    as the first of two array elements, with its own hash as the second: any
    trailing text, brackets included, would put something else there.
    """
    mark = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_json_object_text(text: Column) -> Column:
    """True when valid JSON ``text`` is an object (first token is ``{``)."""
    return text.rlike(r"^[ \t\r\n]*\{")


def field(v: Column, path: str) -> Column:
    """Variant at ``path``; SQL null when the path is missing."""
    return F.try_variant_get(v, path, "variant")


def text_field(v: Column, path: str) -> Column:
    """Field as text: strings as they are, other values as JSON text."""
    return F.try_variant_get(v, path, "string")


def truthy(x: Column) -> Column:
    """Python truthiness of a variant value; a missing value is false."""
    return truthy_json(F.to_json(x))


def truthy_json(j: Column) -> Column:
    """Python truthiness of a value given as its JSON text (null if missing)."""
    numeric = j.rlike(r"^-?[0-9]")
    return ~(
        j.isNull()
        | j.isin(*_FALSY_JSON)
        | (numeric & (j.try_cast("double") == F.lit(0.0)))
    )


def is_object(x: Column) -> Column:
    """True when a variant value is a JSON object."""
    return F.coalesce(F.to_json(x).startswith("{"), F.lit(False))


def epoch_seconds(v: Column, path: str = "$.timestamp") -> Column:
    """Event time in epoch seconds as Python's ``int()`` reads it, else null.

    Integers, signed digit strings, booleans (1/0) and numbers truncated
    toward zero are accepted; ISO text, decimal strings, arrays, objects and
    values outside years 1-9999 (such as millisecond epochs) are not.
    """
    return in_epoch_range(F.try_variant_get(v, path, "bigint"))


def in_epoch_range(secs: Column) -> Column:
    """``secs`` when it lies within years 1-9999, else null."""
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), secs)


def canonical_json(v: Column) -> Column:
    """Compact JSON with keys sorted at every depth and non-ASCII unescaped."""
    return F.to_json(v)


def event_identity(v: Column, raw_json: Column) -> Column:
    """``meta.id`` as text when truthy, else hex SHA-1 of the canonical JSON."""
    meta_id = field(v, "$.meta.id")
    return F.when(truthy(meta_id), text_field(v, "$.meta.id")).otherwise(
        F.sha1(F.encode(raw_json, "UTF-8"))
    )


def json_int(v: Column, path: str) -> Column:
    """Field as bigint when it is a JSON integer, else null."""
    x = field(v, path)
    kind = F.schema_of_variant(x)
    return F.when(
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.try_variant_get(x, "$", "bigint"),
    )


def frame_payload(frame: Column) -> Column:
    """Payload of an event-stream frame: its ``data:`` lines joined by newline.

    Each line loses its ``data:`` prefix and one following space; a trailing
    carriage return is line ending, not content.  Frames without data lines
    give an empty string.
    """
    lines = F.transform(F.split(frame, "\n"), lambda ln: F.regexp_replace(ln, "\r$", ""))
    data = F.filter(lines, lambda ln: ln.startswith("data:"))
    values = F.transform(data, lambda ln: F.regexp_replace(ln, "^data: ?", ""))
    return F.array_join(values, "\n")
