"""Checks on landed response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED = "_malformed"
STRICT = {"columnNameOfCorruptRecord": MALFORMED, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strict_json(body: Column, fields: str = "") -> Column:
    """``fields`` (as DDL) of the body, and its whole text as ``_malformed`` if it is no JSON or a field has another type."""
    return F.from_json(body, ", ".join(filter(None, [fields, f"{MALFORMED} STRING"])), STRICT)


def is_json_object(body: Column, parsed: Column | None = None) -> Column:
    """True when the text parses as a JSON object (error objects included).

    NULL, empty, truncated, HTML or plain-text bodies, JSON arrays and JSON
    scalars are all false, and so are objects followed by anything else and
    texts in single quotes. An object may name a key twice. Where the body was
    read by ``strict_json`` already, ``parsed`` saves reading it once more.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = strict_json(body).getField(MALFORMED).isNull()
    if parsed is not None:
        strict = parsed.getField(MALFORMED).isNull() | strict
    opened = F.ltrim(body, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(opened & alone & strict, F.lit(False))
