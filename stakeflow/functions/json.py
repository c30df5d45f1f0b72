"""JSON helpers that keep values exactly as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare JSON number that is an object member's value: after a key's closing quote
# (not an escaped quote inside a string) and a colon, before , } or ].
_BARE_NUMBER = r'((?<!\\)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])'


def quote_numbers(c) -> Column:
    """Quote bare numeric member values so that parsing them as text keeps their
    exact spelling (``1.10`` stays ``1.10`` instead of passing through a double)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _BARE_NUMBER, '$1"$2"')


def parse_text_map(c) -> Column:
    """A JSON object as ``map<string,string>`` with every value's text as written.

    Strings are unquoted, numbers keep their digits, null stays null.  Values
    that are not JSON objects give null.
    """
    return F.from_json(quote_numbers(c), "map<string,string>")


def parse_struct(c, schema: str) -> Column:
    """A JSON object as a struct with text kept as written; null for malformed text,
    where Spark alone would give a struct of nulls."""
    parsed = F.from_json(quote_numbers(c), schema + ", _malformed string", {"columnNameOfCorruptRecord": "_malformed"})
    return F.when(parsed["_malformed"].isNull(), parsed)


LENIENT_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowComments": "true",
    "allowUnquotedControlChars": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}
