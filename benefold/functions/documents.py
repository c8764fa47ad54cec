"""Parsing helpers for whole documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from benefold.functions.expressions import evaluate_once

# Also matches unterminated strings; otherwise the regex would retry at each escaped quote inside.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _drop_first_char(text: Column) -> Column:
    return substr(text, lit(2))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith(_BYTE_ORDER_MARK), _drop_first_char(text)).otherwise(
        text
    )


def json_string_members(document: Column) -> Column:
    """Extract a JSON object's string members as (key, value) structs, keeping order and duplicates.

    Returns null unless the document is exactly one valid object. Spark's parser coerces every
    value to a string and ignores anything after the first document. To work around this, each
    string is prefixed with "s", which no other JSON value starts with, and the object is parsed in
    an array followed by a sentinel. The sentinel's key has no prefix, so a document that closes
    the array early cannot spoof it.
    """
    prefixed = regexp_replace(strip_byte_order_mark(document), _JSON_STRING, '"s$1')
    wrapped = concat(lit("["), prefixed, lit(',{"end":0}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)

    def extract_single_object(items: Column) -> Column:
        return when(
            (size(items) == 2) & map_contains_key(get(items, 1), "end"), items[0]
        )

    members = map_entries(evaluate_once(parsed, extract_single_object))
    return transform(
        F.filter(members, lambda member: member["value"].startswith("s")),
        lambda member: struct(
            _drop_first_char(member["key"]).alias("key"),
            _drop_first_char(member["value"]).alias("value"),
        ),
    )
