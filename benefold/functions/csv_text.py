"""CSV grammar shared by all feed and upload readers, regardless of input size.

Follows RFC 4180, accepting both LF and CRLF as record terminators. A quote is only special at the
start of a field, a bare CR is treated as data, and empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substr,
    transform,
    when,
)

# All quantifiers are possessive: Java would otherwise recurse per character and overflow its
# stack on long fields. In each pattern, the comma is a placeholder for the delimiter.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:{_OPEN_QUOTE}")?+{_UNQUOTED}'
_FIELD_MAYBE_CUT = rf'(?:{_OPEN_QUOTE}(?:"|\z))?+{_UNQUOTED}'
# Fast path: a line without quotes is a complete record, so skip matching it field by field.
_PLAIN_LINE = r'[^"\r\n]++(?=\r?\n)'


def _build_pattern(template: str, delimiter: Column | str) -> Column:
    escaped = concat(lit(r"\x{"), F.hex(F.ascii(lit(delimiter))), lit("}"))
    return replace(lit(template), lit(","), escaped)


def _delimiter_pattern(delimiter: Column | str) -> Column:
    """Build a pattern that uses Java's split fast path, avoiding per-row regex compilation."""
    char = lit(delimiter)
    is_metachar = lit(".$|()[{^?*+\\").contains(char)
    return when(is_metachar, concat(lit("\\"), char)).otherwise(char)


def split_csv_records(
    text: Column, delimiter: Column | str = ",", *, maybe_cut: bool = False
) -> Column:
    """Split `text` into unparsed records without line terminators.

    An unclosed quote is treated as a literal. If `maybe_cut` is set, `text` may be truncated, so
    everything after an unclosed quote becomes part of the last record instead.
    """
    field_pattern = _FIELD_MAYBE_CUT if maybe_cut else _FIELD
    record_pattern = rf"{_PLAIN_LINE}|(?!\r?\n|\z){field_pattern}(?:,{field_pattern})*+"
    return regexp_extract_all(text, _build_pattern(record_pattern, delimiter), 0)


def ends_inside_quotes(line: Column, delimiter: Column | str = ",") -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    pattern = _build_pattern(rf"\A(?:{_FIELD_MAYBE_CUT},)*+{_OPEN_QUOTE}\z", delimiter)
    return line.contains('"') & rlike(line, pattern)


def split_raw_fields(record: Column, delimiter: Column | str = ",") -> Column:
    """Split a record into a variable-length array of fields, preserving quotes."""
    terminated = concat(record, lit(delimiter))
    fields = regexp_extract_all(
        terminated, _build_pattern(f"({_FIELD}),", delimiter), 1
    )
    return when(record.contains('"'), fields).otherwise(
        split(record, _delimiter_pattern(delimiter))
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    content = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def parse_csv_fields(record: Column) -> Column:
    """Parse a comma-separated record into an array of unquoted fields."""
    fields = transform(split_raw_fields(record), unquote)
    return when(record.contains('"'), fields).otherwise(split(record, ","))
