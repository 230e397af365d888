"""Column expressions for parsing CSV content stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from curbline.functions.text import ColumnOrName, clean

# Matches a line with at least one non-space character. The first alternative skips a BOM.
_LINE_PATTERN = r"(?:\A\x{FEFF}?+|[\r\n])( *+[^\r\n]++)"
_FIELD_AND_COMMA_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"(?=,)|[^,]*+),'
# A record is matched like a line, except that quoted fields may contain line breaks.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"(?![^,\r\n])|[^,\r\n]*+)'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}}?+|[\r\n])(?= *+[^\r\n])({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def records(text: ColumnOrName) -> Column:
    """Split text into CSV records. Like :func:`lines`, but supports multiline quoted fields."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def lines(text: ColumnOrName) -> Column:
    """Split text on CRLF, LF or CR, skipping empty and space-only lines."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def first_line(text: ColumnOrName) -> Column:
    """Return the first of :func:`lines` without scanning the rest, or null if there is none."""
    return nullif(regexp_extract(text, _LINE_PATTERN, 1), lit(""))


def fields(line: Column) -> Column:
    """Split a line into comma-separated fields. Quoted fields may contain commas."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape the doubled quotes inside it."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse a header into trimmed, uppercase column names with spaces replaced by underscores."""
    return transform(
        fields(line), lambda name: replace(clean(name), lit(" "), lit("_"))
    )
