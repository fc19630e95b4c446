"""Column expressions for parsing the CSV dialect used by sales files.

Fields are comma-separated and records end with LF or CRLF. A field that starts with a double quote may
contain commas, line breaks and doubled quotes, and text after the closing quote is part of the field.
All other quotes and all backslashes are treated as literal characters.

Spark's CSV reader silently repairs unclosed quotes and invalid bytes; these expressions let the loader detect
them. All repetition is possessive, so matching runs in linear time without growing the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
# When matching a whole file, a field also ends at a line terminator, and an unclosed quote extends to EOF.
_FILE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines. The text must start at a record boundary."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")


def first_record(text: Column) -> Column:
    """Extract the first CSV record, including its line terminator."""
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def has_balanced_quotes(record: Column) -> Column:
    """Check whether every quoted field in the record is closed."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. The record must have balanced quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
