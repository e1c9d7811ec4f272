"""Split CSV text into lines and fields when the column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'


def csv_lines(text: Column) -> Column:
    """Split text into non-empty lines, stripping the byte-order mark. LF or CRLF ends a line even inside quotes."""
    body = when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields.

    A quoted field may contain commas and doubled quotes, and extends to the end of the line if the closing
    quote is missing. Backslashes are not treated as escape characters.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
