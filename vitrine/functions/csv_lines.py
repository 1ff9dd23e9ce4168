"""Parse the landing zone's strict CSV dialect.

Fields are comma-delimited. A field fully enclosed in double quotes may contain commas; any other quote makes
the line malformed. Spark's CSV reader parses such lines permissively, so validation uses these regexes instead.
All quantifiers are possessive, which keeps matching linear in the length of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

_FIELD = r'(?:"[^"]*+"|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT_AND_COMMA = r'"?+((?<=")[^"]*+|[^,]*+)"?+,'


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed."""
    unquoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_AND_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE), unquoted
    )
