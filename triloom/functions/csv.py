"""Strict RFC 4180 CSV parsing.

Spark's CSV reader tolerates stray quotes and reports missing fields, extra fields and type errors
alike as corrupt records. Loads need to distinguish these to report a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )


def csv_value(fields: Column, index: int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
