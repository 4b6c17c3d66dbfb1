"""Strict parsing of individual CSV lines.

Spark's from_csv tolerates stray and unclosed quotes, so it can't detect malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'


def is_well_formed(line: Column, n_fields: int) -> Column:
    """Check for exactly `n_fields` fields, each unquoted or quoted with inner quotes doubled."""
    return line.rlike(rf"^{','.join([_FIELD_PATTERN] * n_fields)}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields and unquote them. Empty fields become null."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_empty = field.isin("", '""')
    return F.when(is_empty, None).when(field.startswith('"'), unquoted).otherwise(field)
