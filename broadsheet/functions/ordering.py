"""Sort order shared by all reports: score descending, tie-breakers ascending, nulls last."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranking_order(score_col: str, *tie_breakers: str) -> list[Column]:
    """Return the sort expressions for `orderBy` and window specs."""
    return [F.desc_nulls_last(score_col), *map(F.asc_nulls_last, tie_breakers)]


def ranking_key(score_col: str, *tie_breakers: str) -> Column:
    """Return a sort key that is smallest for the top-ranked row, for `min_by` and `sort_array`."""
    sort_cols = [-F.col(score_col), *map(F.col, tie_breakers)]
    return F.struct(*[field for col in sort_cols for field in (col.isNull(), col)])
