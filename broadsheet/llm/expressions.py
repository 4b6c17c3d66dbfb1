"""Column expressions over arrays and spans. A span is a struct of `start` and exclusive `end`."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute it in every lambda."""
    return F.transform(F.array(value), body)[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that takes a single plan node, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def split_words(text: Column, separator_class: str) -> Column:
    """Split `text` on a regex character class, dropping empty tokens."""
    return F.array_remove(F.split(text, f"{separator_class}+"), "")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling, in O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(F.get(acc, i - offset), value), value),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(
            F.transform(exponents, lambda k: F.pow(2, k).cast("int")), array, scan_step
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build the half-open span [`start`, `end`)."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in sorted order."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        starts = F.filter(
            ordered["start"], lambda pos, i: (i == 0) | (pos > F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda pos, i: F.coalesce(
                pos < F.get(ordered, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(starts, ends, span)

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest), lambda ends: merge(ordered, ends)
        ),
    )


def replace_spans(tokens: Column, merged_spans: Column, replacement: str) -> Column:
    """Concatenate `tokens`, substituting one `replacement` for the tokens in each span."""

    def extract_gaps(token_array: Column, spans: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.size(token_array)),
            lambda start, end: F.array_join(
                F.slice(token_array, start + 1, end - start), ""
            ),
        )

    gaps = let(
        tokens,
        lambda array: let(merged_spans, lambda spans: extract_gaps(array, spans)),
    )
    return F.array_join(gaps, replacement)
