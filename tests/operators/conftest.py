"""Fixture of twelve scored paragraphs whose expected reports can be computed by hand."""

import math

import pytest

from broadsheet import schemas
from tests.support import table

# Series, issue, label, and the democratic probabilities of the issue's two paragraphs.
ISSUES = [
    ("sA", "a1", 0.0, (0.9375, 0.875)),
    ("sA", "a2", 0.0, (0.25, 0.625)),
    ("sB", "b1", 1.0, (0.125, 0.75)),
    ("sB", "b2", 1.0, (0.0625, 0.375)),
    ("sC", "c1", 2.0, (0.8125, 0.1875)),
    ("sD", "d1", 3.0, (0.6875, 0.6875)),
]


@pytest.fixture(scope="session")
def twelve(spark):
    rows = [
        (series, issue, position, None, label, "", math.log((1 - p) / p) / 2)
        + (float(p < 0.5), max(p, 1 - p), p, 1 - p)
        for series, issue, label, probabilities in ISSUES
        for position, p in enumerate(probabilities)
    ]
    return table(spark, schemas.PREDICTIONS, rows)
