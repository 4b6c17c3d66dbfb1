"""Test queries against hand-computed results on a small synthetic archive.

The master table has six paragraphs. Series "dem" has "vote vote party" and "vote senate"; "rep" has
two catalog entries, so "party freedom" is duplicated; "free" has "vote freedom"; "globe" has two
words that share a hash bucket. Only "globe" is in the test split.
"""

from datetime import date
from math import hypot, log

import pytest

from broadsheet.queries import all_queries
from tests import made_up_tables
from tests.support import assert_same_rows

MAY = date(1869, 5, 1)
ISSUES = [
    ("dem", "d1", MAY, "Vote vote, the party!\n\nHeadline\n\nvote which senate"),
    ("dem", "d0", date(1868, 12, 31), "earlier year"),
    ("rep", "r1", MAY, "party freedom"),
    ("free", "f1", MAY, "vote freedom\n\n"),
    ("globe", "p1", MAY, "ward343 ward101 ward343"),
    ("DEM", "u1", MAY, "unknown series"),
    ("moved", "m1", MAY, "placeholder only"),
    (None, "n1", MAY, "without series"),
]
CATALOG = [
    ("dem", "weekly; democratic", None, None, "Ohio"),
    ("rep", "republican", None, None, "Ohio"),
    ("rep", "daily; republican", None, None, "Iowa"),
    ("free", "independent", None, None, "Iowa"),
    ("globe", "democratic", None, None, None),
    ("moved", "xref", None, None, "Ohio"),
    ("silent", "republican", None, None, "Utah"),
]
# Hash buckets for "vote", "party" and "senate"; "freedom" is not in the model.
MODEL = [(49918, 0.5, 1.0, -1.0), (184195, 2.0, -1.0, 1.0), (254905, 3.0, 0.25, 0.25)]
# Fields: series, issue, month, label, democratic probability.
SCORES = [
    ("dem", "d1", 1, 0.0, 1.0),
    ("dem", "d1", 1, 0.0, 0.7),
    ("dem", "d2", 3, 0.0, 0.4),
    ("dem", "d3", 4, 0.0, 0.125),
    ("rep", "r1", 1, 1.0, 0.75),
    ("rep", "r1", 1, 1.0, 0.25),
    ("free", "f1", 1, 2.0, 0.875),
    ("globe", "p1", 1, 0.0, 0.375),
    ("stray", "s1", None, None, 0.625),
    ("moved", "m1", 1, 1.0, None),
]
# IDF values for document frequencies of 3 and 1, out of six paragraphs.
COMMON, RARE = log(7 / 4), log(7 / 2)
DEM_L2_NORM = hypot(3 * COMMON, COMMON, RARE)

EXPECTED = {
    "catalog_coverage": [
        ("dem", 1, 1, 1, "ok"),
        ("rep", 1, 2, 2, "multiplied"),
        ("free", 1, 1, 1, "ok"),
        ("globe", 1, 1, 1, "ok"),
        ("DEM", 1, 0, 0, "uncatalogued"),
        ("moved", 1, 1, 0, "placeholder"),
        ("silent", 0, 1, 1, "no_issues"),
    ],
    "dataset_funnel": [
        ("archive", 8),
        ("in_year", 7),
        ("catalogued", 4),
        ("labelled", 5),
        ("paragraphs", 8),
        ("kept", 6),
        ("train", 4),
        ("test", 1),
    ],
    "monthly_leaning": [
        ("dem", date(1869, 1, 1), 2, 0.85, 0.85),
        ("dem", date(1869, 3, 1), 1, 0.4, 0.7),
        ("dem", date(1869, 4, 1), 1, 0.125, 0.2625),
        ("rep", date(1869, 1, 1), 2, 0.5, 0.5),
        ("free", date(1869, 1, 1), 1, 0.875, 0.875),
        ("globe", date(1869, 1, 1), 1, 0.375, 0.375),
    ],
    "territory_leaning": [
        ("Ohio", 3, 1, 7, (0.55625 + 0.5) / 2),
        ("Iowa", 2, 1, 3, (0.5 + 0.875) / 2),
        (None, 2, 1, 2, 0.5),
    ],
    "leaning_against_catalog": [
        ("dem", 0.55625, "democratic", 0.0, "agrees"),
        ("rep", 0.5, "republican", 1.0, "agrees"),
        ("free", 0.875, "democratic", 2.0, "no_party_tag"),
        ("globe", 0.375, "republican", 0.0, "contradicts"),
        ("stray", 0.625, "democratic", None, "unlabelled"),
    ],
    "accuracy_by_level": [
        ("paragraph", 7, 7, 3, 3 / 7),
        ("issue", 5, 2, 1, 1 / 2),
        ("series", 3, 3, 2, 2 / 3),
    ],
    "confidence_sweep": [
        *[(cutoff, 7, 1.0, 3 / 7) for cutoff in (50, 55, 60)],
        *[(cutoff, 5, 5 / 7, 3 / 5) for cutoff in (65, 70)],
        (75, 4, 4 / 7, 2 / 4),
        *[(cutoff, 2, 2 / 7, 1 / 2) for cutoff in (80, 85)],
        *[(cutoff, 1, 1 / 7, 1.0) for cutoff in (90, 95)],
    ],
    "calibration_bins": [
        *[(bin_index, 0, None, None) for bin_index in (0, 5, 6, 8)],
        (1, 1, 0.125, 1.0),
        (2, 1, 0.25, 0.0),
        (3, 1, 0.375, 1.0),
        (4, 1, 0.4, 1.0),
        (7, 2, 0.725, 0.5),
        (9, 1, 1.0, 1.0),
    ],
    "series_keywords": [
        ("dem", 1, "vote", 3, 3 * COMMON),
        ("dem", 2, "senate", 1, RARE),
        ("dem", 3, "party", 1, COMMON),
        ("rep", 1, "freedom", 2, 2 * COMMON),
        ("rep", 2, "party", 2, 2 * COMMON),
        ("free", 1, "freedom", 1, COMMON),
        ("free", 2, "vote", 1, COMMON),
        ("globe", 1, "ward343", 2, 2 * RARE),
        ("globe", 2, "ward101", 1, RARE),
    ],
    "explain_series_scores": [
        ("dem", 1, "party", 1, -4.0),
        ("dem", 2, "vote", 3, 3.0),
        ("rep", 1, "party", 2, -8.0),
        ("free", 1, "vote", 1, 1.0),
    ],
    "centroid_leaning": [
        ("dem", "train", 1.0, COMMON / DEM_L2_NORM / hypot(1, 1)),
        ("rep", "train", COMMON / DEM_L2_NORM / hypot(1, 1), 1.0),
        ("free", "train", 3 * COMMON / DEM_L2_NORM / hypot(1, 1), 0.5),
        ("globe", "test", 0.0, 0.0),
    ],
    "hash_collisions": [(235018, 2, 3, "ward343", 2)],
}


def make_scored_row(series, issue, month, label, dem_prob):
    scores = (
        [None] * 4
        if dem_prob is None
        else [
            float(dem_prob < 0.5),
            max(dem_prob, 1 - dem_prob),
            dem_prob,
            1 - dem_prob,
        ]
    )
    return (
        series,
        issue,
        0,
        month and date(1869, month, 15),
        label,
        "",
        0.0,
        *scores,
        None,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows_by_table = {
        "issues": ISSUES,
        "series_catalog": CATALOG,
        "stop_words": [("which",)],
        "saved_model": MODEL,
        "scored_paragraphs": [make_scored_row(*row) for row in SCORES],
    }
    return made_up_tables.write(tmp_path_factory.mktemp("hand-worked"), rows_by_table)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, folder, name):
    assert_same_rows(all_queries()[name](spark, folder), EXPECTED[name])
