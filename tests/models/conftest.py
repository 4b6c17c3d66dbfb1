"""Fixtures for a small synthetic corpus with a known party signal."""

import numpy as np
import pytest

from broadsheet.operators.features import count_terms, document_frequencies, idf_weights
from broadsheet.operators.splits import with_side
from broadsheet.scratch import checkpoint
from tests.support import table


@pytest.fixture(scope="session")
def counted(spark):
    """Term counts for 60 series labelled 0, 1 or 3, with duplicates, empty text and very rare words."""
    rng = np.random.default_rng(4)
    rows = []
    for series in range(60):
        label = [0.0, 1.0, 0.0, 1.0, 3.0][series % 5]
        for _ in range(200 if series == 0 else 10):
            signal_words = [
                f"party{label:.0f}x{n}" for n in rng.integers(8, size=rng.poisson(2.5))
            ]
            noise_words = [f"party{rng.choice([0, 1, 3])}x{rng.integers(8)}"]
            shared_words = [f"word{min(n, 60)}" for n in rng.zipf(1.6, 8)]
            rows.append(
                (
                    f"s{series}",
                    label,
                    " ".join(signal_words + noise_words + shared_words) + ", ",
                )
            )
        rows += [rows[-1], (f"s{series}", label, "")]
    schema = "series string, issue_label double, cleaned_paragraph string"
    paragraphs = with_side(table(spark, schema, rows))
    return checkpoint(count_terms(paragraphs, *paragraphs.columns))


@pytest.fixture(scope="session")
def idf(counted):
    return idf_weights(document_frequencies(counted))
