"""Test that a mean of exactly 0.5 is republican for any row order, partitioning or batching."""

from itertools import permutations

import pytest

from broadsheet import schemas
from broadsheet.operators.leanings import (
    series_exemplars,
    series_leaning,
    yearly_leaning,
)
from broadsheet.operators.metrics import accuracy_by_level
from broadsheet.streaming.runner import StreamTarget, read_parquet_stream
from broadsheet.streaming.scores import SERIES_STANDINGS
from tests.support import table

SCORE_PERMUTATIONS = sorted(
    {*permutations([0.4, 0.6] * 3), *permutations([0.1, 0.9, 0.3, 0.7, 0.5])}
)


@pytest.fixture
def tied(spark):
    """Return predictions with one republican series per score permutation."""
    common_fields = {"issue": "i", "issue_label": 1.0, "prediction": 1.0}
    rows = [
        {
            "series": str(scores),
            "para_pos": position,
            "democrat_probability": score,
            **common_fields,
        }
        for scores in SCORE_PERMUTATIONS
        for position, score in enumerate(scores)
    ]
    return table(spark, schemas.TIMED_PREDICTIONS, rows).coalesce(1)


@pytest.mark.parametrize("partitions", [None, 3])
def test_tie_is_republican_for_any_order_and_partitioning(tied, partitions):
    df = tied.repartition(partitions) if partitions else tied
    for aggregate in (series_leaning, series_exemplars, yearly_leaning):
        results = aggregate(df).select("mean_democrat_probability", "leaning").collect()
        assert results == [(0.5, "republican")] * len(SCORE_PERMUTATIONS)
    assert accuracy_by_level(df).where("unit = 'series'").first().n_correct == len(
        SCORE_PERMUTATIONS
    )


def test_tie_is_republican_across_micro_batches(spark, tied, tmp_path):
    for batch_filter in ("para_pos < 4", "para_pos = 4", "para_pos = 5"):
        tied.where(batch_filter).write.parquet(f"{tmp_path}/landing", mode="append")
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/landing", tied.schema, files_per_batch=1
    )
    target = StreamTarget(f"{tmp_path}/table", f"{tmp_path}/progress")
    SERIES_STANDINGS.start(stream_df, target).awaitTermination()
    standings_df = SERIES_STANDINGS.read(spark, target.table)
    assert standings_df.select("leaning").collect() == [("republican",)] * len(
        SCORE_PERMUTATIONS
    )


def test_mean_preserves_precision_near_one_half_and_zero(spark):
    rows = [("ahead", 0.5 + 2**-53), ("tiny", 1e-200), ("tiny", 3e-200)]
    summary_df = series_leaning(
        table(spark, "series string, democrat_probability double", rows)
    )
    above_half, near_zero = summary_df.orderBy("series").collect()
    assert above_half.leaning == "democratic"
    assert near_zero.mean_democrat_probability == pytest.approx(2e-200, abs=0)
