"""Run all four stages end to end on the sample archive and check the output files."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from broadsheet import schemas
from broadsheet.errors import TrainingError
from broadsheet.operators.splits import SeriesSplit
from broadsheet.plans.full_run import archive_to_leanings
from broadsheet.queries import sql
from broadsheet.queries.dataset import describe_master
from broadsheet.queries.tables import InputTables
from broadsheet.sources.csv import write_csv
from broadsheet.sources.inputs import RawArchive
from broadsheet.sources.parquet import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    get_sample_dir,
)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("full-run")
    tables = InputTables(spark, get_sample_dir("sf0.01"))
    write_csv(tables.directory(), f"{output_dir}/catalog")
    archive = RawArchive(tables.path("issues"), f"{output_dir}/catalog")
    archive_to_leanings(spark, archive, str(output_dir), tables.cleaning())
    return output_dir


@pytest.fixture(scope="module")
def predictions(spark, output):
    return spark.read.parquet(f"{output}/predictions").collect()


def test_master_train_and_test_tables_round_trip_with_feature_vectors(spark, output):
    master_df, train_df, test_df = (
        read_table(spark, f"{output}/dataset/{name}", schemas.MASTER)
        for name in ("master", "train", "test")
    )
    summary_sql = sql.render_statement("master_summary")
    assert_matches_sql(
        describe_master(master_df), summary_sql, get_sample_dir("sf0.01")
    )
    assert_same_rows(train_df, master_df.where("side = 'train'").collect())
    assert_same_rows(test_df, master_df.where("side = 'test'").collect())
    assert train_df.join(test_df, "series", "semi").isEmpty()
    assert master_df.first().features.size == 262_144
    label_counts = read_csv_rows(output / "dataset/label_counts")
    assert (
        sum(int(row["n_paragraphs"]) for row in label_counts)
        == train_df.count() + test_df.count()
    )


def test_model_fits_training_set_and_generalizes(output, predictions):
    metrics = {
        row["subset"]: row for row in read_csv_rows(output / "evaluation/metrics")
    }
    heldout_rows = [
        row for row in predictions if row.side == "test" and row.issue_label < 2
    ]
    for subset, rows in [("all", predictions), ("heldout", heldout_rows)]:
        assert int(metrics[subset]["n"]) == len(rows)
        accuracy = fmean(row.prediction == row.issue_label for row in rows)
        assert float(metrics[subset]["accuracy"]) == pytest.approx(accuracy)
    assert float(metrics["heldout"]["auc_roc"]) >= 0.7
    train_rows = [row for row in predictions if row.side == "train"]
    assert fmean(row.prediction == row.issue_label for row in train_rows) > 0.85


def test_curves_and_confusion_matrix_cover_all_predictions(output, predictions):
    cells = read_csv_rows(output / "evaluation/confusion_matrix")
    assert sum(int(cell["n"]) for cell in cells) == len(predictions)
    n_thresholds = len({row.democrat_probability for row in predictions})
    for curve in ("roc_curve", "pr_curve"):
        point_counts = Counter(
            point["class_label"]
            for point in read_csv_rows(output / "evaluation" / curve)
        )
        assert point_counts["0.0"] == n_thresholds + 1


def test_issue_report_contains_indexed_files_and_summaries(output, predictions):
    report_dir = output / "issue_report"
    votes = read_csv_rows(report_dir / "votes")
    mistakes = read_csv_rows(report_dir / "mistakes")
    for rows in (votes, mistakes):
        assert next(iter(rows[0])) == "row_index"
        assert sorted(int(row["row_index"]) for row in rows) == list(range(len(rows)))
    totals = read_csv_rows(report_dir / "vote_totals")
    n_votes = sum(
        int(row["total_dem_count"]) + int(row["total_rep_count"]) for row in totals
    )
    assert n_votes == sum(row.max_prob >= 0.7 for row in predictions)
    assert [
        int(row["place"]) for row in read_csv_rows(report_dir / "top_paragraphs")
    ] == [*range(1, 11)]
    assert (
        sum(
            int(row["n"])
            for row in read_csv_rows(report_dir / "top_paragraphs_histogram")
        )
        == 10
    )
    assert sum(
        int(row["n"]) for row in read_csv_rows(report_dir / "mistakes_histogram")
    ) == len(mistakes)
    assert len(read_csv_rows(report_dir / "mistakes_density")) == 200


def test_every_series_is_in_exactly_one_exemplar_file(output, predictions):
    democratic = read_csv_rows(output / "series_report/democratic_exemplars")
    republican = read_csv_rows(output / "series_report/republican_exemplars")
    series = sorted({row.series for row in predictions})
    assert sorted(row["series"] for row in democratic + republican) == series
    assert list(republican[0]) == ["series", "issue", "issue_date", "cleaned_paragraph"]
    assert list(democratic[0]) == [*republican[0], "republican_probability"]
    assert len(read_csv_rows(output / "series_report/series_histogram")) == 20 * len(
        series
    )


def test_leanings_match_scores_and_mostly_agree_with_catalog(
    spark, output, predictions
):
    predictions_by_series = defaultdict(list)
    for row in predictions:
        predictions_by_series[row.series].append(row)
    leanings = spark.read.parquet(f"{output}/leanings").collect()
    assert sorted(row.series for row in leanings) == sorted(predictions_by_series)
    for row in leanings:
        series_rows = predictions_by_series[row.series]
        is_democratic = fmean(r.democrat_probability for r in series_rows) > 0.5
        score_col = (
            "democrat_probability" if is_democratic else "republican_probability"
        )
        assert row.leaning == ("democratic" if is_democratic else "republican")
        assert row.exemplar_probability == max(r[score_col] for r in series_rows)
        assert (row.n_paragraphs, row.catalog_label) == (
            len(series_rows),
            min(r.issue_label for r in series_rows),
        )
    party_rows = [row for row in leanings if row.catalog_label < 2]
    assert (
        fmean((row.leaning == "republican") == row.catalog_label for row in party_rows)
        >= 0.8
    )


def test_stage_failure_aborts_pipeline(spark, odd_folder, tmp_path):
    tables = InputTables(spark, odd_folder)
    with pytest.raises(TrainingError):
        archive_to_leanings(
            spark, tables.archive(), str(tmp_path), tables.cleaning(), SeriesSplit(0.0)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["dataset"]
