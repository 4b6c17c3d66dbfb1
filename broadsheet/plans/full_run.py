"""End-to-end pipeline: run all four stages in order, each reading the output of earlier stages."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.files import require_disjoint_paths
from broadsheet.operators.leanings import catalog_labels, with_side_probability
from broadsheet.operators.paragraphs import CleaningConfig
from broadsheet.operators.splits import SeriesSplit
from broadsheet.plans.dataset import DatasetPaths, build_dataset
from broadsheet.plans.reports import issue_report, series_report
from broadsheet.plans.training import evaluate, train_and_score
from broadsheet.session import run_concurrently
from broadsheet.sources.csv import read_csv
from broadsheet.sources.inputs import RawArchive
from broadsheet.sources.parquet import write_table

_REPORTS = ("evaluation", "issue_report", "series_report", "leanings")


def archive_to_leanings(
    spark: SparkSession,
    archive: RawArchive,
    output_dir: str,
    cleaning: CleaningConfig,
    split: SeriesSplit = SeriesSplit(),
    reg_param: float = 0.0,
) -> DataFrame:
    """Compute each publication's leaning from raw issues, stopping at the first failed stage.

    Returns the `leanings` table: each series' catalog label, mean score, leaning and exemplar.
    """
    dataset_paths = DatasetPaths.under(f"{output_dir}/dataset")
    model_path = f"{output_dir}/model"
    predictions_path = f"{output_dir}/predictions"
    eval_path, issues_path, series_path, leanings_path = (
        f"{output_dir}/{name}" for name in _REPORTS
    )
    output_paths = [
        *astuple(dataset_paths),
        model_path,
        predictions_path,
        eval_path,
        issues_path,
        series_path,
        leanings_path,
    ]
    require_disjoint_paths(spark, archive.paths, output_paths)

    build_dataset(spark, archive, dataset_paths, cleaning, split)
    predictions = train_and_score(
        spark, dataset_paths, model_path, predictions_path, reg_param
    )
    report_tasks = [
        lambda: series_report(spark, predictions_path, series_path),
        lambda: issue_report(
            spark, predictions_path, dataset_paths.labels, issues_path
        ),
        lambda: evaluate(predictions, eval_path),
    ]
    exemplars, *_ = run_concurrently(spark, report_tasks)

    labels = catalog_labels(read_csv(spark, dataset_paths.labels, schemas.LABELS))
    leanings = with_side_probability(exemplars.join(labels, "series")).select(
        "series",
        split.series_side().alias("side"),
        "n_paragraphs",
        "catalog_label",
        "mean_democrat_probability",
        "leaning",
        "issue",
        "para_pos",
        "cleaned_paragraph",
        F.col("side_probability").alias("exemplar_probability"),
    )
    return write_table(leanings, leanings_path)
