"""Resumable, multi-stage pipeline that scores a full archive with a saved model."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet import schemas
from broadsheet.errors import ConfigurationError
from broadsheet.files import pin_folder_settings, is_complete, require_disjoint_paths
from broadsheet.operators.catalog import label_catalog
from broadsheet.operators.paragraphs import CleaningConfig, clean_paragraphs
from broadsheet.operators.votes import issue_votes
from broadsheet.sources.inputs import RawArchive
from broadsheet.sources.model_table import load_model
from broadsheet.sources.parquet import read_table, write_table

STAGES: dict[str, StructType] = {
    "labels": schemas.LABELS,
    "paragraphs": schemas.PARAGRAPHS,
    "predictions": schemas.PREDICTIONS,
    "votes": schemas.VOTES,
}

_log = logging.getLogger(__name__)


def score_archive(
    spark: SparkSession,
    archive: RawArchive,
    model_path: str,
    run_dir: str,
    cleaning: CleaningConfig,
    until: str = "votes",
) -> DataFrame:
    """Run stages through `until`, reusing completed output in `run_dir`. Returns the last table.

    A stage is complete only once its write is committed. An incomplete stage is rerun along with
    all downstream stages. Resuming with different paths or settings is rejected.
    """
    if until not in STAGES:
        raise ConfigurationError(
            f"Unknown stage '{until}'; the stages are {', '.join(STAGES)}."
        )
    require_disjoint_paths(
        spark, [*archive.paths, model_path], [f"{run_dir}/{name}" for name in STAGES]
    )
    pin_folder_settings(
        spark, run_dir, [asdict(archive), model_path, cleaning.settings()]
    )

    tables: dict[str, DataFrame] = {}
    builders: dict[str, Callable[[], DataFrame]] = {
        "labels": lambda: label_catalog(archive.read_catalog(spark)),
        "paragraphs": lambda: clean_paragraphs(
            archive.read_issues(spark), tables["labels"].drop("metadata"), cleaning
        ),
        "predictions": lambda: load_model(spark, model_path).score(
            tables["paragraphs"]
        ),
        "votes": lambda: issue_votes(tables["predictions"]),
    }

    can_reuse = True
    for stage, schema in STAGES.items():
        path = f"{run_dir}/{stage}"
        can_reuse = can_reuse and is_complete(spark, path)
        _log.info("%s stage %s", "Reusing" if can_reuse else "Running", stage)
        if can_reuse:
            tables[stage] = read_table(spark, path, schema)
        else:
            tables[stage] = write_table(builders[stage]().select(*schema.names), path)
        if stage == until:
            break
    return tables[until]
