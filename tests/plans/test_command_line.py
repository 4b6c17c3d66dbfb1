"""Test jobs through the command-line interface."""

import shutil

import pytest
from broadsheet.cli import main
from broadsheet.queries import sql
from broadsheet.sources.model_table import load_model
from tests.support import read_csv_rows, get_file_mtimes, run_sql_query

STOP_WORDS_ARGS = {"stop_words": "{}/stop_words.parquet"}


@pytest.fixture
def run(spark):
    def run_command(command, *flags, **options):
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([command, *flags, *option_args])

    return run_command


@pytest.fixture
def archive(odd_folder):
    table_names = {
        "issues": "issues",
        "catalog": "series_catalog",
        "stop_words": "stop_words",
    }
    return {
        option: f"{odd_folder}/{name}.parquet" for option, name in table_names.items()
    }


def test_stages_can_run_individually(spark, run, archive, odd_folder, tmp_path):
    model_path = f"{odd_folder}/saved_model.parquet"
    predictions_path = tmp_path / "predictions"
    assert run("dataset", output=tmp_path, **archive) == 0
    assert (
        run(
            "score",
            paragraphs=tmp_path / "master",
            model=model_path,
            predictions=predictions_path,
        )
        == 0
    )
    report_options = {"predictions": predictions_path, "output": tmp_path}
    assert (
        run("issue-report", labels=tmp_path / "labels", top_k=3, **report_options) == 0
    )
    assert len(read_csv_rows(tmp_path / "top_paragraphs")) == 3
    assert len(read_csv_rows(tmp_path / "votes")) == len(
        run_sql_query(odd_folder, "archive_votes")
    )


def test_strong_regularization_keeps_saved_weights_small(spark, run, archive, tmp_path):
    paths = {
        name: tmp_path / name for name in ("dataset", "model", "predictions", "output")
    }
    assert run("dataset", output=paths["dataset"], **archive) == 0
    assert run("train", penalty=100, **paths) == 0
    assert abs(load_model(spark, str(paths["model"])).weights).max() < 0.01


def test_query_result_is_written_as_csv(run, odd_folder, tmp_path):
    assert run("query", name="audit_issues", data_dir=odd_folder, output=tmp_path) == 0
    expected = {
        row["finding"]: row["n_rows"]
        for row in run_sql_query(odd_folder, "audit_issues")
    }
    assert {
        row["finding"]: int(row["n_rows"]) for row in read_csv_rows(tmp_path)
    } == expected


def test_update_store_requires_matching_settings(
    run, archive, odd_folder, tmp_path, capsys
):
    feed_paths = {
        "deliveries": f"{odd_folder}/issue_deliveries.parquet",
        "edits": f"{odd_folder}/catalog_edits.parquet",
    }
    assert run("create-store", store=tmp_path, **archive) == 0
    assert run("update-store", "--no-stop-words", store=tmp_path, **feed_paths) == 1
    assert "other inputs or settings" in capsys.readouterr().err
    assert (
        run(
            "update-store",
            store=tmp_path,
            stop_words=archive["stop_words"],
            **feed_paths,
        )
        == 0
    )


@pytest.mark.parametrize(
    ("command", "arriving", "options"),
    [
        (
            "stream-paragraphs",
            "issues",
            {"catalog": "{}/series_catalog.parquet", **STOP_WORDS_ARGS},
        ),
        (
            "stream-scores",
            "issues",
            {"model": "{}/saved_model.parquet", **STOP_WORDS_ARGS},
        ),
        ("stream-deliveries", "issue_deliveries", {}),
        ("stream-report", "scored_paragraphs", {"report": "accuracy"}),
    ],
)
def test_stream_terminates_after_processing_available_data(
    run, odd_folder, tmp_path, command, arriving, options
):
    paths = {name: tmp_path / name for name in ("arrivals", "output", "progress")}
    paths["arrivals"].mkdir()
    shutil.copy(f"{odd_folder}/{arriving}.parquet", paths["arrivals"])
    assert (
        run(command, **paths, **{k: v.format(odd_folder) for k, v in options.items()})
        == 0
    )
    assert len(list(paths["output"].glob("*/_SUCCESS"))) == 1


def test_quarantine_preserves_raw_values_for_repair(spark, run, odd_folder, tmp_path):
    paths = {"output": tmp_path / "sound", "quarantine": tmp_path / "faulty"}
    assert (
        run("take-catalog-lines", lines=f"{odd_folder}/catalog_lines.parquet", **paths)
        == 0
    )
    quarantined_df = spark.read.parquet(str(paths["quarantine"])).select(
        "file_name", "raw_line"
    )
    assert ("supplement.csv", "too,few") in quarantined_df.collect()

    assert (
        run(
            "take-deliveries",
            deliveries=f"{odd_folder}/issue_deliveries.parquet",
            **paths,
        )
        == 0
    )
    quarantined_df = spark.read.parquet(str(paths["quarantine"])).select(
        "status", "date_text"
    )
    assert ("bad_date", "1869-02-29") in quarantined_df.collect()
    assert dict(spark.read.parquet(str(paths["output"])).dtypes)["issue_date"] == "date"


def test_schema_mismatch_prints_error_and_exits_nonzero(run, archive, tmp_path, capsys):
    assert run("series-report", predictions=archive["issues"], output=tmp_path) == 1
    assert "required column 'max_prob' is missing" in capsys.readouterr().err


def test_jobs_fail_when_stop_words_are_missing(
    run, archive, odd_folder, tmp_path, capsys
):
    del archive["stop_words"]
    assert run("dataset", output=tmp_path, **archive) == 1
    assert "--stop-words" in capsys.readouterr().err
    model_path = f"{odd_folder}/saved_model.parquet"
    assert (
        run(
            "score-issues",
            issues=archive["issues"],
            model=model_path,
            predictions=tmp_path,
        )
        == 1
    )
    assert "has no stop list" in capsys.readouterr().err


def test_scoring_uses_stop_words_saved_with_model(
    spark, run, archive, odd_folder, tmp_path
):
    paths = {name: tmp_path / name for name in ("model", "predictions")}
    assert run("run-all", output=tmp_path, **archive) == 0
    assert run("score-issues", issues=archive["issues"], **paths) == 0
    scored_df = spark.read.parquet(str(paths["predictions"]))
    cleaned = {row.cleaned_paragraph for row in scored_df.collect()}
    assert cleaned == {
        row["cleaned_paragraph"] for row in run_sql_query(odd_folder, "format_phrases")
    }


def test_jobs_refuse_to_overwrite_inputs_or_stored_tables(
    run, archive, odd_folder, tmp_path
):
    model_path = f"{odd_folder}/saved_model.parquet"
    master_path = tmp_path / "master"
    scored_path = tmp_path / "scored"
    assert run("dataset", output=tmp_path, **archive) == 0
    assert (
        run("score", paragraphs=master_path, model=model_path, predictions=scored_path)
        == 0
    )
    (tmp_path / "link").symlink_to(scored_path)
    mtimes_before = get_file_mtimes(tmp_path)
    path_aliases = f"file:{master_path}/../scored/", tmp_path / "link"
    for output_path in (scored_path, tmp_path, scored_path / "inner", *path_aliases):
        assert (
            run(
                "rescore", predictions=scored_path, model=model_path, output=output_path
            )
            == 1
        )
        assert (
            run(
                "score",
                paragraphs=scored_path,
                model=model_path,
                predictions=output_path,
            )
            == 1
        )
        assert run("export", table=scored_path, output=output_path) == 1
    assert run("export", table=scored_path, output=master_path) == 1
    assert get_file_mtimes(tmp_path) == mtimes_before

    for table_path in (scored_path, master_path):
        assert run("export", table=table_path, output=tmp_path / "csv") == 0
    assert "features" in read_csv_rows(tmp_path / "csv")[0]
