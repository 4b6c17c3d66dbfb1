"""Queries that train a model on the archive or score the archive with a saved model."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.errors import TrainingError
from broadsheet.functions.vectors import vector_indices, vector_sum, vector_values
from broadsheet.models import clustering, inspection, selection, topics
from broadsheet.models.bayes import fit_naive_bayes
from broadsheet.models.linear import log_odds
from broadsheet.models.logistic import fit_multiclass_classifier, fit_classifier
from broadsheet.operators.features import (
    count_terms,
    document_frequencies,
    idf_weights,
    with_features,
)
from broadsheet.operators.feeds import deduplicate_deliveries, filter_upserts
from broadsheet.operators.leanings import (
    catalog_labels,
    leaning_changes,
    yearly_leaning,
)
from broadsheet.operators.paragraphs import clean_text
from broadsheet.operators.splits import TEST, TRAIN, select_side
from broadsheet.plans import full_run, scoring, training
from broadsheet.plans.dataset import DatasetPaths, build_dataset
from broadsheet.plans.export import export_table
from broadsheet.queries.tables import InputTables
from broadsheet.schemas import PARAGRAPH_KEY, SCORE_COLUMNS
from broadsheet.scratch import checkpoint, scratch_path
from broadsheet.session import run_concurrently
from broadsheet.sources.model_table import load_model, read_model_table, save_model

_TOP_WORDS_PENALTY = 0.1


def _train_and_save(term_counts: DataFrame) -> str:
    """Fit and save a model on the train split of checkpointed term counts, and return its path."""
    spark = term_counts.sparkSession
    idf = idf_weights(document_frequencies(term_counts))
    path = scratch_path(spark, "model")
    save_model(
        spark,
        fit_classifier(with_features(select_side(term_counts, TRAIN), idf), idf),
        path,
    )
    return path


def archive_to_leanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the raw issues and return each publication's leaning and exemplar."""
    tables = InputTables(spark, data_dir)
    output_dir = scratch_path(spark, "full-run")
    return full_run.archive_to_leanings(
        spark, tables.archive(), output_dir, tables.cleaning()
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its metrics on all paragraphs and on the held-out set."""
    tables = InputTables(spark, data_dir)
    output_dir = scratch_path(spark, "training")
    dataset_paths = DatasetPaths.under(f"{output_dir}/dataset")
    build_dataset(spark, tables.archive(), dataset_paths, tables.cleaning())
    return training.train_and_evaluate(
        spark,
        dataset_paths,
        f"{output_dir}/model",
        f"{output_dir}/predictions",
        f"{output_dir}/evaluation",
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to score every master paragraph."""
    columns = [*PARAGRAPH_KEY, "issue_label", "side"]
    term_counts = checkpoint(InputTables(spark, data_dir).term_counts(*columns))
    model = load_model(spark, _train_and_save(term_counts))
    return model.score(term_counts).select(*columns, *SCORE_COLUMNS)


def trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its saved table of IDF weights and coefficients."""
    term_counts = checkpoint(
        InputTables(spark, data_dir).term_counts("issue_label", "side")
    )
    return read_model_table(spark, _train_and_save(term_counts))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's margin, probabilities and prediction for each master paragraph."""
    tables = InputTables(spark, data_dir)
    predictions = training.write_predictions(
        tables.paragraphs(),
        tables.path("saved_model"),
        scratch_path(spark, "predictions"),
    )
    return predictions.select(*PARAGRAPH_KEY, "issue_label", "margin", *SCORE_COLUMNS)


def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's yearly leaning, using the saved model and its stop words."""
    tables = InputTables(spark, data_dir)
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "predictions")
    model = load_model(spark, tables.path("saved_model"))
    save_model(spark, model, model_path, tables.cleaning().stop_words)
    return yearly_leaning(
        scoring.score_issues(spark, tables.path("issues"), model_path, output_path)
    )


def rescore_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the paragraphs with the saved model and report which publications change leaning."""
    tables = InputTables(spark, data_dir)
    input_paths = tables.path("scored_paragraphs"), tables.path("saved_model")
    return leaning_changes(
        scoring.rescore(spark, *input_paths, scratch_path(spark, "rescored"))
    )


def export_run_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a run's master, train, test and predictions tables to CSV and read them back."""
    tables = InputTables(spark, data_dir)
    run_dir = scratch_path(spark, "run")
    export_dir = scratch_path(spark, "exports")
    master = build_dataset(
        spark, tables.archive(), DatasetPaths.under(run_dir), tables.cleaning()
    )
    training.write_predictions(
        master, tables.path("saved_model"), f"{run_dir}/predictions"
    )

    def export_stage(stage: str) -> DataFrame:
        df = export_table(
            spark, f"{run_dir}/{stage}", f"{export_dir}/{stage}", compress=True
        )
        return df.withColumn("stage", F.lit(stage))

    actions = [
        partial(export_stage, stage)
        for stage in ("master", "train", "test", "predictions")
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    features = F.col("features")
    weighted_indices = F.zip_with(
        vector_indices(features), vector_values(features), lambda i, v: i * v
    )
    return reduce(union_by_name, run_concurrently(spark, actions)).select(
        "stage",
        *PARAGRAPH_KEY,
        "issue_date",
        "metadata",
        "issue_label",
        "cleaned_paragraph",
        F.array_join("words", " ").alias("words"),
        vector_sum(features).alias("weight_sum"),
        F.aggregate(weighted_indices, F.lit(0.0), lambda acc, x: acc + x).alias(
            "bucket_sum"
        ),
        "margin",
        *SCORE_COLUMNS,
    )


def score_new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score the paragraphs of newly delivered issues."""
    tables = InputTables(spark, data_dir)
    cleaning = tables.cleaning()
    term_counts = checkpoint(
        count_terms(tables.paragraphs(cleaning), "issue_label", "side")
    )
    model = load_model(spark, _train_and_save(term_counts))
    scored = model.score(
        clean_text(
            deduplicate_deliveries(filter_upserts(tables.deliveries())), cleaning
        )
    )
    columns = ["delivery_id", "para_pos", "series", "cleaned_paragraph"]
    return scored.select(*columns, "democrat_probability", "prediction")


def cross_validate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and ROC AUC from five-fold cross-validation grouped by publication."""
    return selection.cross_validate(
        InputTables(spark, data_dir).term_counts("series", "issue_label")
    )


def tune_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation loss of four regularization strengths and identify the best.

    Regularization keeps the predicted probabilities from saturating.
    """
    term_counts = checkpoint(
        InputTables(spark, data_dir).term_counts("series", "issue_label")
    )
    return selection.tune_penalty(
        term_counts, idf_weights(document_frequencies(term_counts))
    )


def penalized_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's held-out metrics with and without tuned regularization."""
    term_counts = checkpoint(
        InputTables(spark, data_dir).term_counts("series", "issue_label")
    )
    return selection.compare_penalized(
        term_counts, idf_weights(document_frequencies(term_counts))
    )


def model_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words for a regularized model's 25 strongest coefficients per party."""
    columns = ["issue_label", "side", "cleaned_paragraph"]
    term_counts = checkpoint(InputTables(spark, data_dir).term_counts(*columns))
    train = select_side(term_counts, TRAIN)
    idf = idf_weights(document_frequencies(term_counts))
    try:
        model = fit_classifier(with_features(train, idf), idf, _TOP_WORDS_PENALTY)
    except TrainingError:
        # With only one party in the training data, there are no discriminative words.
        return spark.createDataFrame([], inspection.TOP_WORDS_SCHEMA)
    return inspection.top_words(model, train)


def four_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a four-class model and return each test publication's mean class probabilities."""
    term_counts = checkpoint(
        InputTables(spark, data_dir).term_counts("series", "issue_label", "side")
    )
    idf = idf_weights(document_frequencies(term_counts))
    model = fit_multiclass_classifier(
        with_features(term_counts.where(F.col("side") != TEST), idf), idf
    )
    return inspection.series_probabilities(model, select_side(term_counts, TEST))


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes model and return each test paragraph's Republican log odds."""
    term_counts = InputTables(spark, data_dir).term_counts(
        *PARAGRAPH_KEY, "issue_label", "side"
    )
    model = fit_naive_bayes(select_side(term_counts, TRAIN))
    return (
        model.with_margins(select_side(term_counts, TEST))
        .select(
            *PARAGRAPH_KEY, "issue_label", log_odds(F.col("margins")).alias("log_odds")
        )
        .withColumn("prediction", (F.col("log_odds") > 0).cast("double"))
    )


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publications into eight vocabulary clusters to see if they split by party or topic."""
    term_counts = checkpoint(
        InputTables(spark, data_dir).term_counts("series", "issue_label")
    )
    clusters = clustering.cluster_series(
        term_counts, checkpoint(document_frequencies(term_counts))
    )
    return catalog_labels(term_counts).join(clusters, "series")


def party_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraph topics and each topic's share of each party's text."""
    return topics.compute_party_topics(InputTables(spark, data_dir).paragraphs())
