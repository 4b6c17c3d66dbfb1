"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve their input columns.
Filters treat null text as empty, and both null and empty texts are packed as an end token.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import queries
from broadsheet.llm.decontamination import drop_contaminated, find_contamination
from broadsheet.llm.jaccard_join import jaccard_join, keep_first_of_groups
from broadsheet.llm.secret_scan import find_secrets, redact_secrets
from broadsheet.llm.toxicity import score_toxicity
from broadsheet.scratch import materialize
from broadsheet.session import create_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    scored_df = score_toxicity(
        _nest_input_columns(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored_df.where(F.col("predicted") == 0).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ID and all rows with a null ID."""
    return keep_first_of_groups(docs, jaccard_join(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` to match. No documents are dropped."""
    redacted_df = redact_secrets(find_secrets(_nest_input_columns(docs)))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", F.coalesce(redacted_length, "row.n_chars"))
    return redacted_df.select(F.inline(F.array(row)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter documents and pack them for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as .parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output can't overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    main()
