"""Tests that the corpus pipeline drops or redacts bad documents and leaves clean ones unchanged."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from broadsheet.llm import queries
from broadsheet.scratch import materialize
from tests.llm import corpus

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "n_chars": "int64",
        "score": "string",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_input_tables(data_dir, docs, labels, benchmark_items):
    docs = [(doc_id, text, len(text or ""), "mine") for doc_id, text in docs]
    for name, rows in zip(SCHEMAS, (docs, labels, benchmark_items)):
        schema = pa.schema(SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write input tables with toxic, duplicate, contaminated and secret-containing documents.

    IDs below 200 are clean. The insults and the credential are synthetic test data.
    """
    rng = random.Random(0)
    clean_docs = [corpus.random_words(rng, 120) for _ in range(150)]
    question = corpus.random_words(rng, 14)
    words_by_id = dict(enumerate(clean_docs))
    words_by_id |= {
        200 + n: [*corpus.random_words(rng, 117), "stupid", "idiot", "loser"]
        for n in range(30)
    }
    words_by_id |= {
        300: clean_docs[0],
        301: corpus.replace_random_words(rng, clean_docs[1], 1),
    }
    words_by_id |= {400: corpus.random_words(rng, 100) + question[2:]}
    words_by_id |= {500: [*corpus.random_words(rng, 118), "password=made-up-secret"]}
    docs = [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    docs += [*corpus.assign_ids(corpus.EDGE_CASE_TEXTS, 150), (None, "no id"), docs[5]]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id in [*range(120), *range(200, 224)]
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("planted"), docs, labels, [(1, " ".join(question))]
    )


def test_each_stage_affects_only_its_target_documents(spark, planted):
    docs_df = queries.read(spark, planted, "documents")
    dropped_ids_per_stage = [set(range(200, 230)), {300, 301}, {400}, set()]
    for (name, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage
    ):
        before = {row.doc_id: row for row in docs_df.collect()}
        output_df = materialize(stage(spark, docs_df, planted), name)
        after = {row.doc_id: row for row in output_df.collect()}
        assert output_df.dtypes == docs_df.dtypes
        assert before.keys() - after.keys() == expected_dropped
        changed_ids = {doc_id for doc_id, row in after.items() if row != before[doc_id]}
        assert changed_ids == ({500} if name == "secret_scan" else set())
        docs_df = output_df
    assert docs_df.count() == len(after)
    assert after[500].text.endswith(" password=[REDACTED]")
    assert after[500].n_chars == len(after[500].text)


def test_run_packs_documents_that_pass_all_stages(spark, planted):
    pieces = corpus_pipeline.run(spark, planted).where("start = 0").collect()
    assert sorted(row.doc_id or -1 for row in pieces) == [-1, -1, *range(1, 158), 500]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [], [])).collect()
        == []
    )
