"""Tests that shards are contiguous and balanced regardless of partitioning."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from broadsheet.llm import queries
from broadsheet.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.support import (
    FIXED_PARTITIONS,
    max_partition_fraction,
    physical_plan,
    get_sample_dir,
    settings,
)


def brute_force(docs, n_shards):
    sizes = {doc_id: len((text or "").encode()) + 1 for doc_id, text in docs}
    total = sum(sizes.values())
    offset = 0
    next_slot = Counter()
    for doc_id, size in sorted(sizes.items()):
        shard = (2 * offset + size) * n_shards // (2 * total)
        yield doc_id, size, shard, next_slot[shard]
        next_slot[shard] += 1
        offset += size


def collect_shard_assignments(result_df):
    return sorted(result_df.select("doc_id", "size", "shard", "slot").collect())


@pytest.mark.parametrize("n_shards", [1, 16, 700])
def test_matches_sequential_assignment(spark, n_shards):
    rng = random.Random(n_shards)
    texts = corpus.EDGE_CASE_TEXTS + ["é" * rng.randrange(3000) for _ in range(1500)]
    docs = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    input_df = corpus.with_conflicting_columns(
        corpus.documents(spark, docs), "size", "shard", "key"
    )
    with settings(spark, FIXED_PARTITIONS):
        result_df = assign_shards(input_df, n_shards)
        assert collect_shard_assignments(result_df) == list(brute_force(docs, n_shards))
        assert result_df.first().key == "mine"


def test_null_and_duplicate_ids_get_unique_slots_without_skew(spark):
    docs = [(None, f"text {i:04}") for i in range(1500)] + [(7, "same text")] * 100
    with settings(spark, FIXED_PARTITIONS):
        result_df = assign_shards(corpus.documents(spark, docs), 16)
        assert max_partition_fraction(result_df.where("slot >= 0")) < 0.25
        assignments = sorted((row.shard, row.slot) for row in result_df.collect())
    assert assignments == [(shard, slot) for shard in range(16) for slot in range(100)]


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs = corpus.assign_ids(f"text {i:04}" for i in range(1600))
    docs += [(700, "same text")] * 1600
    with settings(spark, FIXED_PARTITIONS):
        result_df = assign_shards(corpus.documents(spark, docs), 16)
        assert max_partition_fraction(result_df.where("slot >= 0")) < 0.25
        assignments = sorted(
            (row.shard, row.slot, row.doc_id) for row in result_df.collect()
        )
    assert assignments == [
        (*divmod(i, 200), doc_id) for i, (doc_id, _) in enumerate(sorted(docs))
    ]


def test_empty_table(spark):
    assert assign_shards(corpus.documents(spark, [])).collect() == []


def test_write_shards_writes_all_documents_and_does_not_overwrite(spark, tmp_path):
    docs = corpus.assign_ids(f"text {i}" for i in range(200))
    path = str(tmp_path / "shards")
    write_shards(corpus.documents(spark, docs), path, 4)
    written_df = spark.read.parquet(path).orderBy("shard", "slot")
    assert written_df.select("doc_id", "text").collect() == docs
    with pytest.raises(AnalysisException):
        write_shards(corpus.documents(spark, docs), path, 4)


def test_query_on_sample_data(spark):
    result_df = queries.balanced_shards(spark, get_sample_dir("sf0.01"))
    docs = corpus.read_sample_rows("documents", "doc_id", "text")
    assert collect_shard_assignments(result_df) == list(brute_force(docs, 16))
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in docs}
    assert dict(result_df.select("doc_id", "text_crc32").collect()) == checksums
    assert physical_plan(result_df).count("Exchange") == 1
    corpus.assert_no_python_workers(result_df)
