"""End-to-end tests for the pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, edge_case_rows
from tests.llm.test_jaccard_join import brute_force_dedup
from wakeline.llm.frames import store, limit_arrow_batch_size
from wakeline.llm.queries import read_documents
from wakeline.llm.stages import run_stages
from wakeline.session import SMALL_ARROW_BATCH_CONF


def collect_stage_results(spark, docs, tables_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], tables_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def assert_packed(docs, sequences, plain_ids):
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        row.doc_id for row in docs
    }
    assert sum(row.n_tokens for row in sequences) == sum(
        len(plain_ids(d.text)) + 1 for d in docs
    )


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, plain_ids):
    docs = read_documents(spark, medium_dir)
    raw, filtered, exact_deduped, near_deduped, mixed, sequences = (
        collect_stage_results(spark, docs, medium_dir)
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    passed_ids = {row.doc_id for row in filtered}
    assert sum(
        (row.doc_id in passed_ids) != row.quality for row in labels
    ) <= 0.01 * len(labels)
    assert Counter(row.text for row in exact_deduped) == Counter(
        {row.text for row in filtered}
    )
    groups = brute_force_dedup([row[:2] for row in exact_deduped], 5, 80)
    assert {row.doc_id for row in near_deduped} == {
        min_doc_id for _, _, min_doc_id, _ in groups
    }

    def max_language_share(rows):
        return max(Counter(row.lang for row in rows).values()) / len(rows)

    assert max_language_share(mixed) < max_language_share(near_deduped) - 0.1
    assert_packed(mixed, sequences, plain_ids)


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(
    spark, small_dir, plain_ids
):
    docs = create_documents_df(spark, edge_case_rows(), clashing=True)
    raw, *_, mixed, sequences = collect_stage_results(spark, docs, small_dir)
    assert set(mixed) <= set(raw) and len(set(mixed)) == len(mixed)
    assert_packed(mixed, sequences, plain_ids)


@pytest.mark.filterwarnings("ignore::wakeline.llm.mixing.MixtureWarning")
def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dir, plain_ids):
    docs = store(create_documents_df(spark, edge_case_rows(), clashing=True))
    raw = docs.collect()
    *stage_outputs, sequences = (
        stage(spark, docs, small_dir).collect() for _, stage in corpus_pipeline.STAGES
    )
    filtered, exact_deduped, near_deduped, mixed = map(Counter, stage_outputs)
    assert all(
        Counter(raw)[row] == count
        for output in (filtered, mixed)
        for row, count in output.items()
    )
    texts = [row.text or "" for row in exact_deduped.elements()]
    assert sorted(texts) == sorted({row.text or "" for row in raw})
    assert near_deduped == Counter(set(raw))
    assert_packed(raw, sequences, plain_ids)


def test_restart_skips_completed_stages_and_cleans_up(
    spark, tmp_path, shared_dir, configure
):
    input_counts = []

    def halve_rows(spark, docs, tables_dir):
        limit_arrow_batch_size(spark)
        input_counts.append(store(docs).count())
        if len(input_counts) == 2:
            raise InterruptedError
        return store(docs).where(f"id < {input_counts[-1] // 2}")

    (batch_bytes_key,) = SMALL_ARROW_BATCH_CONF
    configure(batch_bytes_key, "1m")
    spark.conf.unset(batch_bytes_key)
    initial_state = (set(shared_dir.iterdir()), spark.conf.getAll)
    stages = [("a", halve_rows), ("b", halve_rows)]
    with pytest.raises(InterruptedError):
        run_stages(spark.range(8), stages, "", str(tmp_path))
    assert run_stages(spark.range(8), stages, "", str(tmp_path)).count() == 2
    assert (
        input_counts == [8, 4, 4]
        and (set(shared_dir.iterdir()), spark.conf.getAll) == initial_state
    )


@pytest.fixture
def empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{small_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    return str(tmp_path)


def test_empty_input_returns_no_sequences(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).count() == 0
