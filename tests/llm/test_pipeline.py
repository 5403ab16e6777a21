"""End-to-end tests that each stage's output feeds the next, from documents to the token stream."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from spendcast.llm import queries, simhash
from spendcast.llm.tables import materialize
from spendcast.llm.token_files import read_tokens
from spendcast.sources.datasets import read_table, table_path
from spendcast.sources.warehouse import Warehouse
from tests.llm.corpora import to_multiset
from tests.support import get_data_dir


def ids_of(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_every_stage_takes_effect(spark, corpus_dir):
    tables = [read_table(spark, corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], corpus_dir), name))
    assert all(
        table.dtypes == tables[0].dtypes and table.subtract(tables[0]).isEmpty()
        for table in tables[1:-1]
    )
    (
        input_ids,
        nontoxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        output_ids,
    ) = map(ids_of, tables)
    assert input_ids > nontoxic_ids > deduplicated_ids > decontaminated_ids and len(
        decontaminated_ids
    ) > 0.75 * len(input_ids)
    assert input_ids - nontoxic_ids == ids_of(
        queries.toxicity_scores(spark, corpus_dir).filter("predicted = 1")
    )
    assert deduplicated_ids == ids_of(
        simhash.find_near_duplicate_groups(tables[1]).filter("doc_id = component_id")
    )
    assert decontaminated_ids == deduplicated_ids - ids_of(
        queries.benchmark_leaks(spark, corpus_dir).filter("contaminated")
    )
    assert (
        set(mixed_ids) <= set(decontaminated_ids)
        and set(mixed_ids.values()) == {1, 2}
        and output_ids == mixed_ids
    )
    word_counts = [
        sum(len(row.text.split()) for row in table.collect()) for table in tables[3:5]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_output_is_unchanged_by_task_retries(spark, stage):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    data_dir = get_data_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents")
    assert to_multiset(
        stage(spark, docs.mapInArrow(fail_once, docs.schema), data_dir)
    ) == to_multiset(stage(spark, docs, data_dir))


@pytest.mark.parametrize("table", ["awkward", "empty"])
def test_handles_edge_case_and_empty_tables(
    request, spark, corpus_dir, tmp_path, table
):
    request.getfixturevalue(table).write.parquet(table_path(tmp_path, "documents"))
    for name in ("labels", "benchmark"):
        read_table(spark, corpus_dir, name).write.parquet(table_path(tmp_path, name))
    output_df = corpus_pipeline.run(spark, str(tmp_path))
    assert output_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert set(ids_of(output_df)) == (
        {0, 4, 5, 6, 7, None, -(2**63), 2**63 - 1} if table == "awkward" else set()
    )


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_filter_stage(divisor):
        def stage(spark, docs, data_dir):
            started_stages.append(divisor)
            should_fail = started_stages == [2, 3]
            return docs.filter(
                "raise_error('stopped') IS NULL"
                if should_fail
                else f"doc_id % {divisor} != 0"
            )

        return f"without_{divisor}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(2), make_filter_stage(3), corpus_pipeline.STAGES[-1]],
    )
    data_dir = get_data_dir("sf0.001")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.materialize_pipeline(
            Warehouse(spark, "stopped_job", str(tmp_path)), data_dir
        )
    output_df = corpus_pipeline.materialize_pipeline(
        Warehouse(spark, "resumed_job", str(tmp_path)), data_dir
    )
    assert started_stages == [2, 3, 3]
    expected_ids = Counter(
        doc_id
        for doc_id in ids_of(read_table(spark, data_dir, "documents"))
        if doc_id % 2 and doc_id % 3
    )
    assert (
        ids_of(output_df)
        == ids_of(read_tokens(spark, output_df.first().stream))
        == expected_ids
    )
