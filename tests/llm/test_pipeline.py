"""Tests for the corpus pipeline. The spam and the credential are synthetic."""

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_sorted_ids,
    create_edge_case_documents_df,
)

FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_stage_affects_only_its_target_documents(
    spark, sample_dir, corpus, tmp_path
):
    labeled_df = corpus.documents().join(corpus.training_labels("quality"), "doc_id")
    benchmark_texts = [row.text for row in corpus.benchmark().collect()]
    good_texts = sorted(
        {
            row.text
            for row in labeled_df.filter("label = 1 and n_chars > 2000").collect()
        }
    )
    good_texts = [
        text
        for text in good_texts
        if "=" not in text and not any(item in text for item in benchmark_texts)
    ]
    clean, duplicated, contaminated, with_secret = good_texts[:: len(good_texts) // 4][
        :4
    ]
    texts = [
        clean,
        "BUY!! NOW!! " * 50,
        duplicated,
        f"{duplicated} Again.",
        f"{contaminated} {benchmark_texts[0]}",
    ]
    texts.append(f"{with_secret} password=hunter2hunter2 the end.")

    documents_df, ids_by_stage = create_documents_df(spark, texts), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents_df, sample_dir).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(sorted({row.doc_id for row in documents_df.collect()}))

    assert ids_by_stage == [
        [0, 2, 3, 4, 5],
        [0, 2, 4, 5],
        [0, 2, 5],
        [0, 2, 5],
        [0, 2, 5],
    ]
    expected_texts = {
        0: clean,
        2: duplicated,
        5: f"{with_secret} password=[SECRET] the end.",
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "secrets")),
        create_documents_df(spark, expected_texts),
    )


def test_runs_end_to_end_on_sample_corpus(spark, sample_dir, corpus):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        0.7 < packed_df.filter("piece = 0").count() / corpus.documents().count() < 0.85
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    started_stages = []

    def create_filter_stage(name, condition):
        def stage(_spark, documents_df, _corpus_dir):
            started_stages.append(name)
            return documents_df.filter(condition)

        return name, stage

    def run_pipeline(corpus_name, last_condition):
        stages = [
            create_filter_stage("early", "doc_id > 0"),
            create_filter_stage("late", last_condition),
        ]
        corpus_dir = str(tmp_path / corpus_name)
        work_dir = str(tmp_path / "work [1]")
        return get_sorted_ids(
            corpus_pipeline.run(spark, corpus_dir, stages, work_dir).collect()
        )

    for name, size in (("one", 4), ("other", 6)):
        create_documents_df(spark, ["text"] * size).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline("one", assert_true(col("doc_id") < 3, "stopped midway").isNull())

    assert (
        run_pipeline("one", "doc_id != 2")
        == run_pipeline("one", "doc_id != 2")
        == [1, 3]
    )
    assert started_stages == ["early", "late", "late"]
    assert run_pipeline("other", "doc_id != 2") == [1, 3, 4, 5]


@pytest.mark.parametrize(
    ("name", "stage"), FILTER_STAGES, ids=[name for name, _ in FILTER_STAGES]
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, sample_dir, odd, name, stage
):
    result_df = stage(spark, odd, sample_dir)
    assert result_df.dtypes == odd.dtypes
    output_rows = [row[:5] for row in result_df.collect()]
    if name == "quality":
        assert set(output_rows) <= {
            row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
        }
        assert output_rows.count(EDGE_CASE_ROWS[3]) in (0, 2)
    elif name == "near_duplicates":
        assert_same_rows(output_rows, EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[6:])
    else:
        assert_same_rows(output_rows, EDGE_CASE_ROWS)


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            get_sorted_ids(
                stage(
                    spark, create_edge_case_documents_df(spark, []), sample_dir
                ).collect()
            )
            == []
        )
