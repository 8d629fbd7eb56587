"""Tests for batch job reruns and failure handling. All invalid records are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException

from patronlens.jobs import refresh as refresh_job
from patronlens.jobs.metric_build import publish, stage_metric
from patronlens.jobs.purchase_load import (
    export_purchases,
    load_purchase_files,
    load_with_quarantine,
)
from patronlens.jobs.review_load import (
    load_deliveries,
    read_deliveries,
    stage_classified_reviews,
)
from patronlens.schemas import PURCHASES_SCHEMA, REVIEWS_SCHEMA
from patronlens.sources import loads
from tests.helpers import (
    assert_same_rows,
    list_files_recursive,
    create_df,
    collect_sorted_rows,
    write_files,
)
from tests.made_up_shop import line, make_review

AS_OF = datetime(2022, 2, 2, tzinfo=UTC)


@pytest.fixture
def uploads(tmp_path):
    files = {
        "valid.csv": "header\n1,A,,2,,1.5,7,\n1,A,,2,,1.5,7,\n",
        "flawed.csv": "header\n2,A,,1,,1,8,\n3,A,,six,,1,8,\ncut off",
    }
    return write_files(tmp_path / "uploads", files)


@pytest.fixture
def deliveries(tmp_path):
    return write_files(
        tmp_path / "deliveries", {"day.csv": "cid,review_str\n7,good\n7,dull\n"}
    )


def test_staging_supports_append_mode(spark, deliveries, tmp_path):
    for row_count in (2, 4):
        staged_df = stage_classified_reviews(
            spark, deliveries, str(tmp_path / "staged"), append=True
        )
        assert staged_df.count() == row_count


def test_publish_overwrites_table_and_ignores_non_parquet_files(spark, table, tmp_path):
    for name, row_count in (("old", 5), ("new", 2)):
        spark.range(row_count).write.parquet(str(tmp_path / name))
        publish(
            spark, write_files(tmp_path / name, {"notes.txt": "no rows here"}), table
        )
    assert collect_sorted_rows(spark.table(table)) == [(0,), (1,)]
    assert collect_sorted_rows(publish(spark, str(tmp_path / "new"), table)) == [
        (0,),
        (1,),
    ]


def test_refresh_publishes_only_on_success_and_can_be_rerun(
    spark, uploads, deliveries, table, tmp_path
):
    def run_refresh(review_files):
        return refresh_job.refresh(
            spark,
            purchase_files=uploads,
            review_files=review_files,
            purchase_table=f"{table}_purchases",
            staging=str(tmp_path / "staging"),
            metric_table=table,
            as_of=AS_OF,
        )

    first_result = run_refresh(deliveries)
    assert first_result.rejected_files.count() == 1
    assert_same_rows(first_result.metric, [(7, 6.0, 2, 1, AS_OF)])

    write_files(tmp_path / "uploads", {"later.csv": "header\n4,A,,1,,10,7,"})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_refresh(str(tmp_path / "nowhere"))
    assert_same_rows(spark.table(table), [(7, 6.0, 2, 1, AS_OF)])

    assert_same_rows(run_refresh(deliveries).metric, [(7, 16.0, 2, 1, AS_OF)])


def test_daily_rerun_overwrites_only_its_date_range_without_deleting_files(
    spark, table
):
    def create_reviews_df(text, *days):
        rows = [
            make_review(day, text=text, delivered=date(2021, 6, day)) for day in days
        ]
        return create_df(spark, rows, REVIEWS_SCHEMA)

    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    load_deliveries(create_reviews_df("dull", 1, 2, 3, 5), table)
    assert read_deliveries(spark, table).count() == 4
    files_before_rerun = list_files_recursive(warehouse_dir)

    load_deliveries(
        create_reviews_df("good", 1, 2, 2, 4), table, date(2021, 6, 2), date(2021, 6, 4)
    )

    assert_same_rows(
        read_deliveries(spark, table).select("review_id", "positive_review"),
        [(1, 0), (2, 1), (2, 1), (4, 1), (5, 0)],
    )
    assert files_before_rerun < list_files_recursive(warehouse_dir)
