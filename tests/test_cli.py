"""Tests for the CLI, covering each pipeline step from raw files to the warehouse table."""

from datetime import UTC, datetime

import pytest

from patronlens.analytics.activity import with_spend_as_double
from patronlens.cli import EXIT_FILES_REJECTED, main
from patronlens.cli.commands import COMMANDS
from patronlens.jobs import merges
from patronlens.plans import get_all_plans, incremental, streams
from patronlens.streaming import totals
from tests import made_up_shop
from tests.helpers import assert_matches_sql, assert_same_rows, write_files


def test_pipeline_steps_run_individually(spark, table, tmp_path, capsys):
    # The second upload is deliberately truncated.
    files = {"a.csv": "header\n1,A,,2,12/1/2021 8:26,1.5,7,", "b.csv": "header\n2,A"}
    uploads_dir = write_files(tmp_path / "uploads", files)
    deliveries_dir = write_files(
        tmp_path / "deliveries", {"a.csv": "cid,review_str\n7,fine\n7,good"}
    )
    purchases_dir, reviews_dir, metric_dir = (
        str(tmp_path / name) for name in ("p", "r", "m")
    )

    exit_code = main(
        ["load-purchases", uploads_dir, table, "--timestamp-format", "M/d/yyyy H:mm"]
    )
    assert exit_code == EXIT_FILES_REJECTED
    assert "b.csv: record 2 has a bad shape" in capsys.readouterr().err

    assert main(["export-purchases", table, purchases_dir]) == 0
    assert (
        main(["classify-reviews", deliveries_dir, reviews_dir, "--keyword", "fine"])
        == 0
    )
    assert (
        main(
            [
                "build-metric",
                purchases_dir,
                reviews_dir,
                metric_dir,
                "--as-of",
                "2022-02-02",
            ]
        )
        == 0
    )
    assert main(["publish", metric_dir, f"{table}_metric"]) == 0
    as_of = datetime(2022, 2, 2, tzinfo=UTC)
    assert_same_rows(spark.table(f"{table}_metric"), [(7, 3.0, 2, 1, as_of)])


def test_classify_reviews_accepts_trained_model_instead_of_keyword(spark, tmp_path):
    examples = [("superb", 1), ("not good", 0)] * 20
    labeled_path = tmp_path / "judged.parquet"
    rows = [(label_id, *example, False) for label_id, example in enumerate(examples)]
    made_up_shop.write_parquet(labeled_path, "labeled_review", rows)
    deliveries_dir = write_files(
        tmp_path / "in", {"a.csv": "cid,review_str\n1,Superb\n2,not good"}
    )
    model_path = str(tmp_path / "model")
    staging_dir = str(tmp_path / "staged")

    assert main(["train-sentiment", str(labeled_path), model_path]) == 0
    assert (
        main(["classify-reviews", deliveries_dir, staging_dir, "--model", model_path])
        == 0
    )
    assert_same_rows(spark.read.parquet(staging_dir), [("1", 1), ("2", 0)])


def test_merged_and_streamed_totals_match_reference_sql(spark, awkward_dir, tmp_path):
    input_paths = [
        f"{awkward_dir}/{name}.parquet" for name in ("user_purchase", "movie_review")
    ]
    merge_dir = str(tmp_path / "merged")
    stream_dir = str(tmp_path / "streamed")

    assert main(["merge-totals", *input_paths, merge_dir, "backlog"]) == 0
    assert main(["stream-metric", *input_paths, stream_dir, "--max-files", "1"]) == 0

    merged_df = with_spend_as_double(
        merges.customer_totals_table(spark, merge_dir).read()
    )
    assert_matches_sql(merged_df, incremental.METRIC_INCREMENTAL_MERGE_SQL, awkward_dir)
    streamed_df = totals.behavior_metric_table(spark, stream_dir).read()
    assert_matches_sql(streamed_df, streams.STREAM_BEHAVIOR_METRIC_SQL, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in COMMANDS if name.startswith("stream-")]
)
def test_stream_starts_with_empty_source(spark, tmp_path, name):
    positional_args = [arg for arg in COMMANDS[name].arguments.split() if arg[0] != "-"]
    assert (
        main(
            [
                name,
                *(write_files(tmp_path / dir_name, {}) for dir_name in positional_args),
            ]
        )
        == 0
    )


def test_run_writes_plan_output_to_parquet(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "stats")
    assert main(["run", "review_stats", awkward_dir, "--output", output_dir]) == 0
    assert_same_rows(
        spark.read.parquet(output_dir),
        get_all_plans()["review_stats"](spark, awkward_dir),
    )


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in get_all_plans())
