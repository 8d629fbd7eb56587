"""Streaming jobs reach the same table in any order of arrival, across restarts and replays."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from patronlens.plans import get_reference_sql, streams
from patronlens.sources.batch_tables import AppendTable, KeyedTable
from patronlens.sources.csv_files import WHOLE_FILE_LIMIT_SETTING
from patronlens.sources.filesystem import Archive
from patronlens.streaming import ingest, sources
from tests import made_up_shop
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    write_files,
)

PLANS = [
    streams.stream_classify_reviews,
    streams.stream_purchase_load,
    streams.stream_review_resends,
    streams.stream_behavior_metric,
    streams.stream_daily_revenue,
    streams.stream_sentiment_windows,
    streams.stream_reviews_after_purchase,
    streams.stream_customer_sessions,
    streams.stream_spend_milestones,
]
# The share of the shuffled rows that has arrived after each delivery.
DELIVERY_RANGES = [(0, 0.3), (0.3, 0.97), (0.97, 1)]


@pytest.fixture
def stored(tmp_path, monkeypatch):
    """Make every run of a plan use the same tables, so that it resumes the run before it."""
    folder = tmp_path / "stored"
    monkeypatch.setattr(streams, "new_folder", lambda _, label: str(folder / label))
    return folder


def write_delivery(folder, start, end):
    for name, rows in made_up_shop.generate_edge_case_tables().items():
        random.Random(2).shuffle(rows)
        part = rows[int(start * len(rows)) : int(end * len(rows))]
        made_up_shop.write_parquet(
            folder / f"{name}.parquet" / f"{start}.parquet", name, part
        )
    return str(folder)


def simulate_crash_before_commit(stored):
    """Leave things as a crash between the table's write and Spark's commit would."""
    [commits] = stored.glob("*/_checkpoint/commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink()


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_late_rows_restarts_and_a_replay_change_nothing(spark, tmp_path, stored, plan):
    for number, shares in enumerate(DELIVERY_RANGES):
        arrived = write_delivery(tmp_path / "arrived", *shares)
        result = plan(spark, arrived)
        if number == 1:
            simulate_crash_before_commit(stored)
    assert_matches_sql(result, get_reference_sql(plan), arrived)


@pytest.mark.parametrize(
    "plan",
    [streams.stream_reviews_after_purchase, streams.stream_spend_milestones],
    ids=lambda plan: plan.__name__,
)
def test_a_crash_between_a_jobs_log_and_its_table_is_repaired(
    spark, tmp_path, stored, monkeypatch, plan
):
    def crash(*_arguments, **_options):
        raise OSError("stopped")

    plan(spark, write_delivery(tmp_path / "arrived", 0, 0.5))
    arrived = write_delivery(tmp_path / "arrived", 0.5, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", crash)
        plan(spark, arrived)
    assert_matches_sql(plan(spark, arrived), get_reference_sql(plan), arrived)


def test_a_late_line_moves_or_withdraws_only_the_milestones_after_it(
    spark, tmp_path, stored
):
    def milestones_after(*days_and_amounts):
        lines = [
            made_up_shop.line(7, n, time=datetime(2021, 6, d))
            for d, n in days_and_amounts
        ]
        path = tmp_path / "user_purchase.parquet" / f"{days_and_amounts[0][0]}.parquet"
        made_up_shop.write_parquet(path, "user_purchase", lines)
        rows = streams.stream_spend_milestones(spark, str(tmp_path)).collect()
        return {row.milestone: (row.reached_at.day, row.amount_spent) for row in rows}

    assert milestones_after((1, 1500), (20, 9000)) == {
        1000: (1, 1500),
        10_000: (20, 10_500),
    }
    assert milestones_after((10, -600)) == {1000: (1, 1500)}
    assert milestones_after((15, 9100)) == {1000: (1, 1500), 10_000: (15, 10_000)}


def test_a_crash_between_quarantine_and_table_doubles_neither(
    spark, tmp_path, monkeypatch
):
    # The last record is cut off on purpose.
    uploads = write_files(tmp_path / "in", {"a.csv": "header\n1,A,,2,,1.5,7,\n2,A"})
    loaded = str(tmp_path / "loaded")
    quarantine = str(tmp_path / "quarantine")
    append = AppendTable.append

    def crash_at_the_table(table, rows, batch):
        if table.location == loaded:
            raise OSError("stopped")
        append(table, rows, batch)

    def run():
        records = sources.stream_csv_records(spark, uploads)
        ingest.start_purchase_load(records, loaded, quarantine).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AppendTable, "append", crash_at_the_table)
        run()
    run()
    [kept] = ingest.loaded_purchases_table(spark, loaded).read().collect()
    assert kept.file_name.endswith("/a.csv") and (kept.record_no, kept.quantity) == (
        2,
        2,
    )
    set_aside = ingest.quarantine_table(spark, quarantine).read()
    assert_same_rows(set_aside.select("record_text", "reason"), [("2,A", "shape")])


def test_a_running_query_picks_up_csv_files_as_they_arrive(spark, tmp_path):
    inbox = write_files(tmp_path / "in", {})
    location = str(tmp_path / "labels")
    files = sources.stream_csv_files(spark, inbox, max_files=1)
    query = ingest.start_review_classification(
        files, location, interval="100 milliseconds"
    )
    try:
        for name, text in {
            "a": "cid,review_str\n1,good",
            "b": "review_str,cid\ndull,2",
        }.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(tmp_path / "in" / f"{name}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    labels = ingest.review_labels_table(spark, location).read()
    assert_same_rows(labels.select("cid", "positive_review"), [("1", 1), ("2", 0)])


def test_a_large_arriving_file_is_read_in_splits_whatever_its_name(spark, tmp_path):
    files = {
        "day [1] 100%.csv": "cid,review_str\n" + '1,"so\ngood"\n' * 500,
        "b.csv": "cid\n2",
    }
    inbox = write_files(tmp_path / "in", files)
    location = str(tmp_path / "labels")
    splits = {
        WHOLE_FILE_LIMIT_SETTING: "100",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with session_settings(spark, splits):
        stream = sources.stream_csv_files(spark, inbox)
        ingest.start_review_classification(stream, location).awaitTermination()
    labels = ingest.review_labels_table(spark, location).read()
    assert_same_rows(
        labels.groupBy("cid", "positive_review").count(), [("1", 1, 500), ("2", 0, 1)]
    )


def test_an_archive_can_be_streamed_while_its_folder_is_still_empty(spark, tmp_path):
    inbox = write_files(tmp_path / "in", {})
    location = str(tmp_path / "labels")
    stream = sources.stream_csv_files(spark, Archive(inbox))
    delivery = [("a.csv", None, "cid,review_str\n1,good")]
    made_up_shop.write_parquet(
        tmp_path / "in" / "first.parquet", "review_csv", delivery
    )
    ingest.start_review_classification(stream, location).awaitTermination()
    assert_same_rows(
        ingest.review_labels_table(spark, location).read(), [("a.csv", None, "1", 1)]
    )


def test_a_missing_input_is_an_error_rather_than_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        sources.stream_purchases(spark, str(tmp_path / "user_purchase.parquet"))
