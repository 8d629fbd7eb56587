"""Table merges are idempotent, regardless of batch order or intermediate failures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, raise_error, when

from patronlens.analytics.activity import with_spend_as_double
from patronlens.jobs import merges
from patronlens.plans import incremental
from patronlens.plans.common import load_purchases_and_reviews
from patronlens.sources.batch_tables import AppendTable, KeyedTable
from patronlens.sources.dataset import Dataset
from patronlens.sources.purchase_files import read_purchase_records
from tests.helpers import assert_matches_sql, assert_same_rows, create_df

KEY_VALUE_SCHEMA = "key string, value int"


def create_failing_df(spark):
    value = when(col("id") < 7, 1).otherwise(raise_error("stopped"))
    return spark.range(8).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        table.append(create_failing_df(spark), 1)
    assert table.is_new() and table.read().isEmpty()

    for batch_id in (1, 11, 1):
        table.append(create_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
    assert_same_rows(table.read(), [("a", 1), ("a", 11)])
    assert_same_rows(table.read_batch(1), [("a", 1)])


def test_upserts_and_deletes_persist_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], changes_per_merge=2
    )
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({None: 2, "c": None}, ["a"]),
        ({"a": 3, "b": 3}, ["b", "unknown"]),
        ({}, [None]),
        ({None: 5}, ["c"]),
    ]
    expected = {}
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        deletes_df = create_df(spark, [(key,) for key in deleted_keys], "key string")
        table.upsert(
            create_df(spark, rows.items(), KEY_VALUE_SCHEMA),
            batch_id,
            removed=deletes_df,
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | rows
        assert_same_rows(table.read(), expected.items())


def test_compaction_is_deferred_until_enough_changes_accumulate(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], changes_per_merge=1
    )
    batches = [
        ({str(n): 0 for n in range(100)} | {None: 0}, [], 1),
        ({"1": 1}, ["2", "3"], 1),
        ({"1": 2, None: 2}, [], 1),
        ({"3": 3}, ["1"], 1),
        ({str(n): 4 for n in range(80, 120)}, [None], 2),
        ({"2": 5}, [], 2),
        ({}, ["3"], 2),
    ]
    expected = {}
    for batch_id, (rows, deleted_keys, snapshot_count) in enumerate(batches):
        deletes_df = create_df(spark, [(key,) for key in deleted_keys], "key string")
        table.upsert(
            create_df(spark, rows.items(), KEY_VALUE_SCHEMA),
            batch_id,
            removed=deletes_df,
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | rows
        assert_same_rows(table.read(), expected.items())
        assert (
            table.holds(batch_id)
            and len(list(tmp_path.glob("*~snapshot~*"))) == snapshot_count
        )


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, [("0", 5)], KEY_VALUE_SCHEMA), "first")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(create_failing_df(spark), "second")
    assert_same_rows(table.read(), [("0", 5)])

    table.upsert(create_df(spark, [("0", 6)], KEY_VALUE_SCHEMA), "second")
    assert_same_rows(table.read(), [("0", 6)])


def test_rejects_batch_name_with_path_or_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).holds("../*")


def test_customer_totals_merge_is_idempotent(spark, awkward_dir, tmp_path):
    purchases, classified_reviews = load_purchases_and_reviews(
        Dataset(spark, awkward_dir)
    )
    for batch_id in (1, 0, 1, 0):
        merges.merge_customer_totals(
            purchases.filter(pmod(F.hash("invoice_number"), 2) == batch_id),
            classified_reviews.filter(col("review_id") % 2 == batch_id),
            str(tmp_path),
            str(batch_id),
        )
    totals = with_spend_as_double(
        merges.customer_totals_table(spark, str(tmp_path)).read()
    )
    assert_matches_sql(totals, incremental.METRIC_INCREMENTAL_MERGE_SQL, awkward_dir)


def test_upsert_keeps_latest_review_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    reviews = Dataset(spark, awkward_dir).reviews()
    for batch_id in (2, 0, 1, 2):
        merges.upsert_reviews(
            reviews.filter(pmod(F.hash("*"), 3) == batch_id), str(tmp_path)
        )
    latest_reviews = (
        merges.latest_reviews_table(spark, str(tmp_path)).read().drop("review_str")
    )
    assert_matches_sql(latest_reviews, incremental.REVIEW_UPSERT_SQL, awkward_dir)


def test_upload_merge_is_idempotent(spark, awkward_dir, tmp_path):
    records = read_purchase_records(
        spark, Dataset(spark, awkward_dir).location("purchase_csv")
    )
    for uploads in (records.filter("file_name < 'upload_3'"), records, records):
        merges.merge_uploads(uploads, str(tmp_path))
    landing_df = (
        merges.landing_table(spark, str(tmp_path)).read().select(records.columns)
    )
    assert_matches_sql(landing_df, incremental.PURCHASE_UPLOAD_MERGE_SQL, awkward_dir)
