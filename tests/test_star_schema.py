"""Test incremental batch loads into the star schema."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import date_from_unix_date, unix_date

from patronlens.jobs.star_schema import SalesStar
from patronlens.schemas import PURCHASES_SCHEMA
from patronlens.sources.batch_tables import KeyedTable
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    session_settings,
)
from tests.made_up_shop import line

MORNING = datetime(2021, 6, 1, 9)
EVENING = datetime(2021, 6, 1, 23, 59)


def test_late_arriving_lines_merge_into_facts_with_stable_surrogate_keys(
    spark, tmp_path
):
    star = SalesStar(spark, str(tmp_path))
    initial_df = create_df(
        spark, [line(7, 2, time=MORNING), line(None, None)], PURCHASES_SCHEMA
    )
    late_df = create_df(
        spark,
        [line(7, 3, time=EVENING), line(None, 1, None), line(3)],
        PURCHASES_SCHEMA,
    )
    for batch_id, purchases in (
        ("first", initial_df),
        ("late", late_df),
        ("late", late_df),
    ):
        star.load(purchases, batch_id)

    assert_same_rows(
        star.sales().drop("product_key", "stock_code", "country_key", "country"),
        [
            (date(2021, 6, 1), 1, 7, 2, 5, Decimal(5)),
            (None, 0, None, 2, 1, None),
            (None, 2, 3, 1, 1, Decimal(1)),
        ],
    )
    assert_same_rows(star.dimension("product_key").read(), [(1, "A")])


def test_load_fails_on_duplicate_surrogate_key(spark, tmp_path):
    star = SalesStar(spark, str(tmp_path))
    purchases = create_df(spark, [line(7)], PURCHASES_SCHEMA)
    star.load(purchases, "first")
    customer_dim = star.dimension("customer_key")
    customer_dim.append(create_df(spark, [(1, 8)], customer_dim.schema), "by-hand")
    with pytest.raises(ValueError, match="customer_key 1 has 2 dimension rows"):
        star.load(purchases, "second")
    assert not star.facts().holds("second")


def test_facts_for_new_day_are_written_and_read_without_shuffle(
    spark, tmp_path, monkeypatch
):
    star = SalesStar(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    plans = []

    def capture_plan_and_upsert(table, rows, batch):
        plans.append(get_physical_plan(rows))
        original_upsert(table, rows, batch)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for day in (1, 2):
            purchases = create_df(
                spark, [line(7, time=datetime(2021, 6, day))] * 2, PURCHASES_SCHEMA
            )
            star.load(purchases, f"june-{day}")
        plans.append(get_physical_plan(star.facts().read()))
    assert ["Exchange" in plan for plan in plans] == [False] * 3
    line_counts = star.facts().read().select("sale_date", "line_count")
    assert_same_rows(line_counts, [(date(2021, 6, 1), 2), (date(2021, 6, 2), 2)])


@pytest.mark.parametrize("changes_per_merge", [2, 20])
def test_date_keyed_table_returns_latest_row_per_key(
    spark, tmp_path, changes_per_merge
):
    def create_dated_df(rows, columns_ddl):
        df = create_df(spark, rows, f"day int, {columns_ddl}")
        return df.withColumn("day", date_from_unix_date("day"))

    schema = "day date, shop int, units int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["day", "shop"], changes_per_merge, day="day"
    )
    beyond_year_9999 = 4_000_000
    batches = [
        ([(day, 1) for day in (*range(200), None, beyond_year_9999)], []),
        ([(day, 1) for day in range(185, 215)], [(0, 1), (214, 1), (300, 1)]),
        ([(200, 1), (201, None), (beyond_year_9999, 1)], [(202, 1)]),
        ([], []),
        ([(None, 1), (None, None), (201, None), (0, 1)], [(203, 1)]),
    ]
    expected = {}
    for batch_id, (upserted_keys, deleted_keys) in enumerate(batches):
        upserts_df = create_dated_df(
            [(*key, batch_id) for key in upserted_keys], "shop int, units int"
        )
        table.upsert(upserts_df, batch_id, create_dated_df(deleted_keys, "shop int"))
        expected = {
            key: units for key, units in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, batch_id)
        stored_df = table.read().withColumn("day", unix_date("day"))
        assert_same_rows(stored_df, [(*key, units) for key, units in expected.items()])
