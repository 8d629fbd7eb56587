"""Tests for reading and writing CSV. All malformed records are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from patronlens.jobs.purchase_load import split_valid_files
from patronlens.schemas import CSV_FILES_SCHEMA, PURCHASES_SCHEMA
from patronlens.sources.csv_files import WHOLE_FILE_LIMIT_SETTING, read_csv_records
from patronlens.sources.filesystem import Archive
from patronlens.sources.purchase_files import (
    validate_purchase_records,
    scan_purchase_records,
)
from patronlens.sources.review_files import read_review_files
from tests.helpers import assert_same_rows, create_df, session_settings, write_files
from tests.made_up_shop import line

VALID_RECORD = dict(
    zip(PURCHASES_SCHEMA.names, "1,A,mug,2,2022-01-14 09:05:00,2.55,7,Avel".split(","))
)
SMALL_SPLITS_CONF = {
    WHOLE_FILE_LIMIT_SETTING: "100",
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def record(**overrides):
    return ",".join((VALID_RECORD | overrides).values())


def create_records_df(spark, texts):
    return create_df(
        spark, list(enumerate(texts, 2)), "record_no int, record_text string"
    )


def test_invalid_record_reports_first_validation_error(spark):
    expected_reasons = {
        record(): None,
        ",,,,,,,": None,
        record(detail='""', quantity='"+5"', unit_price="-99999.9994"): None,
        record(detail='"a, ""b""\nc\\"', stock_code="🎁" * 20, unit_price=".5"): None,
        record(invoice_date="2021-03-14 02:30:00", customer_id=str(-(2**63))): None,
        "": "shape",
        ",,,,,,": "shape",
        record(country="Avel,"): "shape",
        record(country='"Av'): "shape",
        record(detail='"a"b'): "shape",
        record(invoice_number="1" * 11, quantity="six"): "invoice_number",
        record(stock_code="A" * 21): "stock_code",
        record(detail="é" * 1001): "detail",
        record(quantity='""'): "quantity",
        record(quantity="17.0"): "quantity",
        record(quantity=" 1"): "quantity",
        record(quantity="2147483648"): "quantity",
        record(invoice_date="2022-02-30 10:00:00"): "invoice_date",
        record(invoice_date="2022-01-14 24:00:00"): "invoice_date",
        record(invoice_date="2022-01-14 09:05:60"): "invoice_date",
        record(invoice_date="2022-01-14T09:05:00"): "invoice_date",
        record(unit_price="99999.9995"): "unit_price",
        record(unit_price="1e3"): "unit_price",
        record(customer_id=str(2**63)): "customer_id",
        record(country="A" * 20 + " "): "country",
    }
    validated_df = validate_purchase_records(create_records_df(spark, expected_reasons))
    assert (
        dict(validated_df.select("record_text", "reason").collect()) == expected_reasons
    )


def test_strict_parsing_preserves_empty_strings_and_rounds_half_away_from_zero(spark):
    texts = [
        record(detail='""', unit_price="1.0005"),
        record(detail="", unit_price="-1.0005"),
    ]
    assert_same_rows(
        validate_purchase_records(create_records_df(spark, texts)).select(
            "detail", "unit_price"
        ),
        [("", Decimal("1.001")), (None, Decimal("-1.001"))],
    )


def test_permissive_parsing_keeps_row_and_nulls_invalid_fields(spark):
    texts = ['12345678901,""," a",17.0,1/14/2022 9:05,"2,55",7,Avel,surplus', "9", ""]
    assert_same_rows(
        scan_purchase_records(create_records_df(spark, texts)),
        [("12345678901", None, " a", None, None, None, 7, "Avel"), ("9", *[None] * 7)],
    )


def test_parses_custom_timestamp_format(spark):
    texts = [
        record(invoice_date="3/14/2021 2:30"),
        record(invoice_date="2/30/2021 2:30"),
    ]
    validated_df = validate_purchase_records(
        create_records_df(spark, texts), "M/d/yyyy H:mm"
    )
    assert_same_rows(
        validated_df.select("invoice_date", "reason"),
        [(datetime(2021, 3, 14, 2, 30), None), (None, "invoice_date")],
    )


def test_review_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "plain.csv": 'cid,review_str\n007,"a ""fine"", good\r\nfilm"\n\n8\n"",x\\,surplus',
        "reordered.csv": '\N{BYTE ORDER MARK}review_str,channel,"cid"\r\n dull,web, 9\r\n',
        "misnamed.csv": "CID,review_str\n1,lost\n",
        "header_only.csv": "cid,review_str\n",
        "empty.csv": "",
    }
    write_files(tmp_path, files)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"cid,review_str\n2,packed\n")
    )
    assert_same_rows(
        read_review_files(spark, str(tmp_path)).select("cid", "review_str"),
        [
            ("007", 'a "fine", good\r\nfilm'),
            ("8", None),
            (None, "x\\"),
            (" 9", " dull"),
            (None, "lost"),
            ("2", "packed"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_with_multiline_fields_is_read_in_splits(spark, tmp_path, line_end):
    rng = random.Random(5)
    reviews = [
        (str(n), "x" + "".join(rng.choices('ab",\n\r é', k=n % 40))) for n in range(200)
    ]
    reviews.insert(90, ("long", "a line\n" * 400))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("cid", "review_str"), *reviews]
    )
    input_dir = write_files(
        tmp_path, {"large.csv": buffer.getvalue(), "small.csv": "cid\n1"}
    )

    with session_settings(spark, SMALL_SPLITS_CONF):
        reviews_df = read_review_files(spark, input_dir).select("cid", "review_str")
        assert_same_rows(reviews_df, [*reviews, ("1", None)])


def test_split_read_matches_whole_file_read_with_malformed_quoting(spark, tmp_path):
    rng = random.Random(6)
    malformed_files = {
        f"{n}.csv": "".join(rng.choices('aa",,\n', k=2500)) + '",\n",\nend'
        for n in range(3)
    }
    input_dir = write_files(tmp_path, malformed_files)
    expected = read_csv_records(spark, input_dir).toArrow()
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert_same_rows(read_csv_records(spark, input_dir), expected)


def test_multiline_field_spanning_multiple_splits_is_read_as_one_value(spark, tmp_path):
    long_review = "a\n" * 500_000 + "end"
    input_dir = write_files(
        tmp_path, {"long.csv": f'cid,review_str\n1,"{long_review}"\n2,short\n'}
    )
    splits_conf = {
        WHOLE_FILE_LIMIT_SETTING: "100",
        "spark.sql.files.maxPartitionBytes": "250000",
    }
    with session_settings(spark, splits_conf):
        reviews_df = read_review_files(spark, input_dir).select("cid", "review_str")
        assert_same_rows(reviews_df, [("1", long_review), ("2", "short")])


def test_unclosed_quote_is_reported_without_buffering_rest_of_file(spark, tmp_path):
    malformed_csv = f'cid\n{record()}\n1,"open\n' + f"{record()}\n" * 100
    input_dir = write_files(
        tmp_path,
        {"torn.csv": malformed_csv, "sound.csv": "cid\n" + f"{record()}\n" * 50},
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        records_df = read_csv_records(spark, input_dir)
        assert max(len(row.record_text or "") for row in records_df.collect()) == len(
            record()
        )
        purchases_df, rejected_df = split_valid_files(records_df)
        assert purchases_df.count() == 50
        assert_same_rows(rejected_df.drop("file_name"), [(1, 3, "shape")])
        for permissive_df in (
            scan_purchase_records(records_df),
            read_review_files(spark, input_dir),
        ):
            with pytest.raises(Exception, match="never closed in .*torn.csv"):
                permissive_df.collect()


def test_format_is_not_inferred_from_directory_contents(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "csv", {"a.csv": "cid\n1", "stray.parquet": "PAR1"}
    )
    assert_same_rows(read_review_files(spark, input_dir).select("cid"), [("1",)])

    files = [
        (f"{n}.csv", None, "cid\n" + f"{n}\n" * (200 if n == 0 else 1))
        for n in range(40)
    ]
    create_df(spark, files, CSV_FILES_SCHEMA).repartition(40).write.parquet(
        str(tmp_path / "archive")
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        reviews_df = read_review_files(spark, Archive(tmp_path / "archive")).select(
            "cid"
        )
        assert_same_rows(reviews_df, [("0",)] * 199 + [(str(n),) for n in range(40)])
