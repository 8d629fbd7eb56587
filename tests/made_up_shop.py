"""Synthetic test tables, including deliberately malformed CSV records."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
DAY = pa.date32()
INT = pa.int32()
LONG = pa.int64()

COLUMNS = {
    "user_purchase": {
        "invoice_number": TEXT,
        "stock_code": TEXT,
        "detail": TEXT,
        "quantity": INT,
        "invoice_date": TIME,
        "unit_price": pa.decimal128(8, 3),
        "customer_id": LONG,
        "country": TEXT,
    },
    "movie_review": {
        "review_id": LONG,
        "cid": TEXT,
        "review_str": TEXT,
        "review_time": TIME,
        "delivery_date": DAY,
    },
    "purchase_csv": {
        "record_id": LONG,
        "file_name": TEXT,
        "record_no": INT,
        "record_text": TEXT,
    },
    "review_csv": {"file_name": TEXT, "delivery_date": DAY, "file_text": TEXT},
    "labeled_review": {
        "label_id": LONG,
        "review_str": TEXT,
        "sentiment": INT,
        "holdout": pa.bool_(),
    },
    "stop_words": {"word": TEXT},
    "review_keywords": {"keyword": TEXT, "weight": INT},
}

CUSTOMERS = [7] * 12 + [-1, 0, 2**63 - 1, -(2**63), *range(10, 30)]
CIDS = ["7"] * 8 + [
    *(
        "007",
        " 7",
        "+7",
        "7\n",
        "\t11 ",
        "7.0",
        "",
        "guest",
        "-1",
        "-0",
        "٧",
        "\xa07",
        "9" * 25,
    ),
    *map(str, [2**63 - 1, 2**63, *range(20, 36)]),
]
PRODUCTS = ["A"] * 6 + ["a", "", " A", "é", "Ａ", "🎁", *"BCDEFGHIJKLM"]
DETAILS = [
    "mug",
    "mug",
    "Mug",
    "",
    " ",
    "NULL",
    "\\N",
    'lamp, 12"',
    "a\nb",
    "a\r\nb",
    "c\\",
    "🎁",
]
QUANTITIES = [1, 1, 2, 3, 12, 400, 0, -1, -2, -400]
PRICES = ["2.550"] * 5 + [
    "0.255",
    "25.500",
    "25.499",
    "0.001",
    "0.000",
    "-5.000",
    "99999.999",
]
COUNTRIES = ["Avel", "Avel", "AVEL", "Avel ", "", "Fjør, Rep. of"]
WORDS = [
    *(
        "good",
        "GOOD",
        "not",
        "no",
        "wasn't",
        "never",
        "very",
        "the",
        "Movie",
        "dull",
        "dull",
    ),
    *(
        "goodness",
        "good_movie",
        "good2",
        "feel-good",
        "goodé",
        "<br />",
        "naïve",
        "plot",
        "plot",
    ),
    *(
        "good\N{KELVIN SIGN}",
        "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}good",
        '"',
        ",",
        "\n",
        "\\",
    ),
]
# Batch and training cutoffs, and the hours that daylight saving time skips and repeats.
BASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 0),
    datetime(2021, 7, 1),
    datetime(2021, 10, 1),
    datetime(2021, 11, 1),
    datetime(2021, 11, 7, 1, 0),
    datetime(2021, 12, 1),
]
# Offsets at and near session and range boundaries.
TIME_OFFSETS = [
    timedelta(minutes=m) for m in (0, 0, 1, 30, 31, 60, 61, 90, 29 * 1440, 30 * 1440)
]
BAD_FIELDS = [
    *(
        "",
        '""',
        "17.0",
        "six",
        " 1",
        "1e3",
        "+5",
        "2147483648",
        "9" * 20,
        '"2,55"',
        "1.0005",
    ),
    *(
        "-99999.9995",
        "99999.9994",
        "2022-02-30 10:00:00",
        "1/14/2022 9:05",
        "x" * 1001,
        "a,b",
    ),
]


def line(
    customer_id=1,
    quantity=1,
    price="1",
    *,
    time=None,
    product="A",
    invoice="1",
    detail=None,
):
    """Build a purchase line item row, using defaults for unspecified fields."""
    unit_price = None if price is None else Decimal(price)
    return (invoice, product, detail, quantity, time, unit_price, customer_id, "Avel")


def make_review(
    review_id=1, cid="1", text="good", *, time=None, delivered=date(2021, 6, 1)
):
    """Build a review row, using defaults for unspecified fields."""
    return (review_id, cid, text, time, delivered)


def write(output_dir, tables):
    """Write every table to `output_dir` as Parquet; tables not provided are written empty."""
    for name in COLUMNS:
        write_parquet(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_parquet(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    columns = COLUMNS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns.items())), path)


def generate_edge_case_tables(seed=1):
    """Generate rows for every table from a small set of edge-case values so ties are common."""
    rng = random.Random(seed)
    purchases = [_random_purchase(rng) for _ in range(900)]
    purchases += rng.choices(purchases, k=100)
    purchases += [
        _make_boundary_purchase(quantity) for quantity in (2**31 - 1, -(2**31))
    ]
    reviews = [_random_review(rng) for _ in range(400)]
    reviews += rng.choices(reviews, k=60)
    return {
        "user_purchase": purchases,
        "movie_review": reviews,
        "purchase_csv": _generate_purchase_records(rng),
        "review_csv": [
            _generate_review_file(rng, file_index) for file_index in range(16)
        ],
        "labeled_review": [
            (
                n,
                _random_text(rng),
                _random_choice_or_null(rng, [0, 1]),
                rng.random() < 0.25,
            )
            for n in range(200)
        ],
        "stop_words": [("the",), ("The",), ("MOVIE",), ("no",), ("wasn't",)],
        "review_keywords": [
            *(
                ("Good", 2),
                ("good", 1),
                ("dull", -2),
                ("DULL", None),
                ("no", -1),
                ("very", 0),
            ),
            *(
                ("feel-good", 3),
                (" plot", 2),
                ("NAÏVE", 1),
                ("br", None),
                ("unused", 4),
            ),
        ],
    }


def _random_choice_or_null(rng, values):
    return None if rng.random() < 0.08 else rng.choice(values)


def _random_timestamp(rng):
    return _random_choice_or_null(
        rng,
        [rng.choice(BASE_TIMESTAMPS) + rng.choice([-1, 1]) * rng.choice(TIME_OFFSETS)],
    )


def _random_text(rng):
    return _random_choice_or_null(
        rng, [" ".join(rng.choices(WORDS, k=rng.randrange(12)))]
    )


def _random_purchase(rng):
    return (
        _random_choice_or_null(rng, ["hot"] * 30 + ["", *map(str, range(70))]),
        _random_choice_or_null(rng, PRODUCTS),
        _random_choice_or_null(rng, DETAILS),
        _random_choice_or_null(rng, QUANTITIES),
        _random_timestamp(rng),
        _random_choice_or_null(rng, [Decimal(rng.choice(PRICES))]),
        _random_choice_or_null(rng, CUSTOMERS),
        _random_choice_or_null(rng, COUNTRIES),
    )


def _make_boundary_purchase(quantity):
    timestamp = datetime(2021, 12, 31, 23, 59, 59, 999_999)
    return (
        "x" * 10,
        "🎁" * 20,
        "é" * 1000,
        quantity,
        timestamp,
        Decimal("99999.999"),
        quantity,
        None,
    )


def _random_review(rng):
    delivery_date = rng.choice(BASE_TIMESTAMPS).date() + timedelta(
        days=rng.randrange(-1, 3)
    )
    return (
        rng.randrange(150),
        _random_choice_or_null(rng, CIDS),
        _random_text(rng),
        _random_timestamp(rng),
        delivery_date,
    )


def _format_csv_field(value):
    text = "" if value is None else str(value)
    needs_quotes = value == "" or any(character in text for character in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_purchase_records(rng):
    base_rows = [
        [_format_csv_field(value) for value in _random_purchase(rng)] for _ in range(40)
    ]
    records = []
    for file_index in range(12):
        texts = ["any,header"]
        for _ in range(0 if file_index == 5 else rng.randrange(20, 120)):
            fields = list(rng.choice(base_rows))
            if file_index % 3 == 0 and rng.random() < 0.7:
                fields[rng.randrange(8)] = rng.choice(BAD_FIELDS)
                fields = fields[: rng.choice([8] * 8 + [7, 0])]
            texts.append(",".join(fields))
        records += [
            (f"upload_{file_index}.csv", record_no, text)
            for record_no, text in enumerate(texts, 1)
        ]
    rng.shuffle(records)
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_review_file(rng, file_index):
    headers = [
        ["cid", "review_str"],
        ["review_str", "channel", "cid"],
        ["CID", "review_str"],
    ]
    header = headers[file_index % 3]
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    if file_index > 0:
        writer.writerow(header)
    for _ in range(max(file_index - 1, 0) * 3):
        row = [
            _random_choice_or_null(rng, CIDS) if name == "cid" else _random_text(rng)
            for name in header
        ]
        writer.writerow(rng.choice([row, row, row, row[:1], [*row, "surplus"], []]))
    file_text = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
    return (f"reviews_{file_index}.csv", date(2022, 1, 1 + file_index), file_text)
