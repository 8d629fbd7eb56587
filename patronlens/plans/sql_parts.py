"""Shared SQL expressions and CTEs used to build the SQL equivalent of each plan."""

from patronlens.plans.common import RUN_TIMESTAMP

# DuckDB lowercases the dotted capital I (code point 304) without its combining dot.
TOKENS_EXPR = (
    "regexp_extract_all(lower(replace(review_str, chr(304), 'i ')), '[a-z0-9_]+')"
)

POSITIVE_REVIEW_EXPR = f"coalesce(list_contains({TOKENS_EXPR}, 'good'), false)::INT"

CUSTOMER_ID_EXPR = "try_cast(regexp_extract(cid, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)"

AMOUNT_EXPR = "quantity * unit_price::DECIMAL(28, 3)"

IS_CURRENT_VERSION_EXPR = """1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY delivery_date DESC, review_str DESC NULLS LAST, cid DESC NULLS LAST
)"""

STOP_WORDS_SUBQUERY = "(SELECT lower(word) FROM stop_words)"

PURCHASE_COLUMNS = """
    invoice_number, stock_code, detail, quantity, invoice_date,
    unit_price::DOUBLE AS unit_price, customer_id, country"""

LINES_CTE = f"lines AS (SELECT *, {AMOUNT_EXPR} AS amount FROM user_purchase)"

REVIEWS_CTE = f"""
reviews AS (
    SELECT *, {TOKENS_EXPR} AS tokens, {POSITIVE_REVIEW_EXPR} AS positive_review, {CUSTOMER_ID_EXPR} AS customer_id
    FROM movie_review
)"""

REVIEWERS_CTE = f"""{REVIEWS_CTE},
reviewers AS (
    SELECT customer_id, count(*) AS review_count, sum(positive_review)::BIGINT AS review_score
    FROM reviews WHERE customer_id IS NOT NULL GROUP BY ALL
)"""

EVENTS_CTE = f"""{LINES_CTE}, {REVIEWS_CTE},
events AS (
    SELECT * FROM (
        SELECT customer_id, invoice_date AS occurred_at, invoice_date::DATE AS known_on, amount,
               1 AS line, NULL::INT AS review, NULL::INT AS positive
        FROM lines
        UNION ALL
        SELECT customer_id, review_time, delivery_date, NULL, NULL, 1, positive_review FROM reviews
    ) WHERE customer_id IS NOT NULL
)"""

EVENT_AGGREGATES = """
    sum(amount)::DOUBLE AS amount_spent, sum(review)::BIGINT AS review_count,
    sum(positive)::BIGINT AS review_score"""

_QUOTED_FIELD_REGEX = '"(?:[^"]|"")*"'

_FIELD_TEXTS_EXPR = f"""
    list_transform(
        regexp_extract_all(record_text || ',', '((?:{_QUOTED_FIELD_REGEX})?[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
    )"""

PURCHASE_RECORDS_CTE = rf"""
split_records AS (SELECT *, {_FIELD_TEXTS_EXPR} AS f FROM purchase_csv WHERE record_no <> 1),
typed_records AS (
    SELECT *, f[1] AS invoice_number, f[2] AS stock_code, f[3] AS detail, f[8] AS country,
        CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS INT) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND f[5] NOT LIKE '0000%'
             THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_date,
        CASE WHEN regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)')
             THEN try_cast(try_cast(f[6] AS DECIMAL(18, 3)) AS DECIMAL(8, 3)) END AS unit_price,
        CASE WHEN regexp_full_match(f[7], '[+-]?\d+')
             THEN try_cast(f[7] AS BIGINT) END AS customer_id
    FROM split_records
),
checked_records AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(record_text || ',', '(({_QUOTED_FIELD_REGEX}|[^",\r\n]*),){{8}}')
            THEN 'shape'
        WHEN length(invoice_number) > 10 THEN 'invoice_number'
        WHEN length(stock_code) > 20 THEN 'stock_code'
        WHEN length(detail) > 1000 THEN 'detail'
        WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
        WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
        WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
        WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
        WHEN length(country) > 20 THEN 'country'
    END AS reason
    FROM typed_records
),
accepted_records AS (
    SELECT * FROM checked_records QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
)"""

_FIELD_REGEX = rf"(?:{_QUOTED_FIELD_REGEX})?[^,\n]*"

VENDOR_REVIEWS_CTE = rf"""
vendor_files AS (
    SELECT file_name, delivery_date, list_transform(
        list_filter(
            list_transform(
                regexp_extract_all(file_text || chr(10), '({_FIELD_REGEX}(?:,{_FIELD_REGEX})*)\n', 1),
                lambda line: regexp_replace(line, '\r$', '')
            ),
            lambda line: line <> ''
        ),
        lambda record_text: {_FIELD_TEXTS_EXPR}
    ) AS records
    FROM review_csv
),
vendor_reviews AS (
    SELECT file_name, delivery_date,
           nullif(fields[list_position(header, 'cid')], '') AS cid,
           nullif(fields[list_position(header, 'review_str')], '') AS review_str
    FROM (
        SELECT file_name, delivery_date, records[1] AS header, unnest(records[2:]) AS fields
        FROM vendor_files
    )
)"""

TIMESTAMPED_METRIC_QUERY = f"""
SELECT customer_id, amount_spent::DOUBLE AS amount_spent, review_count, review_score,
       TIMESTAMP '{RUN_TIMESTAMP:%Y-%m-%d %H:%M:%S}' AS insert_date
FROM metric
"""


def build_metric_ctes(purchases_table: str, reviews_table: str) -> str:
    """Build the `spend`, `stats` and `metric` CTEs over the given purchase and review tables."""
    return f"""
spend AS (SELECT customer_id, sum({AMOUNT_EXPR}) AS amount_spent FROM {purchases_table} GROUP BY ALL),
stats AS (
    SELECT cid, count(cid) AS review_count, sum({POSITIVE_REVIEW_EXPR})::BIGINT AS review_score
    FROM {reviews_table} GROUP BY cid
),
metric AS (SELECT * FROM spend FULL JOIN stats ON customer_id = {CUSTOMER_ID_EXPR})"""
