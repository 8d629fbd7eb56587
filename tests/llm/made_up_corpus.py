"""Synthetic test documents, including edge cases."""

import random

from pyspark.sql.functions import create_map, lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "score",
        "label",
        "key",
        "row",
        "count",
        "size",
        "digest",
        "text_digest",
        "rank",
        "weight",
    ),
    *(
        "secrets",
        "tokens",
        "words",
        "keeper",
        "length",
        "shard",
        "slot",
        "_salt",
        "with.dot",
    ),
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el in or us".split()


def words(seed, count):
    """Generate pseudo-words, varied enough that different seeds share no phrase."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_phrase(seed, count):
    """Generate `count` space-separated pseudo-words."""
    return " ".join(words(seed, count))


def generate_prose(seed, line_count=4):
    """Generate text with one synthetic sentence per line."""
    return "\n".join(
        f"{generate_phrase(f'{seed}/{n}', 14).capitalize()}." for n in range(line_count)
    )


ORDINARY_TEXT = generate_prose("ordinary")
VERY_LONG_TEXT = generate_prose("very long", 6_000)
# Covers nulls in every column, texts without words, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n ", "en", None, 5),
    (4, ORDINARY_TEXT, None, "a", None),
    (4, ORDINARY_TEXT, None, "a", None),
    (5, ORDINARY_TEXT, "en", "a", 1),
    (6, generate_prose("one of two"), "en", "a", 1),
    (6, generate_prose("other of two"), "en", "a", 1),
    (None, generate_prose("nameless"), "en", "a", 1),
    (None, None, None, None, None),
    (7, VERY_LONG_TEXT, "en", "a", len(VERY_LONG_TEXT)),
    (-(2**63), "12 34 🎁\0", "en", "a", 8),
]


def create_documents_df(spark, texts):
    """Create a documents DataFrame from a list of texts (IDs from 0) or an ID-to-text dict."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(
        spark,
        [(doc_id, text, None, "a", len(text or "")) for doc_id, text in id_text_pairs],
        DOCUMENTS_SCHEMA,
    )


def create_edge_case_documents_df(spark, rows=EDGE_CASE_ROWS):
    """Create a documents DataFrame with extra columns to test for name collisions."""
    extra_columns = (
        create_map(lit("a"), lit(1)).alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return create_df(spark, rows, DOCUMENTS_SCHEMA).select("*", *extra_columns)


def get_sorted_ids(rows):
    """Return the first field of each row, sorted ascending with nulls first."""
    return sorted(
        (row[0] for row in rows), key=lambda value: (value is not None, value)
    )
