"""Tests for line- and passage-level deduplication."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from patronlens.llm.repeats import remove_duplicate_spans
from patronlens.llm.text_units import TextUnitConfig
from patronlens.workspace import materialize, get_checkpoint_dir
from tests.helpers import (
    assert_same_rows,
    list_files_recursive,
    get_physical_plan,
    session_settings,
)
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    create_documents_df,
    create_edge_case_documents_df,
    generate_phrase,
    generate_prose,
)

A, B, C = (generate_phrase(seed, 6) for seed in "abc")


def get_cleaned_texts(spark, texts, *args, **kwargs):
    rows = sorted(
        remove_duplicate_spans(
            create_documents_df(spark, texts), *args, **kwargs
        ).collect()
    )
    assert_removed_spans_consistent(dict(enumerate(texts)), rows)
    return [row.text for row in rows]


def assert_removed_spans_consistent(original_texts, rows):
    for row in rows:
        original = original_texts[row.doc_id]
        offsets = [
            0,
            *(offset for span in row.removed for offset in span),
            len(original),
        ]
        assert offsets == sorted(offsets)
        assert (
            "".join(
                original[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            == row.text
        )
        assert row.removed_chars == len(original) - len(row.text)


def find_lines_repeated_by_chance(texts):
    lines = [tuple(line.split()) for text in texts for line in text.split("\n")]
    word_counts = Counter(word for line in lines for word in line)
    short_line_counts = Counter(
        line for line in lines if len(line) < 4 and len("".join(line)) < 20
    )
    length_counts = Counter(map(len, short_line_counts.elements()))

    def is_explained_by_chance(line, repeats):
        word_rates = (
            4 * (word_counts[word] - repeats * line.count(word)) / word_counts.total()
            for word in line
        )
        mean = length_counts[len(line)] * math.prod(word_rates)
        tail_bound = (
            math.exp(repeats - mean) * (mean / repeats) ** repeats
            if repeats > mean
            else 1
        )
        return tail_bound > 0.05 / short_line_counts.total()

    return {
        " ".join(line)
        for line, count in short_line_counts.items()
        if is_explained_by_chance(line, count - 1)
    }


def test_keeps_first_occurrence_ignoring_case_and_punctuation(spark):
    texts = [f"🎁 é\n{A}\nok\n{B}\n{A}", f"  {A.upper()}!\r\nok\n{C}"]
    texts.append(f"{B.replace(' ', ' | ')}\n{C}")
    assert get_cleaned_texts(spark, texts) == [f"🎁 é\n{A}\nok\n{B}\n", f"ok\n{C}", ""]


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(1)
    line_pool = [generate_phrase(n, rng.randint(1, 9)) for n in range(900)]
    texts = [
        "\n".join(rng.choices([*line_pool, *[A] * 400], k=rng.randint(1, 8)))
        for _ in range(300)
    ]

    seen = set()
    expected = []
    exempt_lines = find_lines_repeated_by_chance(texts)
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if line in exempt_lines or line not in seen:
                expected[-1].append(line)
            seen.add(line)
    assert [
        t.splitlines()
        for t in get_cleaned_texts(spark, texts, TextUnitConfig(passage_words=None))
    ] == expected


def test_removes_short_boilerplate_but_keeps_lines_repeated_by_chance(spark):
    # The footer is synthetic.
    footer = "All rights reserved.\nRead more\nAdvertisement\n版权所有\n* * *"
    bodies = [
        f"{generate_prose(n).replace(' ', ' the ')}\n{'The.' if n % 2 else n}\n"
        for n in range(40)
    ]
    bodies[7] += "---\n"
    assert get_cleaned_texts(spark, [body + footer for body in bodies]) == [
        bodies[0] + footer,
        *bodies[1:],
    ]


def test_removes_long_line_without_spaces_on_second_occurrence(spark):
    # The copyright notice is synthetic.
    notice = "本网站的所有内容未经书面许可不得以任何形式转载或复制。"
    assert get_cleaned_texts(spark, [f"{notice}\n{A}", f"{notice}\n{B}"]) == [
        f"{notice}\n{A}",
        B,
    ]


def test_removes_duplicate_passage_within_line(spark):
    passages = [generate_phrase(f"passage {n}", 50) for n in range(40)]
    originals = [
        f"{generate_phrase(n, 30)} {passage} {generate_phrase(-n - 1, 9)}"
        for n, passage in enumerate(passages)
    ]
    duplicates = [f"left {passage} right" for passage in passages]
    cleaned_texts = get_cleaned_texts(spark, originals + duplicates)
    assert cleaned_texts[:40] == originals
    assert cleaned_texts[40:] == ["left  right"] * 40


def test_removes_entire_passage_when_ends_match_different_documents(spark):
    rng = random.Random(2)
    source_words = generate_phrase("source", 1500).split()
    passage = generate_phrase("own", 66)
    texts = [f"one {passage} two {passage.upper().replace(' ', ' - ')} three"]
    for n in range(60):
        excerpt = source_words[rng.randrange(1400) :][: rng.randint(50, 100)]
        texts.append(f"before{n} {' '.join(excerpt)} after{n}")

    def find_duplicate_positions(window_size):
        seen, duplicate_positions = set(), set()
        for doc_id, text in enumerate(texts):
            word_matches = list(re.finditer(r"\w+", text.lower()))
            for window in zip(
                *(word_matches[offset:] for offset in range(window_size))
            ):
                if (ngram := tuple(word[0] for word in window)) in seen:
                    duplicate_positions |= {(doc_id, word.start()) for word in window}
                seen.add(ngram)
        return duplicate_positions

    rows = remove_duplicate_spans(create_documents_df(spark, texts)).collect()
    assert_removed_spans_consistent(dict(enumerate(texts)), rows)
    removed_positions = {
        (row.doc_id, word.start())
        for row in rows
        for start, end in row.removed
        for word in re.compile(r"\w+").finditer(texts[row.doc_id], start, end)
    }
    assert (
        find_duplicate_positions(50)
        <= removed_positions
        <= find_duplicate_positions(34)
    )


def test_span_extension_cleans_up_intermediate_checkpoints(spark):
    passages = [generate_phrase(f"passage {n}", 60) for n in range(500)]
    texts = [
        f"{generate_phrase(n, 20)} {passage} {generate_phrase(-n - 1, 20)}"
        for n, passage in enumerate(passages * 2)
    ]
    files_before = list_files_recursive(get_checkpoint_dir(spark))
    result_df = remove_duplicate_spans(create_documents_df(spark, texts))
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in list_files_recursive(get_checkpoint_dir(spark)) - files_before
    )
    assert checkpoint_bytes < 2 * sum(map(len, texts))
    removed_chars = [row.removed_chars for row in sorted(result_df.collect())]
    assert removed_chars == [0] * len(passages) + list(map(len, passages))


@pytest.fixture
def steps(spark, monkeypatch, nothing_broadcast):
    """Deduplicate 100 passages and return the physical plan and DataFrame of each materialized step."""
    recorded_steps = []

    def materialize_and_record(df):
        recorded_steps.append((get_physical_plan(df), materialize(df)))
        return recorded_steps[-1][1]

    monkeypatch.setattr("patronlens.llm.repeats.materialize", materialize_and_record)
    texts = [
        f"left{n} {generate_phrase(f'passage {n % 100}', 60)} right{n}"
        for n in range(200)
    ]
    assert get_cleaned_texts(spark, texts) == texts[:100] + [
        f"left{n}  right{n}" for n in range(100, 200)
    ]
    return recorded_steps


def test_shuffles_units_once_and_merges_each_passage_into_one_span(steps):
    scans = [
        scan
        for plan, _ in steps
        for scan in re.findall(r"ReadSchema: (.*low:.*)", plan)
    ]
    assert ["first_word" in scan for scan in scans] == [True, False]
    _, spans_df = steps[-1]
    assert [len(row.cuts) for row in spans_df.collect()] == [1] * 100


@pytest.mark.parametrize(
    "partitions", ["1", "32"], ids=["no digest is hot", "most are hot"]
)
def test_passage_removal_in_edge_case_rows_is_unaffected_by_hot_keys(spark, partitions):
    passage = generate_phrase("passage", 60)
    cases = [
        *[(1, f"a {passage} b", f"a {passage} b")] * 2,
        *[(None, f"c {passage} d", "c  d")] * 2,
        (2, f"a {passage} b", ""),
        (3, f"e {passage} f", "e  f"),
        (3, f"a {passage} g", " g"),
        (4, None, None),
        (5, "", ""),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text, _ in cases]
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = remove_duplicate_spans(
            create_edge_case_documents_df(spark, rows)
        ).select("doc_id", "text")
        assert_same_rows(
            result_df, [(doc_id, expected_text) for doc_id, _, expected_text in cases]
        )


def test_periodic_text_produces_few_extensions():
    # The spam is synthetic.
    texts = pa.array(["buy it now " * 2000])
    runs = [
        unit
        for unit in TextUnitConfig().of(texts)[0].as_py()
        if unit["end"] - unit["start"] < 200
    ]
    anchors = pa.array([[run | {"left": True, "right": True} for run in runs]])
    assert len(runs) > 1900
    assert len(TextUnitConfig().extensions(texts, anchors)[0]) < 1000


def test_supports_paragraph_units_and_custom_rank(spark):
    texts = [f"{A}\n{B}\n\n{C}", f"{A} {B}\n \n{A}\n{C}"]
    latest_first = -col("doc_id")
    assert get_cleaned_texts(
        spark, texts, TextUnitConfig(paragraphs=True), rank=latest_first
    ) == [f"\n{C}", texts[1]]


def test_breaks_rank_ties_by_lowest_doc_id(spark):
    sources = {1: None, 2: "web", None: "books", 4: "books", 3: "books"}
    rows = [(doc_id, A, None, source, None) for doc_id, source in sources.items()]
    result_df = remove_duplicate_spans(
        create_edge_case_documents_df(spark, rows), rank="source"
    ).select("doc_id", "text")
    assert_same_rows(
        result_df, [(doc_id, A if doc_id == 3 else "") for doc_id in sources]
    )


def test_deduplicates_edge_case_texts_by_rank(spark):
    duplicate_rows = [
        (None, EDGE_CASE_ROWS[3][1], None, None, None),
        (8, VERY_LONG_TEXT, None, None, None),
    ]
    result_df = remove_duplicate_spans(
        create_edge_case_documents_df(spark, [*EDGE_CASE_ROWS, *duplicate_rows])
    ).select("doc_id", "text")
    expected_rows = [
        (doc_id, "" if doc_id == 5 else text) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, [*expected_rows, (None, ""), (8, "")])


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_spans(no_documents).isEmpty()
