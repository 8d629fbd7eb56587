"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline

from patronlens.llm import randomness
from patronlens.llm.expressions import running_totals
from patronlens.llm.secret_scan import redact_spans, with_secret_spans
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    create_documents_df,
    get_sorted_ids,
    words,
)

RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def known_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    rows = sorted(
        with_secret_spans(create_documents_df(spark, texts))
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, spans)) for _, spans in rows]


def keys(encoding, length, count):
    rng = random.Random(f"{encoding}/{length}")
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for _ in range(count)
    ]


def create_tokens_df(spark, tokens):
    return create_df(spark, [(token,) for token in tokens], "token string")


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
    ]
    fragments += [
        '"',
        "'",
        " ",
        "\n",
        "🎁",
        "é",
        "AKIA",
        "AKIA12345678",
        "0123abcd" * 2,
    ]
    fragments += ["abc", "=", "X"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "token=token = abcdefghij",
        "token=1234567 token=12345678",
        "a" * 31,
        "a" * 32,
    ]
    texts += [f"{VERY_LONG_TEXT} secret:12345678", "🎁 passwd=abcdefgh\n" * 3000]
    detected_spans = [
        [span for span in spans if span[0] in RULES]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert detected_spans == list(map(known_spans, texts))
    assert all(
        count > 10
        for count in Counter(
            span[0] for spans in detected_spans for span in spans
        ).values()
    )


def test_detects_random_tokens_but_not_long_words(spark):
    secrets = (
        keys("base62", 32, 100) + keys("base64", 44, 100) + keys("base32", 32, 100)
    )
    benign_tokens = ["".join(words(n, 5)) for n in range(300)]
    benign_tokens += ["".join(map(str.capitalize, words(n, 5))) for n in range(100)]
    benign_tokens += [
        "/usr/local/share/applications",
        "x" * 40,
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    detected_spans = collect_secret_spans(
        spark, [f"é {token}." for token in secrets + benign_tokens]
    )

    is_detected = [
        spans == [("random", 2, 2 + len(key))]
        for spans, key in zip(detected_spans, secrets)
    ]
    assert np.mean(is_detected) > 0.93
    assert not any(detected_spans[len(secrets) :])


def test_duplicate_benign_tokens_do_not_reduce_recall(spark):
    secrets = keys("base62", 20, 6)
    benign_token = "Base64EncoderFactory"
    baseline_spans = collect_secret_spans(spark, [*secrets, benign_token])[
        : len(secrets)
    ]
    assert baseline_spans.count([("random", 0, 20)]) >= 4

    detected_spans = collect_secret_spans(
        spark, secrets + [f"Use {benign_token}."] * 300 + ["Nothing here."] * 594
    )
    assert detected_spans[: len(secrets)] == baseline_spans
    assert not any(detected_spans[len(secrets) :])


def test_pattern_match_is_not_also_reported_as_random(spark):
    [key] = keys("hex", 64, 1)
    assert collect_secret_spans(spark, [f'token = "{key}"']) == [
        [("assign", 9, 73), ("hex", 9, 73)]
    ]


@pytest.mark.parametrize("encoding", ["hex", "base36", "base62"])
def test_random_token_z_scores_have_zero_mean_and_unit_variance(spark, encoding):
    score_columns = inline(array(randomness.randomness_z_scores(col("token"))))
    rows = collect_sorted_rows(
        create_tokens_df(spark, keys(encoding, 60, 1500)).select(score_columns)
    )
    assert {row[0] for row in rows} == {encoding}
    z_scores = np.array([row[1:] for row in rows])
    assert z_scores.mean(0) == pytest.approx([0] * 3, abs=0.1)
    assert z_scores.std(0) == pytest.approx([1] * 3, abs=0.1)


def test_discoveries_match_benjamini_hochberg_per_stratum(spark):
    benign_tokens = ["".join(words(n, 6))[:21] for n in range(400)]
    tokens_df = create_tokens_df(
        spark, benign_tokens + keys("base36", 21, 200) + keys("base36", 28, 200)
    )
    thresholds = randomness.compute_fdr_thresholds(tokens_df, 0.05)
    token = col("token")
    significance = inline(array(randomness.randomness_significance(token)))
    rows = collect_sorted_rows(
        tokens_df.select(significance, randomness.is_random_token(token, thresholds))
    )

    for stratum in {row[0] for row in rows}:
        p_values = sorted(
            2 ** (-level / 8)
            for row_stratum, level, _ in rows
            if row_stratum == stratum
        )
        passing_ranks = (
            rank
            for rank, p in enumerate(p_values, 1)
            if p <= 0.05 * rank / len(p_values)
        )
        assert sum(row[2] for row in rows if row[0] == stratum) == max(
            passing_ranks, default=0
        )
    assert thresholds["base36/8"] > thresholds["base36/9"]


def test_running_totals_carry_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 512, 700)]
    arrays_df = create_df(
        spark, [(numbers,) for numbers in arrays], "numbers array<int>"
    )
    for numbers, totals in arrays_df.select(
        "numbers", running_totals(col("numbers"))
    ).collect():
        assert totals == list(accumulate(numbers, initial=0))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"🎁 token=x{'a' * 32}y{'b' * 32}z é": "🎁 token=[SECRET] é",
        f"{'c' * 32}\ufeff and AKIA{'B' * 12}": "[SECRET]\ufeff and [SECRET]",
        "passwd=abcdefgh\n" * 600: "passwd=[SECRET]\n" * 600,
        "nothing here": "nothing here",
        None: None,
    }
    scanned_df = with_secret_spans(create_documents_df(spark, list(cases)))
    redacted_text = redact_spans(col("text"), col("secrets"))
    assert dict(scanned_df.select("text", redacted_text).collect()) == cases


def test_finds_no_secrets_in_edge_case_or_empty_input(odd, no_documents):
    rows = with_secret_spans(odd).select("doc_id", "secrets").collect()
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS) and all(
        row.secrets == [] for row in rows
    )
    assert with_secret_spans(no_documents).isEmpty()
