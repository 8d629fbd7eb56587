"""Detect and redact credentials using only built-in Spark functions.

Three regex rules match secrets with a known format. All other long tokens go through the
statistical tests in `randomness` and are reported as `random` if flagged. Texts are scanned twice
(for the corpus-wide false discovery rate thresholds, then for the spans) and are never shuffled.

A span is a struct of `kind`, `start` and `end`, in 0-based code point offsets with `end` exclusive.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    explode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from patronlens.llm import randomness
from patronlens.llm.corpus import text_or_empty
from patronlens.llm.expressions import let, running_totals, prefix_scan
from patronlens.operators.execution import with_computed_once


@dataclass(frozen=True)
class _SecretRule:
    """A detection rule: the prefix regex `lead`, then a `value` of at least `min_length` chars."""

    kind: str
    lead: str
    value: str
    min_length: int = 0


# Patterns for password or key assignments, cloud access key ids, and hexadecimal keys.
_KNOWN_SECRET_RULES = (
    _SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    _SecretRule("access", "", "AKIA[A-Z0-9]{12,}"),
    _SecretRule("hex", "", "[0-9a-f]{32,}"),
)
# Below 20 characters, the randomness tests cannot distinguish a key from a word.
_LONG_TOKEN_RULE = _SecretRule("random", "", "[A-Za-z0-9+/_-]{20,}")

KNOWN_KINDS = tuple(rule.kind for rule in _KNOWN_SECRET_RULES)
_KINDS = (*KNOWN_KINDS, _LONG_TOKEN_RULE.kind)


def with_secret_spans(
    documents: DataFrame,
    *,
    false_discovery_rate: float = 0.05,
    name: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace the column `name` with an array of each document's secret spans.

    Spans are sorted by start, then kind. Spans of different known kinds may overlap; a random token
    is dropped if one of them covers it. An assignment's span covers only the value to mask, unless
    `whole_matches` is set, in which case it starts at the keyword.
    Only `text` is read. Null or empty texts have no spans, and duplicate rows each get their own.
    """
    long_tokens = regexp_extract_all(text_or_empty(), lit(_LONG_TOKEN_RULE.value), 0)
    tokens_df = with_computed_once(documents.select("text"), tokens=long_tokens)
    thresholds = randomness.compute_fdr_thresholds(
        tokens_df.select(explode("tokens").alias("token")), false_discovery_rate
    )
    random_matches = F.filter(
        _find_rule_matches(text_or_empty(), _LONG_TOKEN_RULE),
        lambda match: randomness.is_random_token(match["value"], thresholds),
    )
    known_matches = (
        _find_rule_matches(text_or_empty(), rule, whole_matches)
        for rule in _KNOWN_SECRET_RULES
    )
    matches = concat(*known_matches, random_matches)
    return with_computed_once(
        documents.drop(name), **{name: let(sort_array(matches), _matches_to_spans)}
    )


def redact_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each range of `text` covered by `spans` with `mask`. Null text stays null."""

    def apply_masks(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading byte order mark; prepend one to preserve any in the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            starts_range = span["start"] >= max_ends[index]
            return when(
                starts_range,
                concat(slice_text(max_ends[index], span["start"]), lit(mask)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, mask_span), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not have to scan the preceding text.
    masked = let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            _reach(spans), lambda max_ends: apply_masks(utf32_text, max_ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def _find_rule_matches(
    text: Column, rule: _SecretRule, include_prefix: bool = False
) -> Column:
    """Return the rule's leftmost non-overlapping matches, excluding values that are too short.

    Spark does not expose match offsets, so they are the cumulative lengths of text segments that
    each end with a match. `start` is the offset of the value, unless `include_prefix` is set.
    """
    full_matches = regexp_extract_all(text, lit(rule.lead + rule.value), 0)
    segments = regexp_extract_all(text, lit(rf"\G(?s:.*?){rule.lead}{rule.value}"), 0)

    def to_match_struct(full_match: Column, end: Column) -> Column:
        value = (
            regexp_replace(full_match, f"^{rule.lead}", "") if rule.lead else full_match
        )
        return struct(
            (end - length(full_match if include_prefix else value)).alias("start"),
            lit(_KINDS.index(rule.kind)).alias("kind"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(matches: Column) -> Column:
        ends = F.slice(running_totals(transform(segments, length)), 2, size(matches))
        return zip_with(
            matches, when(size(matches) > 0, ends).otherwise(array()), to_match_struct
        )

    return F.filter(
        let(full_matches, add_offsets),
        lambda match: length(match["value"]) >= rule.min_length,
    )


def _matches_to_spans(matches: Column) -> Column:
    """Convert sorted matches to spans, dropping random tokens covered by earlier matches."""
    filtered_matches = let(
        _reach(matches),
        lambda max_ends: F.filter(
            matches,
            lambda match, index: (match["kind"] < len(KNOWN_KINDS))
            | (match["end"] > max_ends[index]),
        ),
    )
    return transform(
        filtered_matches,
        lambda match: struct(
            lit(list(_KINDS))[match["kind"]].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )


def _reach(spans: Column) -> Column:
    """Return the running maximum of `end` over the first 0, 1, ... n spans."""
    return prefix_scan(spans["end"], lambda max_end, end: greatest(max_end, end))
