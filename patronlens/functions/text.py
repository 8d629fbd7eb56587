"""Tokenization, stop word removal and keyword matching.

A token is a maximal run of `a-z`, `0-9` and `_` in the lowercased text. All other characters are
separators, including accented letters and markup.
"""

import re
import string
from collections.abc import Collection, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    trim,
    unhex,
    when,
)

# Words that negate the following tokens; "t" comes from tokenizing contractions like "wasn't".
NEGATIONS = ("not", "no", "never", "t")

# The only two non-ASCII characters whose lowercase form contains an ASCII letter. The second
# becomes an "i" followed by a combining dot, so it also ends its token.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_DOTTED_CAPITAL_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

# Match any separator run except a single space. In Java, listing characters is faster than `\W`.
_SEPARATOR = f"[^{string.ascii_letters}{string.digits}_]"
_IRREGULAR_GAP = f"{_SEPARATOR}(?:{_SEPARATOR}++|(?<! ))"


def is_token(word: str) -> bool:
    """Check whether `word` is a token that the tokenizer can produce."""
    return re.fullmatch(r"[a-z0-9_]+", word) is not None


def token_text(text: Column) -> Column:
    """Normalize text to tokens separated by single spaces; null for null input.

    The text is reduced to ASCII before lowercasing, so the result is independent of the JVM locale.
    """
    normalized = replace(text, lit(_KELVIN_SIGN), lit("k"))
    normalized = replace(normalized, lit(_DOTTED_CAPITAL_I), lit("i "))
    return lower(trim(regexp_replace(normalized, _IRREGULAR_GAP, " ")))


def tokenize(text: Column, separator: str | None = None) -> Column:
    """Split text into tokens, preserving order and duplicates; null for null input.

    `separator` is a regular expression that overrides the default token delimiter.
    """
    tokens = (
        split(lower(text), separator) if separator else split(token_text(text), " ")
    )
    return array_remove(tokens, "")


def has_token(text: Column, word: str) -> Column:
    """Check whether `text` contains `word` as a token; null for null input.

    Equivalent to searching the result of `tokenize`, but several times faster: it scans the raw
    text, builds no array and stops at the first match.
    """
    if not is_token(word):
        return when(text.isNotNull(), False)
    word_pattern = word.replace("k", f"[k{_KELVIN_SIGN}]")
    end_boundary = rf"(?![\w{_KELVIN_SIGN}{_DOTTED_CAPITAL_I}])"
    if word.endswith("i"):
        word_pattern = word_pattern[:-1]
        end_boundary = f"(?:i{end_boundary}|{_DOTTED_CAPITAL_I})"
    # Put the lookbehind last so it runs only after the word matches, not at every position.
    start_boundary = rf"(?<![\w{_KELVIN_SIGN}].{{{len(word)}}})"
    return text.rlike(f"(?i){word_pattern}{end_boundary}{start_boundary}")


def has_unnegated_token(
    text: Column, word: str, negations: Sequence[str] = NEGATIONS
) -> Column:
    """Check whether `word` occurs at least once with no negation in the two preceding tokens."""
    # Pad with two "-" placeholders so a match at the start still has two preceding tokens.
    padded = concat(lit(" - - "), token_text(text), lit(" "))
    non_negation_pattern = rf" (?!(?:{_build_alternation_pattern(negations)}) )\S++"
    return padded.rlike(
        f"{non_negation_pattern}{non_negation_pattern} {re.escape(word)} "
    )


def default_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_words(tokens: Column, words: Collection[str]) -> Column:
    """Remove `words` from a token array, preserving the order and duplicates of other tokens."""
    lowercase_words = sorted({word.lower() for word in words})
    return F.filter(tokens, lambda token: ~token.isin(lowercase_words))


def bigrams(joined_tokens: Column) -> Column:
    """Extract overlapping bigrams from `token_text` output, formatted as "first second"."""
    return regexp_extract_all(
        concat(lit(" "), joined_tokens), lit(r" (?=(\S++ \S++))"), 1
    )


def mark_negated(joined_tokens: Column, negations: Sequence[str] = NEGATIONS) -> Column:
    """Replace each negation in `token_text` output with a "!" prefix on the next two tokens."""
    negation_pattern = (
        rf"(?<!\S)(?:{_build_alternation_pattern(negations)}) (\S+)(?: (\S+))?"
    )
    return regexp_replace(joined_tokens, negation_pattern, "!$1 !$2")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text` for equality checks; null for null input."""
    return unhex(sha2(text, 256))


def _build_alternation_pattern(words: Sequence[str]) -> str:
    return "|".join(map(re.escape, words))
