"""A battery of tests for whether a token is random, in built-in functions only.

A token's encoding is the smallest known alphabet that holds it. Three statistics compare it with
uniform draws from that alphabet: chi-squared of the symbol counts, the number of runs of digits,
capitals and small letters, and the correlation of neighboring symbols. Each is standardized by its
exact mean and variance, and together they give a distance from randomness.

Failing to prove a short token non-random says little, so the burden of proof is reversed. Words and
identifiers drift away from randomness as they grow, by `_ORDINARY_DRIFT` times the root of their
length or more. A token's p-value is the chance that such a token would lie as near as it does.
Benjamini and Hochberg's procedure (1995) then picks the discoveries over the whole corpus, apart
for each encoding and length class, so that masses of long words do not hide the keys.
"""

import string
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    e,
    floor,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    pi,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from patronlens.llm.expressions import let

_LETTERS_AND_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits
# The alphabets of the usual binary-to-text encodings, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _LETTERS_AND_DIGITS,
    "base64": _LETTERS_AND_DIGITS + "+/",
    "base64url": _LETTERS_AND_DIGITS + "_-",
    "mixed": _LETTERS_AND_DIGITS + "+/_-",
}

_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"
_ORDINARY_DRIFT = 0.9
_LENGTH_CLASSES_PER_DOUBLING = 2
# P-values are counted on a grid of levels: level k holds those up to 2^(-k/8).
_LEVELS_PER_HALVING = 8
_MAX_LEVEL = 64 * _LEVELS_PER_HALVING


def randomness_z_scores(token: Column) -> Column:
    """A struct of `encoding` and the z-scores `uniformity`, `runs` and `serial`.

    The token must have two or more characters, all from one of the `ALPHABETS`.
    """
    return let(
        _detect_encoding(token),
        lambda encoding: struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding["alphabet"]).alias("uniformity"),
            _runs(token, encoding["two_alike"], encoding["three_alike"]).alias("runs"),
            _serial_correlation_z_score(token, encoding["alphabet"]).alias("serial"),
        ),
    )


def randomness_significance(token: Column) -> Column:
    """A struct of the token's `stratum` (encoding and length class) and its p-value's `level`."""
    length = F.length(token)

    def combined(scores: Column) -> Column:
        distance = sqrt(
            scores["uniformity"] ** 2 + scores["runs"] ** 2 + scores["serial"] ** 2
        )
        margin = greatest(_ORDINARY_DRIFT * sqrt(length) - distance, lit(0))
        halvings = -_log2_normal_tail(margin)
        level = F.least(floor(halvings * _LEVELS_PER_HALVING), lit(_MAX_LEVEL))
        length_class = floor(log2(length) * _LENGTH_CLASSES_PER_DOUBLING)
        stratum = concat_ws("/", scores["encoding"], length_class)
        return struct(stratum.alias("stratum"), level.alias("level"))

    return let(randomness_z_scores(token), combined)


def compute_fdr_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """For each stratum with discoveries among all rows' `token`, the least level that is one.

    A token is one test however often it occurs, so that copies of one cannot hide others. Only
    digests and counts are shuffled, and there are fewer than 600 strata.
    """
    if not 0 < false_discovery_rate < 0.5:
        raise ValueError("The false discovery rate must lie between 0 and 0.5.")
    tests = tokens.select(
        xxhash64("token"), inline(array(randomness_significance(col("token"))))
    )
    counts = tests.distinct().groupBy("stratum", "level")
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(desc("level"))) / F.sum("count").over(
        stratum
    )
    p_value = F.pow(0.5, col("level") / _LEVELS_PER_HALVING)
    passed = counts.count().withColumn(
        "passes", p_value <= false_discovery_rate * share
    )
    return dict(
        passed.filter("passes").groupBy("stratum").agg(F.min("level")).collect()
    )


def is_random_token(token: Column, levels: dict[str, int]) -> Column:
    """Whether the token counts as random, given the `discovery_levels` of its corpus."""
    if not levels:
        return lit(False)
    least = map_from_arrays(lit(list(levels)), lit(list(levels.values())))
    reaches = let(
        randomness_significance(token),
        lambda found: found["level"] >= try_element_at(least, found["stratum"]),
    )
    return coalesce(reaches, lit(False))


def _detect_encoding(token: Column) -> Column:
    """The first alphabet that fits, with the chances that two and three draws are of one kind."""

    def described(name: str, alphabet: str) -> Column:
        kinds = Counter(
            (char.isdigit(), char.isupper(), char.islower()) for char in alphabet
        )
        shares = [count / len(alphabet) for count in kinds.values()]
        return struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit(sum(share**2 for share in shares)).alias("two_alike"),
            lit(sum(share**3 for share in shares)).alias("three_alike"),
        )

    return coalesce(
        *(
            when(~token.rlike(f"[^{alphabet}]"), described(name, alphabet))
            for name, alphabet in ALPHABETS.items()
        )
    )


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    length, size = F.length(token), F.length(alphabet)
    squared_counts = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda total, symbol: total + (length - F.length(replace(token, symbol))) ** 2,
    )
    chi_squared = size * squared_counts / length - length
    return (chi_squared - (size - 1)) / sqrt(2 * (size - 1) * (1 - 1 / length))


def _runs(token: Column, two_alike: Column, three_alike: Column) -> Column:
    gaps = F.length(token) - 1
    changes = regexp_count(token, lit(_RUN_PATTERN)) - 1
    variance = gaps * two_alike * (1 - two_alike) + 2.0 * (gaps - 1) * (
        three_alike - two_alike**2
    )
    return (changes - gaps * (1 - two_alike)) / sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    gaps = F.length(token) - 1
    size = F.length(alphabet)
    centered = transform(
        split(token, ""), lambda symbol: position(symbol, alphabet) - (size + 1) / 2
    )
    products = let(
        centered,
        lambda values: zip_with(
            F.slice(values, 1, gaps),
            F.slice(values, 2, gaps),
            lambda left, right: left * right,
        ),
    )
    covariance_sum = aggregate(
        products, lit(0.0), lambda total, product: total + product
    )
    return covariance_sum / ((size * size - 1) / 12) / sqrt(gaps)


def _log2_normal_tail(z: Column) -> Column:
    """log2 P(Z > z) for z >= 0, the chance within 0.3% (Börjesson and Sundberg, 1979)."""
    denominator = (0.661 * z + 0.339 * sqrt(z * z + 5.51)) * sqrt(2 * pi())
    return -z * z / 2 * log2(e()) - log2(denominator)
