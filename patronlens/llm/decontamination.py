"""Find benchmark items in documents, even with other numbers, names and units; in built-ins only.

Every window of every document is hash-joined to the windows of the benchmark, both as a template
and word for word. The windows that lie at one shift between a document and an item form an
alignment. Its template matches count only if its slots are filled consistently, as they are in a
question that was given new parameters and are not where a wording recurs by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from patronlens.llm.corpus import select_id_and_text, text_digest, text_or_empty
from patronlens.llm.templates import NAME, NUMBER, PLACEHOLDERS, UNIT, extract_template
from patronlens.operators.joins import Lookup, prefilter_by_join_keys
from patronlens.workspace import materialize


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    least_matched: int = 13,
    shortest_item: int = 5,
) -> DataFrame:
    """One row for each distinct text and each benchmark item (`item_id`, `text`) found in it.

    An item is found where windows of `window` words match `least_matched` of its words, or all of
    a shorter item. Items below `shortest_item` words, null ones included, prove nothing and are
    ignored. The columns are `text_digest`, `item_id`, `matched_words`, their share `coverage` of
    the item, and `reparameterized`, which tells that some slot was filled differently.
    """
    items = _extract_templates(
        benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    )
    items = materialize(items.withColumn("item_size", size("words")))
    items = items.filter(col("item_size") >= shortest_item)
    width = least("item_size", lit(window))
    widths = sorted(row[0] for row in items.select(width).distinct().collect()) or [
        window
    ]
    index = Lookup.of(_item_windows(items.withColumn("width", width)))

    texts = _extract_templates(documents.select(text_or_empty().alias("text"))).filter(
        size("words") > 0
    )
    windows = _explode_windows(texts.withColumn("width", explode(lit(widths))))
    windows = windows.select(
        "key", "text_digest", "first", _slice_window("words").alias("found")
    )
    if not index.broadcastable:
        windows = prefilter_by_join_keys(windows, index.rows, ["key"])

    pair = ["text_digest", "item_id", "item_digest", "item_size"]
    matched = _get_verified_match_words(index.join_onto(windows, ["key"]), pair)
    totals = matched.groupBy(*pair).agg(
        size(collect_set("position")).alias("matched_words"),
        F.max(col("original") != col("found")).alias("reparameterized"),
    )
    enough = col("matched_words") >= least("item_size", lit(least_matched))
    coverage = (col("matched_words") / col("item_size")).alias("coverage")
    return totals.filter(enough).select(
        *pair[:2], "matched_words", coverage, "reparameterized"
    )


def summarize_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Per document: `doc_id`, `contaminated`, `n_items`, and the best of its `benchmark_matches`.

    The best has the highest `coverage`, and then the least `item_id`. A clean document, such as
    one whose text is null or empty, has a null `item_id` and zeros. Repeated rows each get a row.
    """
    details = ["item_id", "matched_words", "coverage", "reparameterized"]
    summary = matches.groupBy("text_digest").agg(
        count("*").alias("n_items"),
        F.min(struct(-col("coverage"), *details)).alias("best"),
    )
    summary = summary.select(
        "text_digest", "n_items", *(f"best.{name}" for name in details)
    )
    rows = select_id_and_text(documents).select(
        "doc_id", text_digest().alias("text_digest")
    )
    return (
        Lookup.of(summary)
        .join_onto(rows, ["text_digest"], "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            *details,
        )
        .fillna(
            {
                "n_items": 0,
                "matched_words": 0,
                "coverage": 0.0,
                "reparameterized": False,
            }
        )
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """The rows of `documents`, with all their columns, that have none of `benchmark_matches`."""
    rows = documents.select(
        struct("*").alias("row"), text_digest().alias("text_digest")
    )
    leaking = Lookup.of(matches.select("text_digest").distinct())
    return leaking.join_onto(rows, ["text_digest"], "left_anti").select("row.*")


def _extract_templates(texts: DataFrame) -> DataFrame:
    """`text` replaced by its `words`, `template` and `text_digest`, each computed once."""
    described = extract_template(col("text"))
    digested = texts.withColumn("text_digest", explode(array(text_digest())))
    return digested.select("*", inline(array(described))).drop("text")


def _slice_window(column: str) -> Column:
    return F.slice(column, col("first"), col("width"))


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Two rows for each window, with its `first` word from 1, its `key`, and if that is `exact`."""
    forms = ("template", "words")
    hashes = (
        transform(form, lambda w: xxhash64(w)).alias(f"{form}_hashes") for form in forms
    )
    hashed = texts.select("*", inline(array(struct(*hashes))))
    last = size("words") - col("width") + 1
    slid = hashed.withColumn("first", explode(when(last > 0, sequence(lit(1), last))))
    keys = array(*(xxhash64(_slice_window(f"{form}_hashes")) for form in forms))
    keyed = slid.select("*", posexplode(keys).alias("form", "key"))
    return keyed.withColumn("exact", col("form") == forms.index("words"))


def _item_windows(items: DataFrame) -> DataFrame:
    """A template window that is mostly slots would match any table or title, and is left out."""
    slots = size(
        F.filter(_slice_window("template"), lambda word: word.isin(*PLACEHOLDERS))
    )
    telling = col("exact") | slots.between(1, col("width") / 2)
    return (
        _explode_windows(items)
        .filter(telling)
        .select(
            "key",
            "item_id",
            col("text_digest").alias("item_digest"),
            "item_size",
            col("first").alias("item_first"),
            _slice_window("template").alias("slot"),
            _slice_window("words").alias("original"),
        )
    )


def _get_verified_match_words(hits: DataFrame, pair: list[str]) -> DataFrame:
    """The `position`, `original` and `found` word of each match that is verbatim or consistent."""
    words = hits.select(
        *pair,
        "item_first",
        (col("first") - col("item_first")).alias("shift"),
        (col("original") == col("found")).alias("verbatim"),
        posexplode(arrays_zip("slot", "original", "found")).alias("index", "word"),
    )
    position = (col("item_first") + col("index")).alias("position")
    # An alignment holds each word of its item at most twice, however many copies the text has.
    alignments = words.groupBy(*pair, "shift").agg(
        collect_set(struct(position, "verbatim", "word.*")).alias("words")
    )
    confirmed = when(
        _has_consistent_substitutions(col("words")), col("words")
    ).otherwise(F.filter("words", lambda word: word["verbatim"]))
    return alignments.select(*pair, inline(confirmed))


def _has_consistent_substitutions(words: Column) -> Column:
    """Whether each value has one replacement throughout, and different names stay different.

    One number may have two, because two quantities of a question can be equal by chance.
    """

    def conflicts(slot: str, side: str) -> Column:
        filled = F.filter(words, lambda word: word["slot"] == slot)
        replacements = array_distinct(arrays_zip(filled["original"], filled["found"]))
        return size(replacements) - size(array_distinct(filled[side]))

    strict = (
        conflicts(NAME, "original")
        + conflicts(NAME, "found")
        + conflicts(UNIT, "original")
    )
    return (strict == 0) & (conflicts(NUMBER, "original") <= 1)
