"""Deduplicate lines and passages across a corpus, keeping the earliest occurrence of each.

Only digests and offsets are grouped, and a unique text unit is shuffled once. To handle skew, a
unit shared by millions of documents is pre-aggregated within each task, and its occurrences are
then distributed across many tasks.

When a removed span ends near a duplicate word run, that run's occurrences are extended word by word
and regrouped. This removes the whole passage even if the run's earliest occurrence contains only
part of it.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronlens.llm.arrays import to_list_array, sizes_to_segment_ids, to_struct_array
from patronlens.llm.chance_lines import find_coincidental_duplicates
from patronlens.llm.chunks import (
    WORD_CHUNK_BYTES,
    Batches,
    apply_to_texts,
    split_batches,
    map_batches,
)
from patronlens.llm.text_units import SIDES, UNITS_TYPE, WORD_RANGE, TextUnitConfig
from patronlens.operators.execution import get_shuffle_partitions, with_computed_once
from patronlens.operators.skew import HotKeys, salted_join
from patronlens.sources.filesystem import ManagedFolders, escape_glob
from patronlens.workspace import materialize, get_checkpoint_dir

_DIGEST_COLUMNS = ["high", "low"]
_SPAN_COLUMNS = ["start", "end"]
_FLANK_COLUMNS = ["left_flank", "right_flank"]
# Ranks may be duplicated or null, so documents are keyed by hashes of both rank and text.
_DOCUMENT_KEYS = ["rank_hash", "text_hash"]
_ANCHORS_SCHEMA = (
    "high bigint, low bigint, first_word int, end_word int, left boolean, right boolean,"
    " rank_hash bigint, text_hash bigint"
)
_CUTS_SCHEMA = (
    "rank_hash bigint, text_hash bigint, cuts array<struct<start int, end int>>"
)
_RESULT_SCHEMA = "doc_id bigint, text string, removed array<struct<start int, end int>>, removed_chars bigint"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
# Use several digest buckets per partition so only a bucket with a hot key can overfill a partition.
_BUCKETS_PER_PARTITION = 4


def remove_duplicate_spans(
    documents: DataFrame,
    units: TextUnitConfig = TextUnitConfig(),
    *,
    rank: Column | str | None = None,
) -> DataFrame:
    """Remove duplicate lines and passages from each document.

    Returns `doc_id`, the remaining `text`, the `removed` spans and `removed_chars`.

    Units are compared by their words, ignoring case, punctuation and whitespace. The first
    occurrence is kept, with documents ordered by `rank` (if given) and then `doc_id`, ascending
    with nulls last. Rows that tie on both, such as duplicate rows, each keep the unit. `removed`
    holds sorted, non-overlapping spans, with `start` and `end` as code point offsets into the
    original text. Whole lines are removed with their line break. Null and empty texts are
    unchanged.

    A short duplicate line is exempt only if its corpus frequency can be explained by chance.
    """
    rank = col("doc_id") if rank is None else _nulls_last_sort_key(rank, "doc_id")
    keyed_docs = documents.select(
        col("doc_id").cast("bigint"), "text", rank.alias("rank")
    )
    keyed_docs = keyed_docs.select(
        "*", _rank_hash(), xxhash64("text").alias("text_hash")
    )
    hot_keys = HotKeys.of(keyed_docs, _DOCUMENT_KEYS)

    units_col = apply_to_texts(units.of, col("text"), UNITS_TYPE, WORD_CHUNK_BYTES)
    docs_with_units = with_computed_once(keyed_docs, units=units_col)
    with _temporary_table(_explode_units(docs_with_units)) as occurrences:
        short_lines = occurrences.filter(size("words") > 0).select(
            *_DIGEST_COLUMNS, "words"
        )
        exempt_digests = materialize(
            find_coincidental_duplicates(short_lines, documents)
        )
        matches = materialize(
            _find_relevant_matches(occurrences.drop("words"), exempt_digests, units)
        )

    spans_by_doc = materialize(_find_duplicate_spans(matches))
    spans = _merge_overlapping_spans(spans_by_doc).select(
        *_DOCUMENT_KEYS, inline("cuts")
    )
    if units.passage_words:
        anchors = _find_anchors(matches, spans_by_doc, units)
        docs_with_units = with_computed_once(
            hot_keys.join(keyed_docs, anchors), units=_extend_anchors(units)
        )
        extensions = _explode_units(docs_with_units).select(
            "rank", "text_hash", *_DIGEST_COLUMNS, *_SPAN_COLUMNS, "echo"
        )
        with _temporary_table(extensions) as staged_extensions:
            duplicate_extensions = _find_duplicate_occurrences(
                staged_extensions
            ).filter(_is_later_occurrence())
            spans_by_doc = _collect_spans_by_document(
                spans.unionByName(
                    duplicate_extensions.select(
                        _rank_hash(), "text_hash", *_SPAN_COLUMNS
                    )
                )
            )
    else:
        spans_by_doc = _collect_spans_by_document(spans)

    docs_with_spans = hot_keys.join(keyed_docs, spans_by_doc, "left")
    return map_batches(
        docs_with_spans.select("doc_id", "text", "cuts"),
        _remove_spans_from_batches,
        _RESULT_SCHEMA,
    )


def _rank_hash() -> Column:
    return xxhash64("rank").alias("rank_hash")


@contextmanager
def _temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage `frame` as a temporary Parquet table and delete its files on exit."""
    spark = frame.sparkSession
    folders = ManagedFolders()
    folder = folders.new(get_checkpoint_dir(spark), "units")
    try:
        frame.write.parquet(folder, compression="zstd")
        yield spark.read.schema(frame.schema).parquet(escape_glob(folder))
    finally:
        folders.remove(spark, folder)


def _explode_units(docs_with_units: DataFrame) -> DataFrame:
    """Explode `units` to one row each, with the document's maximum `end_word` as `word_count`."""
    with_word_count = docs_with_units.withColumn(
        "word_count", array_max("units.end_word")
    )
    return with_word_count.select("rank", "text_hash", "word_count", inline("units"))


def _find_duplicate_occurrences(
    occurrences: DataFrame,
    exempt_digests: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return all occurrences of duplicate digests, excluding `exempt_digests`.

    Each row gets its digest's `count`, `earliest` rank and any extra `aggregates`. A window
    computes these in one shuffle but would send all rows for a hot digest to a single task, so
    digest buckets that overfill a partition are aggregated and joined instead. Counting the buckets
    shuffles very little data.
    """
    aggregates |= {"earliest": F.min("rank"), "count": count("*")}

    def filter_to_duplicates(df: DataFrame) -> DataFrame:
        duplicates = df.filter(col("count") > 1)
        return (
            duplicates
            if exempt_digests is None
            else duplicates.join(exempt_digests, _DIGEST_COLUMNS, "left_anti")
        )

    bucket_count = _BUCKETS_PER_PARTITION * get_shuffle_partitions(occurrences)
    bucketed = occurrences.withColumn("bucket", pmod("high", lit(bucket_count)))
    hot_buckets = HotKeys.of(bucketed, ["bucket"])
    window_cols = {
        name: expr.over(Window.partitionBy(_DIGEST_COLUMNS))
        for name, expr in aggregates.items()
    }
    matches = filter_to_duplicates(
        bucketed.filter(~hot_buckets.is_hot()).drop("bucket").withColumns(window_cols)
    )
    if not hot_buckets:
        return matches

    hot_rows = bucketed.filter(hot_buckets.is_hot()).drop("bucket")
    digest_stats = hot_rows.groupBy(_DIGEST_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    duplicates = materialize(filter_to_duplicates(digest_stats))
    return matches.unionByName(
        HotKeys.of(duplicates, _DIGEST_COLUMNS, "count").join(hot_rows, duplicates)
    )


def _find_relevant_matches(
    occurrences: DataFrame, exempt_digests: DataFrame, units: TextUnitConfig
) -> DataFrame:
    """Return duplicates of earlier units (`later`) and candidate anchor runs (`may_anchor`).

    A duplicate run that shares both flanks with an earlier occurrence cannot be the earliest for
    either flank, so it is not a candidate.
    """
    first_flanks = {f"first_{flank}": min_by(flank, "rank") for flank in _FLANK_COLUMNS}
    is_copy = col("rank").isNotNull() & (col("rank") > col("earliest"))
    for flank in _FLANK_COLUMNS:
        is_copy &= col(flank) == col(f"first_{flank}")
    is_run = lit(False)
    if units.passage_words:
        is_run = col("end_word") - col("first_word") == units.run_words
    flagged_matches = _find_duplicate_occurrences(
        occurrences, exempt_digests, **first_flanks
    ).select(
        *occurrences.drop("echo").columns,
        _is_later_occurrence().alias("later"),
        (is_run & ~is_copy).alias("may_anchor"),
    )
    return flagged_matches.filter(col("later") | col("may_anchor"))


def _is_later_occurrence() -> Column:
    return col("echo") | ~col("rank").eqNullSafe(col("earliest"))


def _find_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's previously seen units into a sorted `cuts` array."""
    unit = struct(*WORD_RANGE, *_SPAN_COLUMNS, *_DIGEST_COLUMNS)
    grouped_by_doc = matches.filter("later").groupBy(
        _rank_hash(), "text_hash", "word_count"
    )
    return grouped_by_doc.agg(sort_array(collect_set(unit)).alias("cuts"))


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a `cuts` array, merging overlaps."""
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct(*_SPAN_COLUMNS)).alias("cuts")
    )
    return materialize(_merge_overlapping_spans(spans_by_doc))


def _merge_overlapping_spans(spans_by_doc: DataFrame) -> DataFrame:
    """Merge overlapping spans in each document's `cuts`, keeping only `start` and `end`."""

    def merge_spans(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices = sizes_to_segment_ids(batch["cuts"].value_lengths().to_numpy())
            starts, ends = (
                batch["cuts"].flatten().field(name).to_numpy() for name in _SPAN_COLUMNS
            )
            # Give each document its own offset range so spans never merge across documents.
            doc_offsets = doc_indices * 2**31
            order = np.argsort(doc_offsets + starts)
            starts, ends = starts[order], ends[order]
            running_max_end = np.maximum.accumulate(doc_offsets + ends)
            group_starts = np.flatnonzero(
                doc_offsets + starts > np.insert(running_max_end, 0, -1)[:-1]
            )
            spans = to_struct_array(
                start=starts[group_starts], end=np.maximum.reduceat(ends, group_starts)
            )
            sizes = np.bincount(doc_indices[group_starts], minlength=len(batch))
            yield batch.select(_DOCUMENT_KEYS).append_column(
                "cuts", to_list_array(spans, sizes)
            )

    return map_batches(spans_by_doc, merge_spans, _CUTS_SCHEMA)


def _find_anchors(
    matches: DataFrame, spans_by_doc: DataFrame, units: TextUnitConfig
) -> DataFrame:
    """Return the runs to extend in each document and the direction to extend them.

    Anchors are the runs near the boundary of a removed span and, for comparison, the earliest
    occurrence of each such run per distinct flank.
    """

    def find_boundary_runs(batches: Batches) -> Batches:
        for batch in batches:
            batch_runs = units.loose_ends(batch["cuts"], batch["word_count"].to_numpy())
            for name in _DOCUMENT_KEYS:
                batch_runs = batch_runs.append_column(
                    name, batch[name].take(batch_runs["owner"])
                )
            yield batch_runs.drop_columns("owner")

    def explode_sides(runs: DataFrame) -> DataFrame:
        active_sides = array_compact(array(*(when(col(side), side) for side in SIDES)))
        runs_by_side = runs.withColumn("side", explode(active_sides))
        return runs_by_side.withColumns({side: col("side") == side for side in SIDES})

    boundary_runs = materialize(
        map_batches(spans_by_doc, find_boundary_runs, _ANCHORS_SCHEMA)
    )
    sides_by_digest = boundary_runs.groupBy(*_DIGEST_COLUMNS).agg(
        *(bool_or(side).alias(side) for side in SIDES)
    )
    runs = matches.filter("may_anchor").select(
        "rank", "text_hash", *_DIGEST_COLUMNS, *WORD_RANGE, *_FLANK_COLUMNS
    )
    runs_by_side = explode_sides(salted_join(runs, sides_by_digest, _DIGEST_COLUMNS))
    flank = when(col("left"), col("left_flank")).otherwise(col("right_flank"))
    occurrence_rank = F.rank().over(
        Window.partitionBy(*_DIGEST_COLUMNS, "side", flank).orderBy("rank")
    )
    earliest_runs = runs_by_side.withColumn("place", occurrence_rank).filter(
        "place = 1"
    )

    anchor = struct(*WORD_RANGE, *SIDES).alias("anchor")
    anchors = earliest_runs.select(_rank_hash(), "text_hash", anchor)
    anchors = anchors.unionByName(
        explode_sides(boundary_runs).select(*_DOCUMENT_KEYS, anchor)
    )
    return materialize(
        anchors.groupBy(*_DOCUMENT_KEYS).agg(collect_set("anchor").alias("anchors"))
    )


def _extend_anchors(units: TextUnitConfig) -> Column:
    @arrow_udf(UNITS_TYPE)
    def compute_extensions(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        batches = pa.table({"text": texts, "anchors": anchors}).to_batches()
        chunks = split_batches(batches, WORD_CHUNK_BYTES)
        return pa.concat_arrays([units.extensions(*chunk.columns) for chunk in chunks])

    return compute_extensions("text", "anchors")


def _nulls_last_sort_key(*columns: Column | str) -> Column:
    """Build a composite sort key from `columns`, ordering nulls last in each."""
    return struct(*(struct(isnull(column), column) for column in columns))


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].to_pylist()
        spans = [
            _merged(text, raw_spans or ())
            for text, raw_spans in zip(texts, batch["cuts"].to_pylist())
        ]
        removed_chars = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(map(_remove_spans, texts, spans), pa.string()),
                "removed": pa.array(spans, _SPANS_TYPE),
                "removed_chars": pa.array(removed_chars, pa.int64()),
            }
        )


def _merged(text: str, raw_spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge spans separated only by whitespace, and extend whole-line spans to line boundaries."""
    spans = []
    for start, end in sorted((span["start"], span["end"]) for span in raw_spans):
        if spans and not text[spans[-1][1] : start].strip():
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return [_extend_to_line_break(text, start, end) for start, end in spans]


def _extend_to_line_break(text: str, start: int, end: int) -> tuple[int, int]:
    padded_start, padded_end = start, end
    while padded_start and text[padded_start - 1] in " \t":
        padded_start -= 1
    while padded_end < len(text) and text[padded_end] in " \t\r":
        padded_end += 1
    covers_whole_lines = (
        text[max(padded_start - 1, 0) : padded_start] in "\n"
        and text[padded_end : padded_end + 1] in "\n"
    )
    return (
        (padded_start, min(padded_end + 1, len(text)))
        if covers_whole_lines
        else (start, end)
    )


def _remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    starts, ends = zip(*spans)
    return "".join(
        text[end:start] for end, start in zip((0, *ends), (*starts, len(text)))
    )
