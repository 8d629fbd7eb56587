"""Reassemble CSV records from lines that were read in parallel input splits.

A task cannot know whether its split begins inside a quoted field, so a first pass computes each
split's end state and record count for both possible start states. Chaining these summaries resolves
the actual start state of every split, and a second pass assigns record numbers to the lines. Only
the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronlens.functions import csv
from patronlens.operators.joins import Lookup
from patronlens.workspace import materialize

_SPLIT_KEYS = ["file_name", "split_start"]
_RECORD_KEYS = ["file_name", "delivery_date", "record_no"]


def assemble_records_from_lines(
    lines: DataFrame, max_unterminated_bytes: int
) -> DataFrame:
    """Return the `file_name`, `delivery_date`, `record_no` and `record_text` of each record.

    `lines` must come directly from a scan, in file order, each `line` with its `split_start`.
    A record whose quotes are closed is returned in full, regardless of length. An unterminated
    quote consumes the rest of its file; if that exceeds `max_unterminated_bytes`, the text is null.
    """
    line = col("line")
    has_quote = line.contains('"')
    segments = lines.withColumns(
        {
            "sequence": xxhash64(*_SPLIT_KEYS),
            "opens": has_quote & csv.ends_inside_quotes(line),
            "stays_open": ~has_quote | csv.ends_inside_quotes(concat(lit('"'), line)),
            "has_content": ~line.isin("", "\r"),
            "bytes": octet_length(line) + 1,
        }
    )
    start_states = Lookup.of(
        _compute_split_start_states(
            segments.drop("line", "delivery_date"), max_unterminated_bytes
        )
    )
    numbered_lines = start_states.join_onto(
        _with_quoting_state(segments), _SPLIT_KEYS
    ).withColumns(
        {
            "record_no": col("records_before") + _select_by_start_state("starts"),
            "stands_alone": ~_select_by_start_state("inside") & ~col("opens"),
        }
    )
    is_unterminated = col("record_no").eqNullSafe(col("torn_record"))
    materialized_lines = materialize(
        numbered_lines.select(
            *_RECORD_KEYS,
            "stands_alone",
            "split_start",
            "place",
            when(~is_unterminated, line).alias("line"),
        )
    )

    line_with_position = when(line.isNotNull(), struct("split_start", "place", "line"))
    assembled_text = array_join(
        sort_array(collect_list(line_with_position))["line"], "\n"
    )
    multiline_records = (
        materialized_lines.filter(~col("stands_alone"))
        .groupBy(*_RECORD_KEYS)
        .agg(when(count(line) > 0, assembled_text).alias("line"))
    )
    single_line_records = materialized_lines.filter(
        col("stands_alone") & ~line.isin("", "\r")
    ).select(*_RECORD_KEYS, "line")
    record_text = csv.strip_line_ending(line).alias("record_text")
    return single_line_records.unionByName(multiline_records).select(
        *_RECORD_KEYS, record_text
    )


def _compute_split_start_states(
    lines: DataFrame, max_unterminated_bytes: int
) -> DataFrame:
    """Compute whether each split starts inside quotes (`entered_open`) and its `records_before`.

    `torn_record` is the number of the file's last record if it has an unterminated quote that spans
    more than `max_unterminated_bytes`.
    """

    def ends_in_quotes(start_state: str) -> Column:
        end_state = when(col(f"inside_{start_state}"), col("stays_open")).otherwise(
            col("opens")
        )
        return max_by(end_state, "place")

    splits = (
        _with_quoting_state(lines)
        .groupBy(_SPLIT_KEYS)
        .agg(
            ends_in_quotes("if_closed").alias("opens"),
            ends_in_quotes("if_open").alias("stays_open"),
            F.max("starts_if_closed").alias("records_if_closed"),
            F.max("starts_if_open").alias("records_if_open"),
            F.sum("bytes").alias("bytes"),
        )
        .withColumns({"sequence": xxhash64("file_name"), "has_content": lit(True)})
    )
    record_count = _select_by_start_state("records")
    file_window = Window.partitionBy("file_name")
    split_ends_in_quotes = when(col("entered_open"), col("stays_open")).otherwise(
        col("opens")
    )
    trailing_bytes = when(col("records_before") == col("last_record"), col("bytes"))
    exceeds_unterminated_limit = max_by(split_ends_in_quotes, "split_start").over(
        file_window
    ) & (F.sum(trailing_bytes).over(file_window) > max_unterminated_bytes)
    return (
        _with_quoting_state(
            splits.repartition("file_name").sortWithinPartitions(_SPLIT_KEYS)
        )
        .withColumn("entered_open", col("inside_if_closed"))
        .withColumn(
            "records_before",
            F.sum(record_count).over(file_window.orderBy("split_start")) - record_count,
        )
        .withColumn("last_record", F.sum(record_count).over(file_window))
        .withColumn("torn_record", when(exceeds_unterminated_limit, col("last_record")))
        .select(*_SPLIT_KEYS, "entered_open", "records_before", "torn_record")
    )


def _select_by_start_state(prefix: str) -> Column:
    if_closed = col(f"{prefix}_if_closed")
    if_open = col(f"{prefix}_if_open")
    return when(col("entered_open"), if_open).otherwise(if_closed)


def _with_quoting_state(segments: DataFrame) -> DataFrame:
    """Track the quoting state across each `sequence` of text segments, which must be in order.

    Each segment flags whether it ends inside quotes when it starts outside them (`opens`) and when
    it starts inside them (`stays_open`). If the flags agree, the segment resets the state to that
    value; otherwise it toggles or preserves the state.

    Adds each segment's position (`place`), whether it begins `inside` quotes, and the running count
    of record `starts`. The last two have `_if_closed` and `_if_open` variants, one for each
    possible start state of the sequence.
    """
    state_fields = {
        "place": "bigint",
        "inside_if_closed": "boolean",
        "inside_if_open": "boolean",
        "starts_if_closed": "bigint",
        "starts_if_open": "bigint",
    }

    # Closures are serialized with the task, so executors don't need this package installed.
    def split_by_sequence(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            sequences = batch["sequence"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(sequences)) + 1, len(batch)]
            ):
                yield sequences[start], batch[start:end]

    def track_quoting_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_sequence = None
        for sequence, chunk in split_by_sequence(batches):
            if sequence != current_sequence:
                current_sequence = sequence
                offset = 0
                record_counts = np.zeros((2, 1), np.int64)
                is_open = np.array([[0], [1]])
            opens, stays_open, has_content = (
                np.asarray(chunk[name])
                for name in ("opens", "stays_open", "has_content")
            )
            toggle_counts = np.cumsum(opens)
            reset_baselines = np.where(
                opens == stays_open, toggle_counts - opens, -is_open[:, -1:]
            )
            end_states = (
                toggle_counts - np.maximum.accumulate(reset_baselines, axis=1)
            ) % 2
            is_open = np.hstack([is_open[:, -1:], end_states])
            in_quotes = is_open[:, :-1] == 1
            record_counts = record_counts[:, -1:] + np.cumsum(
                ~in_quotes & has_content, axis=1
            )
            columns = map(
                pa.array, [offset + np.arange(len(chunk)), *in_quotes, *record_counts]
            )
            yield pa.record_batch(
                [*chunk.columns, *columns], names=[*chunk.column_names, *state_fields]
            )
            offset += len(chunk)

    state_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in state_fields.items()
    )
    return segments.mapInArrow(
        track_quoting_state, f"{segments.schema.toNullable().toDDL()}, {state_ddl}"
    )
