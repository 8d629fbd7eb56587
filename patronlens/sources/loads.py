"""Atomic loads into a catalog table. Named loads are idempotent.

A table created by this module has one partition per load, keyed by the extra column `load_name`.
The data files are written first, and a single catalog update then makes them visible.

An existing table that is not partitioned by load keeps its schema and format. Each load is a single
insert, and load names are recorded in the table properties. Concurrent writers are not supported
for either kind of table.
"""

import json
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, xxhash64

from patronlens.sources.catalog import (
    PartitionedTable,
    checked_name,
    data_files,
    set_table_properties,
    table_properties,
)
from patronlens.sources.filesystem import get_modification_time
from patronlens.workspace import materialize, generate_unique_name

LOAD_COLUMN = "load_name"

_LOADED = "patronlens.loaded."
_PENDING = "patronlens.pending"


def add_load(
    df: DataFrame, table: str, columns_ddl: str, load_name: str | None = None
) -> None:
    """Load `df` into `table` atomically, creating the table from `columns_ddl` if needed.

    Without a `load_name` the rows are appended, even if they were loaded before. With one, the call
    is idempotent. Reusing a name with different rows overwrites that load's partition; if the table
    is not partitioned by load, the earlier rows cannot be identified, so this raises an error.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(checked_name(table)) and not is_partitioned_by_load(
        spark, table
    ):
        _insert(df, table, load_name)
        return
    partitioned_table = PartitionedTable.create_if_missing(
        spark, table, f"{columns_ddl}, {LOAD_COLUMN} STRING", LOAD_COLUMN
    )
    folder = partitioned_table.new_folder()
    df.write.parquet(folder)
    partitioned_table.attach({load_name or generate_unique_name("load"): folder})


def is_partitioned_by_load(spark: SparkSession, table: str) -> bool:
    """Return whether the table has one partition per load."""
    return LOAD_COLUMN in spark.table(table).columns


def recover_interrupted_insert(spark: SparkSession, table: str) -> bool:
    """Record whether an interrupted insert committed. Return False if that cannot be determined.

    The outcome is inferred from the rows added to the table, so this must run before any of its
    files are rewritten.
    """
    if not (pending_json := table_properties(spark, table).get(_PENDING)):
        return True
    pending_insert = json.loads(pending_json)
    df = spark.table(table)
    if file_count := pending_insert.get("files"):
        files = sorted(
            df.inputFiles(),
            key=lambda file: get_modification_time(spark, unquote(file)),
        )
        if _hash_file_paths(files[:file_count]) != pending_insert["listing"]:
            return False
        df = df.filter(input_file_name().isin(files[file_count:]))
    if (row_count := df.count()) not in (
        pending_insert["before"],
        pending_insert["after"],
    ):
        return False
    load_marker = (
        pending_insert["receipt"] if row_count == pending_insert["after"] else {}
    )
    set_table_properties(spark, table, load_marker | {_PENDING: ""})
    return True


def _insert(df: DataFrame, table: str, load_name: str | None) -> None:
    spark = df.sparkSession
    columns = [name.lower() for name in spark.table(table).columns]
    if sorted(columns) != sorted(df.columns):
        raise ValueError(f"{table} does not have the columns {', '.join(df.columns)}.")
    if not recover_interrupted_insert(spark, table):
        pending_json = table_properties(spark, table)[_PENDING]
        raise RuntimeError(
            f"{table} fits no outcome of the insert in {_PENDING}: {pending_json}."
        )
    if load_name is None:
        df.select(columns).write.insertInto(table)
        return

    df = materialize(df.select(columns))
    row_count, checksum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(20)"))
    ).first()
    load_marker = {_LOADED + load_name: f"{row_count} rows, checksum {checksum}"}
    properties = table_properties(spark, table)
    if load_marker.items() <= properties.items():
        return
    if load_marker.keys() <= properties.keys():
        raise ValueError(
            f"{table} got other rows as {load_name}; load new files under a new name."
        )

    # The file listing identifies the existing rows, so only a table without one needs a row count.
    files = data_files(spark, table)
    base_count = 0 if files else spark.table(table).count()
    pending_insert = {
        "before": base_count,
        "after": base_count + row_count,
        "receipt": load_marker,
    }
    pending_insert |= {"files": len(files), "listing": _hash_file_paths(files)}
    set_table_properties(spark, table, {_PENDING: json.dumps(pending_insert)})
    df.write.insertInto(table)
    set_table_properties(spark, table, load_marker | {_PENDING: ""})


def _hash_file_paths(files: list[str]) -> str:
    return sha256("\n".join(sorted(files)).encode()).hexdigest()
