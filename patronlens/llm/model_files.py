"""Save and load trained models on any file system that Spark can write to.

A model is stored as a single Parquet row of JSON and plain arrays. Nothing is pickled, so loading a
model does not execute arbitrary code.
"""

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from patronlens.sources.filesystem import escape_glob

_SCHEMA = "kind string, settings string, arrays binary"


def write_model(spark: SparkSession, path: str, kind: str, **fields) -> None:
    """Write the model's `fields` (NumPy arrays or JSON values) to `path`, which must not exist."""
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    settings = {name: value for name, value in fields.items() if name not in arrays}
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    row = {"kind": kind, "settings": json.dumps(settings), "arrays": buffer.getvalue()}
    spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)


def read_model(spark: SparkSession, path: str, kind: str) -> dict:
    """Read the fields saved by `write_model`.

    Raises ValueError unless `path` contains exactly one model, and it is of the given `kind`.
    """
    rows = spark.read.schema(_SCHEMA).parquet(escape_glob(path)).take(2)
    if [row.kind for row in rows] != [kind]:
        raise ValueError(f"{path} does not hold a {kind} model.")
    with np.load(io.BytesIO(rows[0].arrays), allow_pickle=False) as arrays:
        return {**json.loads(rows[0].settings), **arrays}
