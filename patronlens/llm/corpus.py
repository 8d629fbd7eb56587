"""Corpus table readers, and column expressions for document identity and the train/test split."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, substring, unhex

_FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the `item_id` and `text` of evaluation items, which must not be trained on."""
        return self._read("benchmark")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: `vec_id` and `embedding`."""
        return self._read("embeddings")

    def training_labels(self, label_column: str) -> DataFrame:
        """Return `doc_id` and `label_column` aliased to `label`, excluding held-out documents."""
        labels = self._read("labels").filter(~is_held_out())
        return labels.select("doc_id", col(label_column).alias("label"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )


def is_held_out() -> Column:
    """Return whether a document is in the 20% held-out test split. False for a null ID."""
    fold = crc32(col("doc_id").cast("string")) % _FOLDS
    return fold.eqNullSafe(0)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit content hash that identifies a text even if IDs are duplicated or null."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
