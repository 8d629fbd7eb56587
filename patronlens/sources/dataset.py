"""A folder of Parquet tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronlens import schemas


@dataclass(frozen=True)
class Dataset:
    """The source tables under `folder`, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the table's path, which can be a single file or a folder of files."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def purchases(self) -> DataFrame:
        """Read the invoice lines."""
        return self._read("user_purchase", schemas.PURCHASES_SCHEMA)

    def reviews(self) -> DataFrame:
        """Read the raw vendor reviews, including resent duplicates and edited versions."""
        return self._read("movie_review", schemas.REVIEWS_SCHEMA)

    def judged_reviews(self) -> DataFrame:
        """Read the reviews with manually labeled sentiment."""
        return self._read("labeled_review", schemas.LABELED_REVIEWS_SCHEMA)

    def stop_words(self) -> DataFrame:
        """Read the manually maintained stop word list."""
        return self._read("stop_words", schemas.STOP_WORDS_SCHEMA)

    def keywords(self) -> DataFrame:
        """Read the manually maintained list of weighted sentiment keywords."""
        return self._read("review_keywords", schemas.KEYWORDS_SCHEMA)

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))
