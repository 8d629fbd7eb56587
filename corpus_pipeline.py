"""Five-stage pipeline that turns a raw corpus into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage takes the SparkSession, the previous stage's output, and the corpus directory, which
contains the quality labels and the benchmark. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

import argparse
import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from patronlens.llm import decontamination, near_duplicates, packing, plans, secret_scan
from patronlens.llm.corpus import Corpus
from patronlens.session import build_session
from patronlens.sources.filesystem import escape_glob, iter_matching_paths
from patronlens.workspace import new_folder, generate_unique_name

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including all with null, empty or blank text.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    model = plans.quality_model(Corpus(spark, sf_dir))
    return docs.filter(model.score(col("text")) >= plans.LEAST_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id.

    Null ids sort last. Texts with no words never match another document and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    matches = decontamination.find_benchmark_matches(
        docs, Corpus(spark, sf_dir).benchmark()
    )
    return decontamination.drop_contaminated(docs, matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. Other rows are unchanged."""
    spans_col = generate_unique_name("secrets")
    scanned = secret_scan.with_secret_spans(docs, name=spans_col)
    masked = scanned.withColumn(
        "text", secret_scan.redact_spans(col("text"), col(spans_col))
    )
    length = when(size(spans_col) > 0, F.length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", length).drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack rows, returning each chunk's ids and position. Null text counts as empty."""
    return plans.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]] = STAGES,
    work_folder: str | None = None,
) -> DataFrame:
    """Run the stages on the corpus documents, writing each stage's output to `work_folder`.

    `work_folder` defaults to a new directory in the shared folder. Pass an interrupted run's
    directory to resume after its last completed stage; the corpus must not have changed since.
    """
    folder = (work_folder or new_folder(spark, "corpus")).rstrip("/")
    docs = Corpus(spark, sf_dir).documents()
    source = str(sf_dir)
    for name, stage in stages:
        # Hash the input name so that output from another corpus or attempt is never reused.
        prefix = f"{name}_{hashlib.sha256(source.encode()).hexdigest()[:16]}"
        source = _find_completed_output(spark, folder, prefix)
        if source is None:
            source = generate_unique_name(prefix)
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{source}")
        docs = spark.read.parquet(escape_glob(f"{folder}/{source}"))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "The stage %s left %d rows in %s/%s.",
                name,
                docs.count(),
                folder,
                source,
            )
    return docs


def _find_completed_output(spark: SparkSession, folder: str, prefix: str) -> str | None:
    markers = iter_matching_paths(
        spark, escape_glob(f"{folder}/{prefix}") + "_*/_SUCCESS"
    )
    return next((marker.split("/")[-2] for marker in markers), None)


def main() -> None:
    """Clean the corpus given on the command line and write its sequences with their ids."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the training sequences")
    parser.add_argument(
        "--work-folder", help="keeps each stage's result; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    packed = run(spark, args.corpus, work_folder=args.work_folder)
    packing.assemble_sequences(packed).write.parquet(args.output)


if __name__ == "__main__":
    main()
