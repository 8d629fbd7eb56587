"""Tests for saving and loading classifiers. The toxic text and slang are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from patronlens.llm.language import LanguageModel, train_language_model
from patronlens.llm.model_files import read_model, write_model
from patronlens.llm.quality import QualityModel, train_quality_model
from patronlens.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.helpers import assert_same_rows, create_df
from tests.llm.made_up_corpus import DOCUMENTS_SCHEMA, generate_prose

MODEL_TYPES = {
    "language": (
        lambda df, _: train_language_model(df),
        LanguageModel,
        LanguageModel.predict,
    ),
    "quality": (train_quality_model, QualityModel, QualityModel.score),
    "toxicity": (train_toxicity_model, ToxicityModel, ToxicityModel.score),
}


@pytest.fixture
def documents(spark):
    texts = [
        generate_prose(n) if n % 4 else f"YOU IDIOT!! GROKK {n}!!" for n in range(80)
    ]
    rows = [
        (n, text, "aa" if n % 4 else "ßß", "a", len(text))
        for n, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def create_labels_df(documents_df):
    return documents_df.select(
        "doc_id", (col("doc_id") % 4 == 0).cast("int").alias("label")
    )


@pytest.mark.parametrize("trained_on", ["documents", "no_documents"])
@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_save_load_round_trip_preserves_scores(
    spark, odd, tmp_path, request, kind, trained_on
):
    train, model_class, score = MODEL_TYPES[kind]
    training_df = request.getfixturevalue(trained_on)
    model_dir = str(tmp_path / "model [1]")
    model = train(training_df, create_labels_df(training_df))
    model.save(spark, model_dir)
    loaded_model = model_class.load(spark, model_dir)
    rows = odd.select(
        score(model, col("text")), score(loaded_model, col("text"))
    ).collect()
    assert rows and all(before == after for before, after in rows)


def test_loaded_model_scores_streaming_input(spark, documents, tmp_path):
    model_dir, input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    train_quality_model(documents, create_labels_df(documents)).save(spark, model_dir)
    columns = "doc_id", QualityModel.load(spark, model_dir).score(col("text")).alias(
        "score"
    )
    documents.write.parquet(input_dir)

    stream_df = (
        spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(input_dir).select(*columns)
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint_dir).awaitTermination()
    assert_same_rows(spark.read.parquet(output_dir), documents.select(*columns))


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    write_model(spark, model_dir, "quality", size=1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_model(spark, model_dir, "quality", size=2)
    assert read_model(spark, model_dir, "quality") == {"size": 1}
    with pytest.raises(ValueError, match="does not hold a language model"):
        LanguageModel.load(spark, model_dir)


def test_pickled_objects_are_not_loaded(spark, tmp_path):
    write_model(
        spark, str(tmp_path / "model"), "quality", weights=np.array([print], object)
    )
    with pytest.raises(ValueError, match="allow_pickle"):
        read_model(spark, str(tmp_path / "model"), "quality")
