"""A quality classifier: train subword embeddings on a bounded sample of labelled texts, then score all texts."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from plumbline.llm import subwords
from plumbline.llm.rows import ROW_KEY_COLUMNS, row_key
from plumbline.llm.subwords import Model, Hyperparameters
from plumbline.llm.texts import make_text_udf, utf8_bytes
from plumbline.session import scratch_table, small_frame

MAX_SAMPLE_ROWS = 6000
MAX_SAMPLE_BYTES = 24 << 20
THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: Hyperparameters = Hyperparameters(),
    *,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Model:
    """Train a binary classifier to predict the 0/1 ``labels`` using only the texts in ``docs``.

    Training uses a seeded random sample of untruncated texts, limited to ``sample_rows`` rows and ``sample_bytes``
    total bytes. Null ids, other label values and ids with conflicting labels are dropped, and rows are deduplicated.
    With no training examples, every text scores 0.5.
    """
    valid_df = labels.select(
        col(id_col).alias("id"), col(label_col).alias("label")
    ).filter("label IN (0, 1)")
    consistent_df = (
        valid_df.groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("top"))
        .filter("label = top")
    )
    matched_df = consistent_df.join(
        docs.select(col(id_col).alias("id")), "id", "left_semi"
    )
    hashed_df = matched_df.selectExpr(
        "id", "int(label) AS label", f"xxhash64(id, {settings.seed}) AS draw"
    )
    sampled_df = broadcast(hashed_df.orderBy("draw", "id").limit(sample_rows))
    texts_df = docs.select(
        col(id_col).alias("id"),
        *row_key(id_col, text_col),
        utf8_bytes(text_col).alias("text"),
    )
    examples = _collect_bounded_sample(
        texts_df.join(sampled_df, "id").dropDuplicates(ROW_KEY_COLUMNS),
        sample_rows,
        sample_bytes,
    )
    return subwords.train(
        examples["text"].combine_chunks(), examples["label"].to_pylist(), 2, settings
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` as one Parquet row to a new directory, so later crawls can be scored without retraining."""
    row = (
        json.dumps(asdict(model.settings)),
        model.embeddings.tobytes(),
        model.output.tobytes(),
    )
    small_frame(
        spark, [row], "settings string, embeddings binary, output binary"
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`."""
    settings_json, *matrices = spark.read.parquet(path).first()
    options = json.loads(settings_json)
    settings = Hyperparameters(
        **options | {"gram_lengths": tuple(options["gram_lengths"])}
    )
    embeddings, output = (np.frombuffer(matrix, np.float32) for matrix in matrices)
    return Model(
        settings,
        embeddings.reshape(-1, settings.dimensions),
        output.reshape(settings.dimensions, -1),
    )


def quality_score(text: Column | str, model: Model) -> Column:
    """Return the probability of label 1 for each text, without truncation. Null texts are treated as empty."""
    bucket_logits = model.embeddings @ model.output
    settings = model.settings

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(subwords.predict_proba(texts, bucket_logits, settings)[:, 1])

    return make_text_udf(lambda: score_batch, "double")(text)


def score_documents(
    docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each input row's id, ``score`` and ``predicted`` label, which is 1 if the score is at least ``THRESHOLD``.

    Null texts are treated as empty, and duplicate rows get the same score.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select(id_col, quality_score(text_col, model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_by_quality_score(
    docs: DataFrame,
    model: Model,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(text_col, model) >= threshold)


def _collect_bounded_sample(
    examples_df: DataFrame, sample_rows: int, sample_bytes: int
) -> pa.Table:
    """Collect examples in ``draw`` order up to the row and byte limits, checking sizes before collecting any text."""
    sort_cols = ["draw", *ROW_KEY_COLUMNS]
    staged_df = scratch_table(
        examples_df.withColumn("size", length("text")).filter(
            f"size <= {sample_bytes}"
        ),
        "examples",
    )
    sizes = (
        staged_df.select(*sort_cols, "size")
        .orderBy(sort_cols)
        .limit(sample_rows)
        .toArrow()
    )
    sample_keys = sizes.select(ROW_KEY_COLUMNS).filter(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= sample_bytes
    )
    keys_df = examples_df.sparkSession.createDataFrame(sample_keys)
    return (
        staged_df.join(broadcast(keys_df), ROW_KEY_COLUMNS)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
