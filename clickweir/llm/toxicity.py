"""Toxicity scoring with a bag-of-subwords classifier trained on labelled documents."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.blocks import make_text_udf
from clickweir.llm.rows import document_id, sanitized_text
from clickweir.llm.sampling import SampleBound, sample_texts
from clickweir.llm.subword_model import (
    SubwordSettings,
    SubwordModel,
    Subwords,
    fit_model,
    softmax,
)
from clickweir.operators.lookup import join_lookup
from clickweir.workspace import materialize, materialize_with_metrics

THRESHOLD = 0.5
TRAINING_SAMPLE = SampleBound(rows=8_000, bytes=24 * 2**20)
SETTINGS = SubwordSettings(sizes=range(3, 8), padding=500)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = TRAINING_SAMPLE,
    settings: SubwordSettings = SETTINGS,
) -> SubwordModel:
    """Fit a model on a bounded sample of the full texts labelled in `labels` (`doc_id`, `toxic`).

    Both classes are sampled alike, and the bias is then corrected for the true class priors.
    Labels with a null or no matching document are ignored; a document with several labels is toxic
    if any is nonzero. If there are no toxic documents, the model scores every text 0.
    """
    matched_labels, counts = materialize_with_metrics(
        labels.filter(F.col("toxic").isNotNull())
        .groupBy(document_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("label"))
        .join(
            docs.select(document_id()).distinct().hint("merge"), "doc_id", "left_semi"
        ),
        [
            F.count_if(~F.col("label")).alias("clean"),
            F.count_if("label").alias("toxic"),
        ],
    )
    clean, toxic = (
        matched_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_bound.rows)
        for label in (False, True)
    )
    labelled = join_lookup(
        docs.select(document_id(), "text"),
        materialize(clean.union(toxic)),
        ["doc_id"],
        "inner",
    )
    texts = {
        label: stratum.texts
        for label, stratum in sample_texts(labelled, sample_bound).items()
    }
    model = fit_model([texts.get(False, []), texts.get(True, [])], settings)
    log_odds = (
        np.log(counts["toxic"] / max(counts["clean"], 1))
        if counts["toxic"]
        else -np.inf
    )
    return replace(model, bias=model.bias + [0, log_odds])


def with_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score`, the probability that the text is toxic, and `predicted` (1 or 0).

    Only the text is scored, without truncation. Null and empty texts score like a text with no
    informative words. All rows and other columns are preserved; empty input produces empty output.
    """
    scored = docs.withColumn("score", _toxicity_score(docs.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which `with_toxicity` predicts 0, with their columns unchanged."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < threshold)


def _toxicity_score(spark: SparkSession, model: SubwordModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        logits = broadcast_model.value.logits(
            Subwords(texts, broadcast_model.value.settings)
        )
        return pa.array(softmax(logits)[:, 1])

    return make_text_udf(spark, score_texts, "double")(sanitized_text())
