"""Predict whether an add-to-cart event will be followed by a purchase."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.purchases import compute_cart_outcomes
from clickweir.operators.lookup import join_lookup, narrowed_to
from clickweir.workspace import materialize_with_metric

# Target-encoded key columns, each with the cart count at which an id's history gets half weight.
SMOOTHING_CART_COUNTS = {"user_id": 5, "product_id": 20}

# Carts that match at this precision form one weighted example, which bounds the training set size.
FEATURE_DECIMALS = 3


@dataclass(frozen=True)
class PurchaseModel:
    """Logistic regression on the purchase propensities of a cart's user and product.

    Each history table holds, per id, the number of `carts` and the `surplus` of purchases over the
    number expected at the global conversion rate. Unseen ids default to the global average.
    """

    classifier: LogisticRegressionModel
    histories: dict[str, DataFrame]

    @classmethod
    def train(cls, events: DataFrame, path: str) -> PurchaseModel:
        """Train on `events` and save the model to a new folder."""
        spark = events.sparkSession
        label = F.col("purchased").cast("double")
        smoothed_rate = (F.count_if("purchased") + 1) / (F.count("*") + 2)
        carts, base_rate = materialize_with_metric(
            compute_cart_outcomes(events), smoothed_rate
        )
        for key in SMOOTHING_CART_COUNTS:
            history = carts.groupBy(F.col(key).cast("bigint").alias(key)).agg(
                F.count("*").alias(f"{key}_carts"),
                F.sum(label - base_rate).alias(f"{key}_surplus"),
            )
            history.write.parquet(f"{path}/{key}")
        histories = _read_histories(spark, path)

        # Leave-one-out encoding: exclude each cart from its own histories to avoid target leakage.
        propensities = _build_propensity_features(
            own_carts=1, own_surplus=label - base_rate
        )
        features = F.array(
            [F.round(propensity, FEATURE_DECIMALS) for propensity in propensities]
        )
        # Add one neutral example per class so the fit is well defined with little or no data.
        neutral_features = F.lit([0.0] * len(SMOOTHING_CART_COUNTS))
        examples = (
            _join_histories(carts, histories)
            .select(label.alias("label"), features.alias("features"))
            .union(spark.range(2, numPartitions=1).select("id", neutral_features))
            .groupBy("label", "features")
            .count()
            .withColumn("features", array_to_vector("features"))
        )
        classifier = LogisticRegression(regParam=1e-3, tol=1e-5, weightCol="count").fit(
            examples
        )
        classifier.save(f"{path}/classifier")
        return cls(classifier, histories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PurchaseModel:
        classifier = LogisticRegressionModel.load(f"{path}/classifier")
        return cls(classifier, _read_histories(spark, path))

    def narrowed_to(self, carts: DataFrame) -> PurchaseModel:
        """Return a copy with the histories filtered to the ids in a small batch of carts."""
        filtered_histories = {
            key: narrowed_to(history, carts, [F.col(key).cast("bigint")])
            for key, history in self.histories.items()
        }
        return PurchaseModel(self.classifier, filtered_histories)

    def score(self, carts: DataFrame) -> DataFrame:
        """Append `score`, the probability of a purchase."""
        terms = zip(self.classifier.coefficients.tolist(), _build_propensity_features())
        log_odds = self.classifier.intercept + sum(
            weight * feature for weight, feature in terms
        )
        score = (1 / (1 + F.exp(-log_odds))).alias("score")
        return _join_histories(carts, self.histories).select(*carts.columns, score)


def evaluate_predictions(predictions: DataFrame) -> dict:
    """Compute ROC AUC and calibration metrics from the `purchased` and `score` columns."""
    labelled = predictions.select(
        F.col("purchased").cast("double").alias("label"), "score"
    )
    metrics = labelled.agg(
        F.count("*").alias("carts"),
        F.avg("label").alias("purchased_share"),
        F.avg("score").alias("mean_score"),
    ).first()
    has_both_classes = metrics.carts > 0 and 0 < metrics.purchased_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return {**metrics.asDict(), "area_under_roc": auc}


def _read_histories(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    def read_history(key: str) -> DataFrame:
        schema = f"{key} bigint, {key}_carts bigint, {key}_surplus double"
        return spark.read.schema(schema).parquet(f"{path}/{key}")

    return {key: read_history(key) for key in SMOOTHING_CART_COUNTS}


def _join_histories(carts: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    for key, history in histories.items():
        carts = join_lookup(carts, history, [key])
    return carts


def _build_propensity_features(
    own_carts: int = 0, own_surplus: Column | float = 0.0
) -> list[Column]:
    propensities = [
        (F.col(f"{key}_surplus") - own_surplus)
        / (F.col(f"{key}_carts") - own_carts + smoothing)
        for key, smoothing in SMOOTHING_CART_COUNTS.items()
    ]
    return [F.coalesce(propensity, F.lit(0.0)) for propensity in propensities]
