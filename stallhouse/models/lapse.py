"""Predict customer churn with logistic regression on order and click activity."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.times import date_of, instant
from stallhouse.models.holdout import assign_split
from stallhouse.session import materialize

# Lookback windows for counting active days before the cutoff.
_LOOKBACK_DAYS = (90, 180, 365)


def _feature_aggregates() -> dict[str, Column]:
    """Return aggregates over one row per customer and active day; ``age`` is days before cutoff."""
    age = F.col("age")
    order_age = F.when(F.col("ordered"), age)
    features = {
        "days_since_order": F.min(order_age),
        "days_since_first_order": F.max(order_age),
        "days_since_activity": F.min(age),
        "order_days": F.count(order_age),
        "active_days": F.count(age),
    }
    for lookback in _LOOKBACK_DAYS:
        features[f"order_days_{lookback}"] = F.count_if(order_age <= lookback)
        features[f"active_days_{lookback}"] = F.count_if(age <= lookback)
    return features


def build_activity_features(
    orders: DataFrame, clicks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build point-in-time features for each customer who ordered before the cutoff.

    Features count distinct days rather than rows, so duplicate events have no effect. Statuses are
    excluded to avoid data leakage, since they may have arrived after the cutoff.
    """

    def select_activity(
        events: DataFrame, id_column: str, time_column: str, is_order: bool
    ) -> DataFrame:
        return events.filter(
            (F.col(time_column) < instant(cutoff)) & F.isnotnull(id_column)
        ).select(
            F.col(id_column).alias("customer_id"),
            F.datediff(F.lit(cutoff.date()), date_of(time_column)).alias("age"),
            F.lit(is_order).alias("ordered"),
        )

    return (
        select_activity(orders, "customer_id", "order_timestamp", is_order=True)
        .union(select_activity(clicks, "user_id", "event_timestamp", is_order=False))
        .groupBy("customer_id", "age")
        .agg(F.bool_or("ordered").alias("ordered"))
        .groupBy("customer_id")
        .agg(
            *(
                F.log1p(feature).alias(name)
                for name, feature in _feature_aggregates().items()
            )
        )
        .filter(F.isnotnull("days_since_order"))
    )


def train(labelled_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that predicts the boolean ``lapsed`` from ``build_activity_features``."""
    stages = [
        VectorAssembler(inputCols=list(_feature_aggregates()), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        labelled_df.withColumn("label", F.col("lapsed").cast("double"))
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``lapse_probability`` to the output of ``build_activity_features`` for any cutoff."""
    probability = vector_to_array(F.col("probability"))[1].alias("lapse_probability")
    return model.transform(features).select(*features.columns, probability)


def score_with_saved_model(
    orders: DataFrame, clicks: DataFrame, as_of: datetime, model_path: str
) -> DataFrame:
    """Return each customer's ``lapse_probability`` at ``as_of`` without retraining."""
    predictions = score(
        PipelineModel.load(model_path), build_activity_features(orders, clicks, as_of)
    )
    return predictions.select("customer_id", "lapse_probability")


def predict_churn(
    orders: DataFrame, clicks: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save the model, then score 'train' and held-out 'test' customers.

    A customer is labelled ``lapsed`` if they have no orders at or after the cutoff. If the training
    set is empty, no model is saved and every probability is 0.5.
    """
    labels = orders.groupBy("customer_id").agg(
        (F.max("order_timestamp") < instant(cutoff)).alias("lapsed")
    )
    labelled_df = build_activity_features(orders, clicks, cutoff).join(
        labels, "customer_id"
    )
    dataset = materialize(labelled_df.select("*", assign_split("customer_id")))
    train_df = dataset.filter(F.col("row_role") == "train")
    if train_df.isEmpty():
        predictions = dataset.withColumn("lapse_probability", F.lit(0.5))
    else:
        model = train(train_df)
        model.save(model_path)
        predictions = score(model, dataset)
    return predictions.select("customer_id", "row_role", "lapsed", "lapse_probability")
