"""Segment customers by recency, frequency and monetary value (RFM) with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.session import materialize

_RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")


def segment_customers(
    totals: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` number to each customer's totals.

    RFM features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    log_features = array_to_vector(F.array(*(F.log1p(name) for name in _RFM_COLUMNS)))
    features_df = materialize(totals).withColumn("logarithms", log_features)
    if features_df.isEmpty():
        return features_df.select(*totals.columns, F.lit(0).alias("segment"))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).select(*totals.columns, "segment")
