"""Predict product categories from product names with a naive Bayes classifier."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.text import fold, is_one_of, is_present
from stallhouse.functions.times import descending_time_key
from stallhouse.models.holdout import assign_split
from stallhouse.session import materialize
from stallhouse.vocabulary import CATEGORIES

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_FEATURES = 1 << 16


def find_uncategorised_products(bronze: DataFrame) -> DataFrame:
    """Return the latest name of each product that has never had a valid category."""
    name_by_recency = F.struct(
        descending_time_key("load_datetime"), F.trim("name").alias("name")
    )
    products = (
        bronze.filter(is_present("product_id"))
        .groupBy(F.trim("product_id").alias("product_id"))
        .agg(
            F.min(F.when(is_present("name"), name_by_recency))["name"].alias("name"),
            F.count_if(is_one_of("category", CATEGORIES)).alias("categorised"),
        )
    )
    return products.filter("name IS NOT NULL AND categorised = 0").drop("categorised")


def train(labelled_df: DataFrame) -> PipelineModel:
    """Learn ``known_category`` from ``name``. The model adds a ``predicted_category``."""
    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        labelled_df
    )
    stages = [
        RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(labelled_df))


def suggest_with_saved_model(bronze: DataFrame, model_path: str) -> DataFrame:
    """A ``predicted_category`` for the uncategorised products of a later snapshot."""
    predictions = PipelineModel.load(model_path).transform(
        find_uncategorised_products(bronze)
    )
    return predictions.select("product_id", "name", "predicted_category")


def suggest_categories(
    products: DataFrame, bronze: DataFrame, model_path: str
) -> DataFrame:
    """Train and save the model, then predict for 'train', held-out 'test' and 'suggest' products.

    If the training set is empty, no model is saved and every product gets the first category.
    """
    labelled_df = products.select(
        "product_id",
        assign_split("product_id"),
        fold("category").alias("known_category"),
        "name",
    )
    unlabelled_df = find_uncategorised_products(bronze).withColumn(
        "row_role", F.lit("suggest")
    )
    dataset = materialize(
        labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
    )
    train_df = dataset.filter(F.col("row_role") == "train")
    if train_df.isEmpty():
        predictions = dataset.withColumn(
            "predicted_category", F.lit(CATEGORIES[0].lower())
        )
    else:
        model = train(train_df)
        model.save(model_path)
        predictions = model.transform(dataset)
    return predictions.select(
        "product_id", "row_role", "known_category", "predicted_category"
    )
