"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")
