"""Deterministic train/test split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# IDs are random hex strings, so these suffixes give a reproducible holdout of about 20%.
TEST_ID_SUFFIXES = ("0", "1", "2")


def assign_split(id_column: str) -> Column:
    """Return a ``row_role`` column: 'test' for held-out IDs, otherwise 'train'."""
    is_test = F.substring(id_column, -1, 1).isin(*TEST_ID_SUFFIXES)
    return F.when(is_test, "test").otherwise("train").alias("row_role")
