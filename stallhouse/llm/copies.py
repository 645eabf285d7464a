"""Handle data skew caused by large groups of duplicate rows.

Identical rows have identical hashes, so deterministic salting cannot split them. A hot key (a
*crowd* in this API) is a duplicate group that would fill much of a task. It is shuffled as a single
row with a count, then expanded again across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.frames import get_shuffle_partitions, stored
from stallhouse.operators.joins import join_dimension, unseen_rows
from stallhouse.session import materialize

# A duplicate group is a hot key if it exceeds this fraction of a task's bytes.
_HOT_KEY_FRACTION = 1 / 8


class DuplicateCounts:
    """Duplicate counts for ``df``, which must have a ``digest`` shared only by identical rows.

    ``groups`` holds the ``copies`` count of every digest, and ``crowds`` only those of hot keys.
    There are at most eight hot keys per ``task_bytes`` of ``total_bytes``. ``size`` is an
    expression for a row's size in bytes.
    """

    def __init__(self, df: DataFrame, size: Column, task_bytes: int):
        counts_df = materialize(
            df.groupBy("digest").agg(
                F.count("*").alias("copies"), F.sum(size).alias("bytes")
            )
        )
        is_hot_key = (F.col("copies") > 1) & (
            F.col("bytes") > task_bytes * _HOT_KEY_FRACTION
        )
        self.rows = df
        self.total_bytes = counts_df.agg(F.sum("bytes")).first()[0] or 0
        self.groups = counts_df.drop("bytes")
        self.crowds = stored(counts_df.filter(is_hot_key).drop("bytes"), "crowds")

    def uncrowded_rows(self) -> DataFrame:
        """Return all rows whose digest is not a hot key, including duplicates."""
        return unseen_rows(self.rows, self.crowds, ["digest"])

    def merged_crowds(self) -> DataFrame:
        """Return one row per hot key with its ``copies``. Each task shuffles a key only once.

        The result is written to storage because Spark would not reuse a shuffle downstream of
        this aggregate.
        """
        hot_df = join_dimension(self.rows, self.crowds, "digest", "inner")
        return stored(hot_df.dropDuplicates(["digest"]), "crowd-rows")


def explode_copies(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repeat each row ``copies`` times (must be positive), numbered from 1 in ``copy``.

    Rows are first exploded into chunks of about ``sqrt(copies)`` copies, which are repartitioned
    by ``key_columns`` and chunk start before being expanded. The partition count is explicit
    because AQE would see only the small unexpanded chunks and coalesce them again.
    """
    copies = F.col("copies").cast("long")
    start = F.col("copy")
    chunk_size = F.ceil(F.sqrt(copies))
    chunks = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), copies, chunk_size))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *key_columns, "copy")
    copy_numbers = F.sequence(start, F.least(start + chunk_size - 1, copies))
    return repartitioned.withColumn("copy", F.explode(copy_numbers)).drop("copies")
