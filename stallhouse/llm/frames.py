"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.session import scratch_path, with_isolated_session

_MANTISSA_BITS = 53
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new Parquet directory and clean up shuffle files when the job finishes.

    Shuffle files can be as large as the corpus, and would otherwise remain until the next garbage
    collection.
    """
    with_isolated_session(df, {_SHUFFLE_CLEANUP_CONF: "true"}).write.parquet(
        path, compression="zstd"
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics for
    deciding whether to broadcast the table.
    """
    path = scratch_path(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that is deterministic across task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt_in_turn(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition ``df`` round-robin by a column of consecutive integer ids.

    Hash partitioning a few large groups would give some tasks several groups and others none.
    """
    cast_df = df.withColumn(id_column, F.col(id_column).cast("int"))
    return cast_df.repartitionById(get_shuffle_partitions(df), id_column)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def document_key() -> Column:
    """Build a document key that handles null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.when(~key["unnamed"], key["id"])


def with_packed_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input into a ``row`` struct to avoid name collisions, and add the given columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )
