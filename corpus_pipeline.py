"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output. Quality filtering runs first because it is the
cheapest way to shrink the corpus. Deduplication and decontamination run before source mixing so
that the weights apply to the text actually used. Shuffling runs last to spread out upsampled rows.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stallhouse.llm import recipe
from stallhouse.llm.corpus import read_table
from stallhouse.llm.decontamination import drop_contaminated
from stallhouse.llm.frames import stored
from stallhouse.llm.mixing import mix_sources
from stallhouse.llm.quality import filter_by_quality
from stallhouse.llm.sharding import assign_shards, save_shards
from stallhouse.llm.simhash import drop_near_duplicates
from stallhouse.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources whose documents mostly fail."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, recipe.MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot``."""
    return assign_shards(docs, recipe.SHARDS, recipe.SHUFFLE_SEED)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory.

    The first stage drops null and empty texts, and the second drops duplicate rows. Null ids and
    sources are treated as regular values, texts are never truncated, and an empty corpus yields an
    empty result. Extra columns pass through, except ``shard`` and ``slot``, which are overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one Parquet directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    save_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
