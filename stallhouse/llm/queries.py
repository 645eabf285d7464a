"""Named queries that each run one operator on a corpus folder with its production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.llm import recipe, warc
from stallhouse.llm.archive import Archive
from stallhouse.llm.backoff import score_documents
from stallhouse.llm.corpus import read_table
from stallhouse.llm.decontamination import find_leaks
from stallhouse.llm.frames import document_key, doc_id_from_key, stored, text_or_empty
from stallhouse.llm.language import fit_languages, identify_languages
from stallhouse.llm.mixing import resample_documents, compute_sampling_rates
from stallhouse.llm.quality import evaluate_quality
from stallhouse.llm.sharding import assign_shards, save_shards
from stallhouse.llm.simhash import find_near_duplicate_groups
from stallhouse.llm.toxicity import fit_toxicity, score_toxicity
from stallhouse.llm.url_rules import evaluate_urls
from stallhouse.llm.words import word_count
from stallhouse.operators.joins import join_dimension
from stallhouse.session import scratch_path

# DuckDB reference SQL used to validate the queries of the same names.
_SQL = Path(__file__).with_name("sql")
URL_VERDICTS_SQL = (_SQL / "url_verdicts.sql").read_text(encoding="utf-8")
QUALITY_VERDICTS_SQL = (_SQL / "quality_verdicts.sql").read_text(encoding="utf-8")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id are always held out."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return F.coalesce(assigned_fold == fold, F.lit(True)).alias("held_out")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in recipe.URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return evaluate_urls(read_table(spark, folder, "pages"), rules)


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's fluency with a leave-one-out trigram model."""
    return score_documents(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records, and return each record's metadata."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.store_pages(read_table(spark, folder, "pages"), recipe.CRAWL_TIME)
    head = F.col("head")
    return archive.records().select(
        warc.parse_page_id(warc.extract_header_field(head, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.octet_length("content").cast("long").alias("payload_bytes"),
        F.sha1("content").alias("payload_digest"),
        warc.extract_header_field(head, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.extract_header_field(head, "WARC-Refers-To")).alias(
            "refers_to"
        ),
        F.octet_length(warc.serialise_record()).cast("long").alias("record_bytes"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shards balanced by row count, and return the output manifest."""
    docs = read_table(spark, folder, "documents")
    sharded_docs = assign_shards(docs, recipe.SHARDS, recipe.SHUFFLE_SEED)
    shards = save_shards(sharded_docs, scratch_path(spark, "shards"))
    text = text_or_empty().cast("binary")
    return shards.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus, and return each document's sampled word count and source target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    join_keys = [document_key().alias("key"), source_key]
    sizes = stored(
        docs.select(*join_keys, word_count(text_or_empty()).alias("size")), "sizes"
    )
    rates = compute_sampling_rates(
        sizes.select("origin.source", "size"), recipe.MIXTURE, F.col("size")
    )
    resampled = resample_documents(docs, rates, recipe.MIXTURE.seed).select(*join_keys)
    # Divide the sampled copies evenly among duplicate input rows.
    copies_per_row = F.count_if(F.isnull("size")) / F.count("size")
    combined = sizes.unionByName(resampled, allowMissingColumns=True)
    copy_counts = combined.groupBy("key", "origin").agg(
        copies_per_row.cast("long").alias("copies")
    )
    targets = rates.select(source_key, "source_size", "target")
    return join_dimension(
        join_dimension(sizes, copy_counts, ["key", "origin"]), targets, "origin"
    ).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "origin.source",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity, holding a fifth of the labels out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(5, 0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the rules."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items, if any, each document quotes or paraphrases."""
    docs = read_table(spark, folder, "documents")
    return find_leaks(docs, read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text, holding a quarter out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(4, 2)
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )
