"""Test corpus builders. All texts, hosts and languages are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_arrow_table, make_df
from tests.comparing import get_physical_plan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key host path item words origin kept rate draw size turn fingerprint digest bucket copy "
    "carried block score language count content head value0 overlap"
).split()


def generate_text(
    seed, num_words: int, alphabet: str = "abcdefghijklmnop", vocabulary: int = 20_000
) -> str:
    """Generate ``num_words`` synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)

    def random_word() -> str:
        word_rng = random.Random(int(vocabulary ** rng.random()))
        return "".join(word_rng.choices(alphabet, k=word_rng.randint(3, 8)))

    return " ".join(random_word() for _ in range(num_words))


def make_documents_df(spark: SparkSession, *rows) -> DataFrame:
    """Build a DataFrame of documents from tuples or plain texts.

    Plain texts get their zero-based position as the ID, and a default language and source.
    """
    records = [
        row if isinstance(row, tuple) else (n, row, "en", "s")
        for n, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMAS["documents"], records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *(F.lit(f"my {name}").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]),
    )


def assert_shuffle_reused(executed_df: DataFrame) -> None:
    """Assert that the executed plan reuses the exchange that repartitions the full rows."""
    assert re.search(
        "ReusedExchange .*shufflepartitionidpassthrough", get_physical_plan(executed_df)
    )


def write_corpus(output_dir: Path, **rows_by_table: list) -> str:
    """Write all corpus tables, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "s"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r", "en", "s"),
    (None, generate_text("no id", 40), "en", None),
    (None, None, None, None),
    (4, generate_text("twice", 30), "en", "s"),
    (4, generate_text("twice", 30), "en", "s"),
    (4, generate_text("same id", 30), "fr", "t"),
    (5, generate_text("long", 70_000), "en", "s"),
    (6, "x" * 20_000, "en", "t"),
    (7, "ÉTÉ Été 😀 <b>#1</b>\x00 İ ß\nÉTÉ\nÉTÉ\n \n \n漢字 12", "fr", ""),
    (-(2**63), "1 2 3 ...", "en", "t"),
]
