"""SimHash near-duplicate detection: similar texts get fingerprints close in Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stallhouse.llm.frames import (
    document_key,
    doc_id_from_key,
    text_or_empty,
    with_packed_row,
)
from stallhouse.llm.hamming import FINGERPRINT_BITS, find_similarity_edges
from stallhouse.operators.graph import connected_components
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize

# Hash and count shingles in batches of this size, so that per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance at which two fingerprints match."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed long.

        The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle
        counts. A text shorter than a shingle is treated as one shingle; one with no words gives 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        num_shingles = len(words) - width + 1 if words else 0
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            batch = np.fromiter(
                hashes, ">u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
            )
            votes += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * votes > num_shingles).tobytes(), "big", signed=True
        )


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array(
                [simhash.fingerprint(text.as_py()) for text in batch["text"]], "i8"
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": hashes})

    keyed = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    schema = keyed.select("key", F.lit(0).cast("long").alias("fingerprint")).schema
    return keyed.mapInArrow(fingerprint_batches, schema)


def _find_group_representatives(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the minimum document key in its group.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        find_similarity_edges(distinct, simhash.max_distance)
    )
    members = join_dimension(
        distinct, components.toDF("fingerprint", "component"), "fingerprint"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("key").alias("leader"))
    return join_dimension(members, representatives, "component", "inner").select(
        "fingerprint", "leader"
    )


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the minimum id in the connected component of matching fingerprints; it is
    null only if all ids in the component are null. Null, empty and blank texts have fingerprint 0
    and are matched like any other. Tied bits resolve to 0. Duplicate rows are preserved.
    """
    fingerprints = materialize(_compute_fingerprints(docs, simhash))
    representatives = _find_group_representatives(fingerprints, simhash)
    return join_dimension(fingerprints, representatives, "fingerprint", "inner").select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        doc_id_from_key(F.col("leader")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text and then by the remaining values, so the result is deterministic.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, simhash), simhash
    )
    keys_to_keep = representatives.select(F.col("leader").alias("key")).distinct()
    candidates = with_packed_row(docs, key=document_key()).join(
        keys_to_keep, "key", "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    return candidates.withColumn("turn", row_num).filter("turn = 1").select("row.*")
