"""Score documents with a stupid-backoff n-gram language model.

A term's score is ``count(context, term) / count(context)`` for the longest context it was observed
with, multiplied by a fixed penalty for each backoff step (Brants et al., "Large Language Models in
Machine Translation", 2007). The model is a count table partitioned by n-gram hash, and is never
loaded into memory in full:

1. Explode each block of documents into its distinct n-grams. A block emits each n-gram once,
   regardless of its frequency, which avoids partition skew.
2. Join each partition of the count table to the n-grams that hash to it.
3. Shuffle the counts back to their blocks and sum the term scores per document.

The n-grams sent from one block to one partition are shuffled as a single row of compressed columns,
at about six bytes per n-gram. This is efficient when a row holds at least a hundred n-grams, so set
``block_bytes`` to at least ``sqrt(1000 * corpus bytes)``: 32 MB for a 1 TB corpus, or 320 MB for
100 TB. A task needs about 25 times ``block_bytes`` of memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.copies import DuplicateCounts, explode_copies
from stallhouse.llm.frames import dealt_in_turn, document_key, select_id_and_text
from stallhouse.llm.words import Terms, positions_within_runs, run_start_mask

BLOCK_BYTES = 8 << 20

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "n": pa.int32(),
        "shard": pa.int64(),
        "shards": pa.int64(),
        "grams": pa.binary(),
        "counts": pa.binary(),
    }
)
_COUNTS_DDL = "block long, n int, shard long, shards long, grams binary, counts binary"
_TOTALS_DDL = "block long, n int, shard long, totals binary"
_BLOCK_DDL = "block long, doc_id long, copies long, text binary"
_SCORE_DDL = (
    "doc_id long, copies long, n_terms long, log10_score double, perplexity double, "
    "matches array<long>"
)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that leading zeros take almost no space."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    writer = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        writer.compress(plane.tobytes()) + writer.flush(flush_mode) for plane in planes
    ]
    return b"".join([*chunks, writer.flush()])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _pack_sorted(grams: np.ndarray) -> bytes:
    return _pack(np.diff(grams, prepend=np.uint64(0)))


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array(
            [compress(text.as_buffer()) for text in batch["text"]], pa.binary()
        )
        yield batch.select(["block", "doc_id", "copies"]).append_column("text", texts)


def _tokenize_block(block: pa.Table) -> Terms:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = (
        decompress(text.as_buffer()).decode(errors="replace") for text in block["text"]
    )
    return Terms.of(pa.array(texts, pa.large_string(), size=len(block)))


def _hash_ngrams(
    terms: Terms, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n, a mask of the terms that end an n-gram, and the n-gram hashes, for n in 0..order.

    Every term ends the empty n-gram, so its count is the number of terms in the corpus.
    """
    term_hashes = terms.hashes()
    positions = positions_within_runs(terms.lengths).astype(np.int32)
    grams = np.zeros_like(term_hashes)
    yield 0, positions >= 0, grams
    for n in range(1, order + 1):
        grams = np.roll(grams, 1) * _HASH_MULTIPLIER
        grams ^= grams >> _HASH_SHIFT
        grams += term_hashes
        end_mask = positions >= n - 1
        yield n, end_mask, grams[end_mask]


def _count_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the sorted distinct n-grams and their counts, weighted by ``copies``."""
    terms = _tokenize_block(block)
    extra_copies = block["copies"].to_numpy() - 1
    dup_doc_mask = extra_copies > 0
    dup_term_mask = np.repeat(dup_doc_mask, terms.lengths)
    extra_counts = np.repeat(extra_copies[dup_doc_mask], terms.lengths[dup_doc_mask])
    for n, end_mask, grams in _hash_ngrams(terms, order):
        distinct, counts = np.unique(grams, return_counts=True)
        np.add.at(
            counts,
            np.searchsorted(distinct, grams[dup_term_mask[end_mask]]),
            extra_counts[end_mask[dup_term_mask]],
        )
        yield n, distinct, counts


def _sum_partition_counts(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a partition's distinct n-grams, their totals, and each row's indices into them."""
    row_grams = [np.cumsum(_unpack(grams)) for grams in rows["grams"]]
    grams, inverse = np.unique(np.concatenate(row_grams), return_inverse=True)
    totals = np.zeros(len(grams), np.uint64)
    indices_by_row = np.split(
        inverse, np.cumsum([len(hashes) for hashes in row_grams])[:-1]
    )
    for indices, counts in zip(indices_by_row, rows["counts"]):
        if counts.is_valid:
            totals[indices] += _unpack(counts)
    return grams, totals, indices_by_row


def _merge_partition(rows: pa.Table) -> pa.Table:
    grams, totals, _ = _sum_partition_counts(rows)
    merged = {"block": None, "grams": _pack_sorted(grams), "counts": _pack(totals)}
    return pa.Table.from_pylist(
        [rows.slice(0, 1).to_pylist()[0] | merged], _COUNTS_SCHEMA
    )


def _join_partition(rows: pa.Table) -> pa.Table:
    """Look up the total counts of each block's n-grams, preserving their input order."""
    _, totals, indices_by_row = _sum_partition_counts(rows)
    query_mask = rows["block"].is_valid()
    packed = [
        _pack(totals[idx])
        for idx, is_query in zip(indices_by_row, query_mask.to_pylist())
        if is_query
    ]
    key_schema = pa.schema(map(_COUNTS_SCHEMA.field, ["block", "n", "shard"]))
    keys = rows.select(key_schema.names).cast(key_schema).filter(query_mask)
    return keys.append_column("totals", pa.array(packed, pa.binary()))


def _count_within_documents(
    gram_indices: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """For each n-gram occurrence, return that n-gram's count within the same document."""
    pairs = doc_indices.astype(np.int64) << 32 | gram_indices
    _, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    return counts[inverse]


@dataclass(frozen=True)
class StupidBackoff:
    """Model settings: maximum n-gram order, penalty per backoff step, and text bytes per block."""

    order: int = 3
    penalty: float = 0.4
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.order < 1 or not 0 < self.penalty <= 1 or self.block_bytes < 1:
            raise ValueError(
                "order and block_bytes must be positive, and penalty within (0, 1]"
            )


def _score_block(
    block: pa.Table, block_totals: pa.Table, model: StupidBackoff, leave_one_out: bool
) -> pa.Table:
    terms = _tokenize_block(block)
    doc_indices = terms.owners()
    lengths = terms.lengths
    block_totals = block_totals.sort_by("shard")
    matched_order = np.zeros(len(doc_indices), np.int8)
    for n, end_mask, grams in _hash_ngrams(terms, model.order):
        counts = np.zeros(len(doc_indices))
        if len(grams):
            totals = block_totals["totals"].filter(
                pa.array(block_totals["n"].to_numpy() == n)
            )
            gram_indices = np.unique(grams, return_inverse=True)[1]
            counts[end_mask] = np.concatenate([_unpack(packed) for packed in totals])[
                gram_indices
            ]
            if leave_one_out:
                counts[end_mask] -= (
                    _count_within_documents(gram_indices, doc_indices[end_mask])
                    if n
                    else lengths[doc_indices]
                )
        if n == 0:
            relative_freqs = 1 / (counts + 1)
            context_counts = counts
        else:
            seen = (counts > 0) & (context_counts > 0)
            np.divide(counts, context_counts, out=relative_freqs, where=seen)
            matched_order[seen] = n
            context_counts = np.roll(counts, 1)
    backoff_steps = (
        np.minimum(positions_within_runs(lengths) + 1, model.order) - matched_order
    )
    term_scores = np.log10(relative_freqs) + backoff_steps * np.log10(model.penalty)
    doc_scores = np.bincount(doc_indices, term_scores, len(block)).astype(float)
    matches = [
        np.bincount(doc_indices[matched_order == n], minlength=len(block))
        for n in range(model.order + 1)
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "copies": block["copies"],
            "n_terms": lengths.astype(np.int64),
            "log10_score": doc_scores,
            "perplexity": pa.array(
                10 ** (-doc_scores / np.maximum(lengths, 1)), mask=lengths == 0
            ),
            "matches": pa.array(np.transpose(matches).tolist(), pa.list_(pa.int64())),
        }
    )


def _build_blocks(docs: DataFrame, model: StupidBackoff) -> tuple[DataFrame, int]:
    """Return the documents, compressed and partitioned into blocks, and the number of blocks.

    A hot key (a large group of rows with the same id and text) is collapsed into one row with a
    ``copies`` count.
    """
    texts = select_id_and_text(docs).withColumn("digest", document_key())
    dup_counts = DuplicateCounts(
        texts, F.octet_length("text").cast("long") + 16, model.block_bytes
    )
    num_blocks = max(-(-dup_counts.total_bytes // model.block_bytes), 1)
    non_hot_df = dup_counts.uncrowded_rows().withColumn("copies", F.lit(1).cast("long"))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias("block")
    blocks = non_hot_df.unionByName(dup_counts.merged_crowds()).select(
        block, "doc_id", "copies", "text"
    )
    return (
        dealt_in_turn(blocks.mapInArrow(_compress_texts, _BLOCK_DDL), "block"),
        num_blocks,
    )


def _explode_ngram_counts(
    blocks: DataFrame, model: StupidBackoff, shards: int
) -> DataFrame:
    """Return each block's distinct n-grams and their counts, as one row per n and hash range."""
    boundaries = np.array(
        [(shard << 64) // shards for shard in range(1, shards)], np.uint64
    )

    def explode_block(block: pa.Table) -> pa.Table:
        rows = []
        base_row = {"block": block["block"][0].as_py(), "shards": shards}
        for n, grams, counts in _count_block_ngrams(block, model.order):
            shard_ids = np.searchsorted(boundaries, grams, "right")
            starts = np.flatnonzero(run_start_mask(shard_ids)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(grams)]):
                row = {
                    **base_row,
                    "n": n,
                    "shard": shard_ids[start],
                    "counts": _pack(counts[start:stop]),
                }
                rows.append({**row, "grams": _pack_sorted(grams[start:stop])})
        return pa.Table.from_pylist(rows, _COUNTS_SCHEMA)

    return blocks.groupBy("block").applyInArrow(explode_block, _COUNTS_DDL)


def count_ngrams(
    corpus: DataFrame, model: StupidBackoff = StupidBackoff()
) -> DataFrame:
    """Build a corpus's n-gram count table, one row per partition, to save for later scoring."""
    blocks, shards = _build_blocks(corpus, model)
    partitions = _explode_ngram_counts(blocks, model, shards).groupBy("n", "shard")
    return partitions.applyInArrow(_merge_partition, _COUNTS_DDL).drop("block")


def score_documents(
    docs: DataFrame,
    model: StupidBackoff = StupidBackoff(),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_terms``, ``log10_score``, ``perplexity`` and ``matches`` per row.

    ``counts`` is a saved table from :func:`count_ngrams`. If omitted, each document is scored
    leave-one-out against all the others; including its own n-grams would prevent any backoff.
    ``matches[n]`` is the number of terms scored at n-gram order n. An out-of-vocabulary term is
    counted in ``matches[0]`` and scores ``1 / (corpus terms + 1)`` with one extra backoff penalty.
    Scores are not normalised, so perplexities are only comparable for the same count table.

    N-grams span line breaks but not documents, and are identified by 64-bit hashes. A null text,
    or one with no terms, scores 0 with null perplexity. Duplicate rows are treated as separate
    documents and contribute to each other's counts. Ids only serve to distribute duplicate texts
    across blocks; a large group with the same id and text is scored once and the result is
    replicated to all its rows. Other columns are ignored.
    """
    blocks, num_blocks = _build_blocks(docs, model)
    leave_one_out = counts is None
    if leave_one_out:
        block_counts = dealt_in_turn(
            _explode_ngram_counts(blocks, model, num_blocks), "shard"
        )
        partitions = block_counts.groupBy("n", "shard")
    else:
        # Replicate a count table that is small for this input; each replica serves some blocks.
        shards = counts.agg(F.max("shards")).first()[0] or num_blocks
        num_replicas = -(-num_blocks // shards)
        replicated = counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        queries = _explode_ngram_counts(blocks, model, shards).withColumn(
            "copy", F.col("block") % num_replicas
        )
        combined = queries.drop("counts").unionByName(
            replicated, allowMissingColumns=True
        )
        partitions = combined.groupBy("n", "shard", "copy")
    totals = dealt_in_turn(
        partitions.applyInArrow(_join_partition, _TOTALS_DDL), "block"
    )

    def score(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _score_block(block, block_totals, model, leave_one_out)

    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return explode_copies(
        cogrouped.applyInArrow(score, _SCORE_DDL), "doc_id", "log10_score"
    ).drop("copy")
