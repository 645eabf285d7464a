"""TF-IDF passage vectors and latent semantic analysis using distributed randomised SVD.

Terms are hashed into a fixed number of buckets, which bounds the size of the frequency table and
the basis regardless of the corpus. A set of passages is a matrix of buckets, one row per passage,
padded with ``PADDING_BUCKET``. Terms are deduplicated within each stride of a passage, so that a
heavily repeated word cannot dominate the vector.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.words import (
    Terms,
    lengths_to_offsets,
    positions_within_runs,
    run_start_mask,
    slice_batches,
)
from stallhouse.session import materialize

NUM_BUCKETS = 1 << 20
PADDING_BUCKET = NUM_BUCKETS

# Documents are split into strides of this many terms. Each pair of adjacent strides is a passage.
STRIDE = 16

# Extra SVD dimensions beyond the target rank, and the number of passes over the matrix.
_OVERSAMPLING = 16
_POWER_ITERATIONS = 3

# The number of values per row of a partial sum, and of passages that a task processes at once.
_NUMBERS_PER_ROW = 1 << 12
_PASSAGE_BATCH_SIZE = 1 << 12

# The number of Gram matrix cells that a task holds during a scan, and per materialised partition.
_CELLS_PER_SCAN = 1 << 24
_CELLS_PER_PART = 1 << 22

_GRAM_BATCH_SIZE = 256
_GRAM_ROW_SCHEMA = "term long, numbers binary"


def tokenize_and_hash(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with ``terms``, the packed hashes of its terms.

    Tokenizing costs more than scanning the hashes, so persist the result for multiple passes.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = Terms.of(batch["text"])
            packed = [
                hashes.tobytes()
                for hashes in np.split(terms.hashes(), terms.offsets[1:-1])
            ]
            yield batch.drop_columns("text").append_column(
                "terms", pa.array(packed, pa.binary())
            )

    if "text" not in texts.columns:
        return texts
    return texts.mapInArrow(
        tokenize, texts.drop("text").withColumn("terms", F.lit(b"")).schema
    )


def unpack_term_hashes(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of a ``terms`` column and the number of hashes per text."""
    packed = terms.to_pylist()
    hashes = np.frombuffer(b"".join(packed), np.uint64)
    return hashes, np.fromiter(map(len, packed), np.int64) // hashes.itemsize


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to its bucket."""
    return (hashes % np.uint64(NUM_BUCKETS)).astype(np.int32)


def _sort_and_count_repeats(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row and count, for each entry, the equal entries that precede it."""
    sorted_rows = np.sort(matrix, axis=1)
    columns = np.ascontiguousarray(sorted_rows.T)
    repeat_counts = np.zeros(columns.shape, np.int8)
    for i in range(1, len(columns)):
        repeat_counts[i] = (repeat_counts[i - 1] + 1) * (columns[i] == columns[i - 1])
    return sorted_rows, repeat_counts.T


def deduplicate_within_strides(buckets: np.ndarray) -> np.ndarray:
    """Sort each full stride and replace its duplicates with padding, preserving the shape."""
    sorted_rows, repeat_counts = _sort_and_count_repeats(buckets.reshape(-1, STRIDE))
    return np.where(repeat_counts == 0, sorted_rows, PADDING_BUCKET).reshape(
        buckets.shape
    )


class Passages:
    """Overlapping passages that fully cover a batch of texts. A short text is one passage."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        stride_counts = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        stride_offsets = lengths_to_offsets(stride_counts)
        padded = np.full(stride_offsets[-1] * STRIDE, PADDING_BUCKET, np.int32)
        shifts = stride_offsets[:-1] * STRIDE - lengths_to_offsets(lengths)[:-1]
        padded[np.arange(len(hashes)) + np.repeat(shifts, lengths)] = hashes_to_buckets(
            hashes
        )
        passage_counts = np.maximum(stride_counts - 1, 0)
        self.strides = deduplicate_within_strides(padded.reshape(-1, STRIDE))
        self.text = np.repeat(np.arange(len(lengths)), passage_counts)
        self.start = positions_within_runs(passage_counts) * STRIDE
        self.first_stride = stride_offsets[self.text] + self.start // STRIDE

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Build passages from texts, which must not be null."""
        terms = Terms.of(texts)
        return cls(terms.hashes(), terms.lengths)

    def matrix(self, row_slice: slice = slice(None)) -> np.ndarray:
        """Return the bucket matrix for the passages in ``row_slice``, by default all of them."""
        first_strides = self.first_stride[row_slice]
        return np.hstack([self.strides[first_strides], self.strides[first_strides + 1]])


def tf_idf_norms(matrix: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each passage's TF-IDF L2 norm. Squared counts are summed as 1 + 3 + 5 + ..."""
    sorted_rows, repeat_counts = _sort_and_count_repeats(matrix)
    return np.sqrt(
        (np.square(idf.take(sorted_rows)) * (2 * repeat_counts + 1)).sum(axis=1)
    )


def sum_vectors_by_row(indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    total = np.zeros((len(indices), vectors.shape[1]), vectors.dtype)
    for column in indices.T:
        total += vectors.take(column, axis=0)
    return total


def _to_partial_sum_batch(numbers: np.ndarray) -> pa.RecordBatch:
    """Encode the non-zero chunks of a task's partial sum so they can be reduced in parallel."""
    flat = numbers.ravel()
    chunks = (
        flat[start:][:_NUMBERS_PER_ROW]
        for start in range(0, len(flat), _NUMBERS_PER_ROW)
    )
    nonzero = {
        chunk_id: chunk.tobytes()
        for chunk_id, chunk in enumerate(chunks)
        if chunk.any()
    }
    columns = [
        pa.array(nonzero.keys(), pa.int64()),
        pa.array(nonzero.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["part", "numbers"])


def _sum_over_partitions(
    df: DataFrame, partition_fn, shape: tuple[int, ...], dtype
) -> np.ndarray:
    """Sum the arrays that ``partition_fn`` returns per partition, collecting only the total."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_partial_sum_batch(partition_fn(batches).astype(dtype))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(np.prod(shape))
        for batch in batches:
            for chunk_id, packed in zip(batch["part"].to_pylist(), batch["numbers"]):
                partial_sum = np.frombuffer(packed.as_buffer(), dtype)
                total[chunk_id * _NUMBERS_PER_ROW :][: len(partial_sum)] += partial_sum
        yield _to_partial_sum_batch(total)

    schema = "part long, numbers binary"
    sums = (
        df.mapInArrow(map_partition, schema)
        .repartition("part")
        .mapInArrow(merge_sums, schema)
    )
    total = np.zeros(np.prod(shape))
    for chunk_id, packed in sums.collect():
        total[chunk_id * _NUMBERS_PER_ROW :][:_NUMBERS_PER_ROW] = np.frombuffer(packed)
    return total.reshape(shape)


def _iter_passage_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield all passages of the ``terms`` column as bucket matrices of bounded size."""
    for batch in slice_batches(batches, column="terms"):
        passages = Passages(*unpack_term_hashes(batch["terms"]))
        for start in range(0, len(passages.text), _PASSAGE_BATCH_SIZE):
            yield passages.matrix(slice(start, start + _PASSAGE_BATCH_SIZE))


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each bucket's IDF over the passages of ``text`` or ``terms``, and the passage count."""

    def count_passages(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_BUCKETS + 1, np.int64)
        for matrix in _iter_passage_matrices(batches):
            sorted_rows, repeat_counts = _sort_and_count_repeats(matrix)
            np.add.at(
                counts,
                sorted_rows[(repeat_counts == 0) & (sorted_rows != PADDING_BUCKET)],
                1,
            )
            counts[PADDING_BUCKET] += len(sorted_rows)
        return counts

    # The padding bucket is counted once per passage, so it holds the total. It gets zero weight.
    counts = _sum_over_partitions(
        tokenize_and_hash(texts).select("terms"),
        count_passages,
        (NUM_BUCKETS + 1,),
        np.int32,
    )
    idf = 1 + np.log((1 + counts[PADDING_BUCKET]) / (1 + counts))
    idf[PADDING_BUCKET] = 0
    return idf.astype(np.float32), int(counts[PADDING_BUCKET])


def _encode_gram_rows(
    rows: Iterator[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    nonzero = (
        (term, row.astype(np.float32).tobytes()) for term, row in rows if row.any()
    )
    for _, chunk in groupby(nonzero, lambda row: row[0] // _GRAM_BATCH_SIZE):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], ["term", "numbers"]
        )


def _decode_gram_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for term, packed in zip(batch["term"].to_pylist(), batch["numbers"]):
            yield term, np.frombuffer(packed.as_buffer(), np.float32)


def _compute_lower_gram(
    sources: list[tuple[DataFrame, Callable]], columns: np.ndarray, idf: np.ndarray
) -> DataFrame:
    """Compute the lower triangle ``L`` where ``L + L.T`` is the Gram matrix of scaled term counts.

    Each source pairs a DataFrame with a function that converts its batches to passages and weights.
    The triangle's size depends only on the number of columns. If it is too large for one task, it
    is computed in several scans, each covering a block of rows.
    """
    num_cols = int(columns.max())
    row_offsets = lengths_to_offsets(np.arange(num_cols) + 1)

    def sum_term_pairs(
        read_passages: Callable, block: range, batches: Iterator[pa.RecordBatch]
    ):
        offsets = row_offsets - row_offsets[block.start]
        # Pairs that belong to earlier blocks go into an extra last cell, which is discarded.
        sums = np.zeros(offsets[block.stop] + 1)
        for matrix, weights in read_passages(batches):
            squared_scales = np.square(weights / tf_idf_norms(matrix, idf))
            sorted_rows = np.sort(columns.take(matrix), axis=1)
            counts = (sorted_rows < block.stop).sum(axis=1)
            for count in np.unique(counts[counts > 0]):
                mask, (row_idx, col_idx) = counts == count, np.tril_indices(count)
                terms = np.ascontiguousarray(sorted_rows[mask, :count].T)
                flat_indices = np.maximum(
                    offsets.take(terms)[row_idx] + terms[col_idx], -1
                )
                values = np.outer(
                    np.where(row_idx == col_idx, 0.5, 1.0), squared_scales[mask]
                )
                np.add.at(sums, flat_indices.ravel(), values.ravel())
        return _encode_gram_rows(
            (term, sums[offsets[term] : offsets[term + 1]]) for term in block
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_term = groupby(_decode_gram_rows(batches), itemgetter(0))
        return _encode_gram_rows(
            (term, sum(row for _, row in rows)) for term, rows in rows_by_term
        )

    bounds = [
        *np.flatnonzero(run_start_mask(row_offsets[:-1] // _CELLS_PER_SCAN)).tolist(),
        num_cols,
    ]
    scans = [
        df.mapInArrow(partial(sum_term_pairs, read_passages, block), _GRAM_ROW_SCHEMA)
        for block in map(range, bounds, bounds[1:])
        for df, read_passages in sources
    ]
    # Use few partitions, because every task that multiplies one outputs a full-size sketch.
    num_partitions = 1 + int(row_offsets[-1]) // _CELLS_PER_PART
    shuffled = (
        reduce(DataFrame.union, scans).repartition("term").coalesce(num_partitions)
    )
    return materialize(
        shuffled.sortWithinPartitions("term").mapInArrow(merge_sums, _GRAM_ROW_SCHEMA)
    )


def latent_basis(
    passages: DataFrame,
    columns: np.ndarray,
    idf: np.ndarray,
    rank: int,
    seed: int,
    corpus: DataFrame | None = None,
    corpus_weight: float = 1.0,
) -> np.ndarray:
    """Return the leading right singular vectors of a distributed TF-IDF matrix, one per column.

    ``passages`` has equal-length ``buckets`` arrays and a ``weight`` for each L2-normalised row.
    Each passage of the ``terms`` in ``corpus`` adds another row, weighted by ``corpus_weight``.
    ``columns`` maps each bucket to its own matrix column; its maximum value marks excluded buckets.
    This uses randomised subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with
    Randomness", 2011) on the Gram matrix, to avoid rescanning the passages in each iteration.
    Both matrices stay distributed; only the tall-and-skinny sketch is collected to the driver.
    """
    num_cols = int(columns.max())
    column_idf = np.bincount(columns, idf)[:num_cols, None]

    def read_weighted_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _PASSAGE_BATCH_SIZE):
                rows = batch.slice(start, _PASSAGE_BATCH_SIZE)
                matrix = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
                yield matrix, rows["weight"].to_numpy()

    def read_corpus_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((matrix, corpus_weight) for matrix in _iter_passage_matrices(batches))

    sources = [(passages, read_weighted_passages)]
    if corpus is not None:
        sources.append((corpus.select("terms"), read_corpus_passages))
    lower_gram = _compute_lower_gram(sources, columns, idf)

    def multiply_by_gram(sketch: np.ndarray) -> np.ndarray:
        scaled_sketch = np.ascontiguousarray(sketch * column_idf, np.float32)

        def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros_like(scaled_sketch)
            rows = _decode_gram_rows(batches)
            while chunk := dict(islice(rows, _GRAM_BATCH_SIZE)):
                dense = np.zeros((len(chunk), num_cols), np.float32)
                for dense_row, row in zip(dense, chunk.values()):
                    dense_row[: len(row)] = row
                product[list(chunk)] += dense @ scaled_sketch
                product += dense.T @ scaled_sketch[list(chunk)]
            return product

        return (
            _sum_over_partitions(lower_gram, multiply, sketch.shape, np.float32)
            * column_idf
        )

    subspace = np.random.default_rng(seed).standard_normal(
        (num_cols, min(rank + _OVERSAMPLING, num_cols))
    )
    for _ in range(_POWER_ITERATIONS):
        sketch = np.linalg.qr(subspace)[0]
        subspace = multiply_by_gram(sketch)
    eigenvectors = np.linalg.eigh(sketch.T @ subspace)[1]
    return (sketch @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)
