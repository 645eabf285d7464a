"""Detect benchmark items, including paraphrased ones, in training documents.

1. Project every document passage into a latent semantic space and compare it with the benchmark
   passages by cosine similarity. This ignores word order and tolerates edits.
2. Around each candidate, compute the exact longest common subsequence of terms with the full item.
3. Flag close matches as leaks. Flag weaker matches if they also contain the item's answer or a
   long verbatim excerpt.

Documents are tokenized once and never shuffled. The benchmark is the query set and is processed in
blocks of bounded size. Each block is sent to the tasks and costs one scan of the stored terms to
search, plus one to fit its latent space (or several if its vocabulary is very large).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm import latent
from stallhouse.llm.frames import (
    document_key,
    doc_id_from_key,
    stored,
    text_or_empty,
    with_packed_row,
)
from stallhouse.llm.latent import PADDING_BUCKET, STRIDE, Passages
from stallhouse.llm.words import Terms, lengths_to_offsets, slice_batches
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize

# Items are split into evenly sized passages of at most this many terms.
_ITEM_PASSAGE_LENGTH = 3 * STRIDE

# Number of passages compared with the benchmark per batch.
_PASSAGE_BATCH_SIZE = 256

# Each fitting task emits a fixed-size partial sum, so give each task many passages.
_PASSAGES_PER_TASK = 1 << 20

_DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, id: long, text_hash: long>"
_EVIDENCE_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "overlap": pa.float64(), "answer_found": pa.bool_()}
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak thresholds and candidate search settings.

    An item's overlap with a document is the fraction of its terms that occur, in order, within a
    span twice its length. A leak needs an overlap of at least ``copy_overlap``, or at least
    ``paraphrase_overlap`` if the span also contains ``answer_overlap`` of the answer. At least
    ``min_terms`` terms must match, so shorter items are never flagged. An item without an answer is
    treated as a completion task whose answer is its last ``closing_terms`` terms. A verbatim match
    of ``excerpt_terms`` consecutive terms is also a leak, regardless of item length.

    Candidate passages have a cosine similarity of at least ``min_cosine`` in a latent space of
    ``rank`` dimensions. The space is fitted on a benchmark block of about ``block_bytes`` and on
    every corpus passage. Term frequencies and the search also cover the whole corpus.
    """

    copy_overlap: float = 0.65
    paraphrase_overlap: float = 0.45
    answer_overlap: float = 0.75
    min_terms: int = 7
    closing_terms: int = 4
    excerpt_terms: int = 13
    min_cosine: float = 0.25
    rank: int = 192
    block_bytes: int = 256 << 10
    seed: int = 0


def lcs_length(item: Sequence, span: Sequence) -> int:
    """Return the longest common subsequence length (bit-parallel, one bit per ``item`` term)."""
    term_masks: dict = {}
    for position, term in enumerate(item):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for term_mask in filter(None, map(term_masks.get, span)):
        matched = unmatched & term_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def _ngram_set(terms: list[int], n: int) -> set[tuple]:
    return set(zip(*(terms[offset:] for offset in range(n))))


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    terms: list[int]
    answer: list[int]

    def span_starts(self, passage_start: int) -> range:
        """Return the offsets of spans overlapping a passage, aligned to half the item's length."""
        step = max(len(self.terms) // 2, 1)
        first = max(passage_start - self.span_length, 0) // step * step
        return range(first, passage_start + 2 * STRIDE, step)

    @property
    def span_length(self) -> int:
        return 2 * len(self.terms)

    def evidence(
        self, doc_terms: np.ndarray, start: int, search: DecontaminationConfig
    ) -> tuple | None:
        """Return ``(overlap, answer_found)`` if the span leaks this item, otherwise ``None``."""
        span = doc_terms[start : start + self.span_length + len(self.answer)].tolist()
        num_matched = lcs_length(self.terms, span[: self.span_length])
        overlap = num_matched / len(self.terms)
        if num_matched < search.min_terms:
            return None
        answer_found = lcs_length(self.answer, span) >= search.answer_overlap * len(
            self.answer
        )
        if overlap >= (
            search.paraphrase_overlap if answer_found else search.copy_overlap
        ):
            return overlap, answer_found
        n = search.excerpt_terms
        has_excerpt = num_matched >= n and _ngram_set(self.terms, n) & _ngram_set(
            span, n
        )
        return (overlap, answer_found) if has_excerpt else None


def _parse_benchmark_items(
    block: pa.Table, search: DecontaminationConfig
) -> list[_BenchmarkItem]:
    def hash_terms(column: str) -> list[list[int]]:
        terms = Terms.of(block[column].combine_chunks())
        return [
            hashes.tolist() for hashes in np.split(terms.hashes(), terms.offsets[1:-1])
        ]

    records = zip(
        block["item_id"].to_pylist(), hash_terms("text"), hash_terms("answer")
    )
    return [
        _BenchmarkItem(item_id, terms, answer or terms[-search.closing_terms :])
        for item_id, terms, answer in records
        if len(terms) >= max(search.min_terms, 1)
    ]


def _build_item_passages(items: list[_BenchmarkItem]) -> tuple[np.ndarray, np.ndarray]:
    """Return the items' passages as a matrix of hash buckets, and each passage's item index."""
    rows, item_indices = [], []
    for item_idx, item in enumerate(items):
        buckets = latent.hashes_to_buckets(np.array(item.terms, np.uint64))
        for passage in np.array_split(
            buckets, -(-len(buckets) // _ITEM_PASSAGE_LENGTH)
        ):
            rows.append(
                np.pad(
                    passage,
                    (0, _ITEM_PASSAGE_LENGTH - len(passage)),
                    constant_values=PADDING_BUCKET,
                )
            )
            item_indices.append(item_idx)
    return latent.deduplicate_within_strides(np.array(rows)), np.array(item_indices)


def _passages_to_table(matrix: np.ndarray) -> pa.Table:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * _ITEM_PASSAGE_LENGTH
    buckets = pa.ListArray.from_arrays(offsets, matrix.ravel())
    return pa.table({"buckets": buckets, "weight": np.ones(len(matrix))})


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Latent semantic index for one benchmark block.

    ``term_vectors[columns[bucket]]`` is a term's IDF-weighted latent vector. Each query is rescaled
    by the fraction that the projection retains, so its dot product with a unit-length passage
    estimates their full TF-IDF cosine similarity, and is 1 for the query itself.
    """

    items: list[_BenchmarkItem]
    owners: np.ndarray
    queries: np.ndarray
    idf: np.ndarray
    columns: np.ndarray
    term_vectors: np.ndarray

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, passage start, item index) for pairs that reach ``min_cosine``."""
        norms = latent.tf_idf_norms(passages.matrix(), self.idf)
        strides = self.columns[passages.strides]
        for start in range(0, len(norms), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
            first = passages.first_stride[batch_slice]
            stride_vectors = latent.sum_vectors_by_row(
                strides[first[0] : first[-1] + 2], self.term_vectors
            )
            vectors = (
                stride_vectors[first - first[0]] + stride_vectors[first - first[0] + 1]
            )
            is_similar = (
                vectors @ self.queries.T >= min_cosine * norms[batch_slice, None]
            )
            hits, query_indices = np.divmod(
                np.flatnonzero(is_similar), len(self.queries)
            )
            doc_indices = passages.text[start + hits]
            starts = passages.start[start + hits]
            yield from zip(
                doc_indices.tolist(),
                starts.tolist(),
                self.owners[query_indices].tolist(),
            )

    def leaks(
        self, batch: pa.RecordBatch, search: DecontaminationConfig
    ) -> pa.RecordBatch:
        """Return the best match for each pair of document and leaked item in the batch."""
        hashes, lengths = latent.unpack_term_hashes(batch["terms"])
        passages = Passages(hashes, lengths)
        offsets = lengths_to_offsets(lengths)
        spans: dict[tuple[int, int], set[int]] = {}
        for doc_idx, start, item in self.candidates(passages, search.min_cosine):
            spans.setdefault((doc_idx, item), set()).update(
                self.items[item].span_starts(start)
            )
        doc_indices, rows = [], []
        for (doc_idx, item_idx), starts in spans.items():
            item, doc_terms = (
                self.items[item_idx],
                hashes[offsets[doc_idx] : offsets[doc_idx + 1]],
            )
            if matches := list(
                filter(
                    None, (item.evidence(doc_terms, start, search) for start in starts)
                )
            ):
                doc_indices.append(doc_idx)
                rows.append(
                    dict(zip(_EVIDENCE_SCHEMA.names, (item.item_id, *max(matches))))
                )
        keys = batch["key"].take(pa.array(doc_indices, pa.int64()))
        return pa.RecordBatch.from_pylist(rows, _EVIDENCE_SCHEMA).add_column(
            0, "key", keys
        )


def _build_index(
    items: list[_BenchmarkItem],
    corpus: DataFrame,
    num_passages: int,
    idf: np.ndarray,
    search: DecontaminationConfig,
) -> _BenchmarkIndex:
    """Fit a latent space over the items' vocabulary, as other terms cannot add to the similarity.

    Corpus passages supply term co-occurrence statistics. Their total weight is capped at that of
    the items, so that the corpus does not dominate the leading components.
    """
    matrix, item_indices = _build_item_passages(items)
    vocabulary = np.union1d(matrix, [PADDING_BUCKET])
    columns = np.full(PADDING_BUCKET + 1, len(vocabulary) - 1, np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    spark = corpus.sparkSession
    items_df = spark.createDataFrame(_passages_to_table(matrix)).coalesce(
        1 + len(matrix) // _PASSAGES_PER_TASK
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_passages // _PASSAGES_PER_TASK
    )
    corpus_df = corpus.coalesce(num_partitions)
    weight = min(len(matrix) / max(num_passages, 1), 1.0) ** 0.5
    basis = latent.latent_basis(
        items_df, columns, idf, search.rank, search.seed, corpus_df, weight
    )
    term_vectors = np.pad(basis, ((0, 1), (0, 0))) * idf[vocabulary, None]
    queries = latent.sum_vectors_by_row(columns[matrix], term_vectors)
    queries /= latent.tf_idf_norms(matrix, idf)[:, None]
    queries /= np.maximum(np.square(queries).sum(axis=1, keepdims=True), 1e-12)
    return _BenchmarkIndex(items, item_indices, queries, idf, columns, term_vectors)


def _iter_benchmark_blocks(
    benchmark: DataFrame, search: DecontaminationConfig
) -> Iterator[list[_BenchmarkItem]]:
    """Yield distinct items of at least ``min_terms`` terms, in blocks of about ``block_bytes``."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty(),
        F.coalesce(answer, F.lit("")).alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    num_blocks = -(-total_bytes // search.block_bytes)
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        if valid_items := _parse_benchmark_items(
            block.sort_by([(c, "ascending") for c in items.columns]), search
        ):
            yield valid_items


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty())
    corpus = stored(latent.tokenize_and_hash(texts), "terms")
    idf, num_passages = latent.compute_idf(corpus)
    schema = (
        f"key {_DOCUMENT_KEY_TYPE}, item_id long, overlap double, answer_found boolean"
    )

    def find_block_leaks(items: list[_BenchmarkItem]) -> DataFrame:
        index = _build_index(items, corpus, num_passages, idf, search)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                index.leaks(batch, search)
                for batch in slice_batches(batches, column="terms")
            )

        return stored(corpus.mapInArrow(scan, schema), "leaks")

    leak_dfs = [
        find_block_leaks(items) for items in _iter_benchmark_blocks(benchmark, search)
    ]
    return reduce(
        DataFrame.union, leak_dfs or [docs.sparkSession.createDataFrame([], schema)]
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the leaked ``item_ids`` for every row.

    ``overlap`` and ``answer_found`` describe the best-matching item, and are 0 and false for a
    clean document. ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``.
    Matching ignores case, punctuation and whitespace.

    Null or empty documents are clean. Null or empty items, and an empty benchmark, match nothing.
    Items are deduplicated. An item with a null id still flags a document, but is omitted from
    ``item_ids``. Duplicate rows and rows with a null id each get their own result row.
    """
    leaks = _find_leaks_by_key(docs, benchmark, search)
    leaks_by_doc = leaks.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.struct("overlap", "answer_found")).alias("best"),
    )
    return join_dimension(
        docs.select(document_key().alias("key")), leaks_by_doc, "key"
    ).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("best.overlap", F.lit(0.0)).alias("overlap"),
        F.coalesce("best.answer_found", F.lit(False)).alias("answer_found"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` flags, preserving all columns."""
    contaminated_keys = _find_leaks_by_key(docs, benchmark, search).select("key")
    keyed_df = with_packed_row(docs, key=document_key())
    return keyed_df.join(contaminated_keys, "key", "left_anti").select("row.*")
