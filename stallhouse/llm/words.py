"""Text tokenisation, as Spark column expressions and as array operations within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A term is a lowercased run of Unicode letters, marks and digits.
_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"

# Bytes of text that a task converts to arrays at a time.
SLICE_BYTES = 8 << 20


def split_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes of ``column`` plus one whole value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        starts = np.flatnonzero(run_start_mask(slice_ids)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def _lower_case(words: pa.Array) -> pa.Array:
    """Lowercase words, tolerating the invalid UTF-8 that Spark allows in strings.

    Invalid bytes become replacement characters, which act as term separators.
    """
    try:
        words.validate(full=True)
    except pa.ArrowInvalid:
        raw_words = words.cast(pa.large_binary()).to_pylist()
        words = pa.array(
            [word.decode(errors="replace") for word in raw_words], words.type
        )
    return pc.utf8_lower(words)


@dataclass(frozen=True)
class Terms:
    """A batch of tokenised texts, stored as a flat array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenise non-null texts. The regex split runs only on distinct words."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            _lower_case(encoded.dictionary), _TERM_SEPARATOR_PATTERN
        )
        is_nonempty = pc.binary_length(parts.flatten()).to_numpy() > 0
        terms = (
            parts.flatten()
            .filter(pa.array(is_nonempty, pa.bool_()))
            .dictionary_encode()
        )
        bounds = lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()]
        terms_per_word = pa.LargeListArray.from_arrays(bounds, terms.indices).take(
            encoded.indices
        )
        offsets = terms_per_word.offsets.to_numpy()[words.offsets.to_numpy()]
        return cls(terms.dictionary, terms_per_word.flatten().to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry of ``ids``."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit term hash, stable across tasks, for each entry of ``ids``."""
        term_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
        )[self.ids]
