"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallhouse.llm.words import (
    lengths_to_offsets,
    positions_within_runs,
    run_start_mask,
)

# The number of input bytes per lattice. A lattice has a few edges per byte.
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte-level pieces. Every single byte is a piece, so any word can be segmented.

    A node at depth ``d`` represents a prefix of ``d + 1`` bytes. ``steps[d]`` encodes each node as
    ``256 * parent + byte``, and ``pieces[d]`` holds its piece id, or -1 if it is not a piece.
    """

    size: int
    steps: list[np.ndarray]
    pieces: list[np.ndarray]

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary with ids 0-255 for single bytes, then longer pieces in input order."""
        remaining = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(remaining)}
        transitions, piece_ids, parents = [], [], {b"": 0}
        while remaining := [
            piece for piece in remaining if len(piece) > len(transitions)
        ]:
            prefixes = dict.fromkeys(
                piece[: len(transitions) + 1] for piece in remaining
            )
            transitions.append(
                np.array([256 * parents[p[:-1]] + p[-1] for p in prefixes], np.int32)
            )
            piece_ids.append(
                np.array([piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32)
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}
        return cls(len(piece_to_id), transitions, piece_ids)

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Read a byte-level vocabulary from a rank file: a base64 piece and a rank per line."""
        with open(path, "rb") as rank_file:
            return cls.of(
                base64.b64decode(line.split()[0]) for line in rank_file if line.strip()
            )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, lengths, piece ids) of matches within ``max_lengths``, by piece length."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        for depth, (transitions, pieces) in enumerate(zip(self.steps, self.pieces)):
            in_bounds = max_lengths[starts] > depth
            starts = starts[in_bounds]
            keys = pa.array(256 * nodes[in_bounds] + data[starts + depth])
            nodes = (
                pc.index_in(keys, value_set=pa.array(transitions))
                .fill_null(-1)
                .to_numpy()
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_piece = pieces[nodes] >= 0
            yield starts[is_piece], np.full(
                is_piece.sum(), depth + 1, np.int32
            ), pieces[nodes[is_piece]]


class Lattice:
    """A graph with a node at each byte boundary of each word and an edge for each matching piece.

    A path from a word's first node to its last is one segmentation. All words are processed
    together, one byte at a time. Weights are kept in log space so that long words do not underflow.
    """

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_ids = np.repeat(np.arange(len(words)), lengths)
        positions = positions_within_runs(lengths)
        remaining_bytes = lengths[word_ids] - positions
        matches = vocabulary.matches(
            np.frombuffer(b"".join(words), np.uint8), remaining_bytes
        )
        starts, piece_lengths, self.piece = map(np.concatenate, zip(*matches))
        self.word = word_ids[starts]
        self.source = starts + self.word
        self.target = self.source + piece_lengths
        self.bytes_done = positions[starts] + piece_lengths
        self.bytes_left = remaining_bytes[starts]
        node_offsets = lengths_to_offsets(lengths + 1)
        self.first = node_offsets[:-1]
        self.last = node_offsets[1:] - 1
        self.nodes = node_offsets[-1]

    @classmethod
    def in_parts(
        cls, words: pa.Array, vocabulary: Vocabulary
    ) -> Iterator[tuple[slice, "Lattice"]]:
        """Yield (slice, lattice) per bounded chunk of ``words``, prefixing each word with a space."""
        encoded = [
            b" " + word for word in words.cast(pa.large_binary()).to_numpy(False)
        ]
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)[:-1]
            // _LATTICE_BYTES
        )
        starts = np.flatnonzero(run_start_mask(chunk_ids)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(encoded)]):
            yield slice(start, stop), cls(encoded[start:stop], vocabulary)

    def _path_sums(
        self, log_probs, start_nodes, source, target, edge_levels
    ) -> np.ndarray:
        """Log-sum-exp the paths from ``start_nodes`` to each node, in ``edge_levels`` order."""
        order = np.argsort(edge_levels * self.nodes + target)
        source = source[order]
        target = target[order]
        piece = self.piece[order]
        log_sums = np.full((self.nodes, *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        starts = np.flatnonzero(run_start_mask(edge_levels[order])).tolist()
        for start, stop in zip(starts, [*starts[1:], len(order)]):
            edge_scores = log_sums.take(source[start:stop], 0) + log_probs.take(
                piece[start:stop], 0
            )
            run_starts = np.flatnonzero(run_start_mask(target[start:stop]))
            log_sums[target[start + run_starts]] = np.logaddexp.reduceat(
                edge_scores, run_starts
            )
        return log_sums

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._path_sums(
            log_probs, self.first, self.source, self.target, self.bytes_done
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per ``log_probs`` column."""
        return self._forward(log_probs)[self.last]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under a single model, using forward-backward."""
        forward = self._forward(log_probs)
        backward = self._path_sums(
            log_probs, self.last, self.target, self.source, self.bytes_left
        )
        edge_scores = (
            forward[self.source] + log_probs[self.piece] + backward[self.target]
        )
        posteriors = np.exp(edge_scores - forward[self.last][self.word])
        return np.bincount(
            self.piece, posteriors * frequencies[self.word], len(log_probs)
        )
