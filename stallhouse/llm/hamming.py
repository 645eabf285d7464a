"""Connect all 64-bit fingerprints within a given Hamming distance using multi-index hashing.

Fingerprints are split into segments, each with its own hash table. Two similar fingerprints must be
within a small distance in at least one segment (Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing", 2012). Each fingerprint therefore probes the buckets (``cell``) in
a small Hamming ball around its own, and the full distance to their members is verified. There are
no false negatives.

Skewed buckets are split into tiles of bounded size, which are distributed across tasks. Each tile
emits only a spanning forest of its edges, so a clique of near-duplicates never expands into all
its pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import join_dimension

FINGERPRINT_BITS = 64

# Approximate number of probes, and of members, compared in each tile.
TILE_SIDE = 1024


def _to_signed(value: int) -> int:
    return value - (1 << FINGERPRINT_BITS) if value >> (FINGERPRINT_BITS - 1) else value


def segment_balls(max_distance: int, segments: int) -> list[tuple[int, list[int]]]:
    """Return the bit mask and Hamming ball bit flips for each segment that must be searched.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``, so a pair outside the ball
    in every segment must differ in more than ``max_distance`` bits.
    """
    balls = []
    for segment in range(min(segments, max_distance + 1)):
        bits = [
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * segments // FINGERPRINT_BITS == segment
        ]
        radius = (max_distance - segment) // segments
        flips = [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        balls.append((_to_signed(sum(bits)), [_to_signed(flip) for flip in flips]))
    return balls


def choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost segment count, assuming uniformly distributed fingerprints.

    Long segments need large Hamming balls, while short ones produce large buckets. Each probe is a
    shuffled row, which costs about as much as ``TILE_SIDE`` comparisons.
    """

    def estimate_cost(segments: int) -> float:
        width = -(-FINGERPRINT_BITS // segments)
        radii = [(max_distance - segment) // segments for segment in range(segments)]
        num_probes = sum(
            math.comb(width, size) for radius in radii for size in range(radius + 1)
        )
        return num_probes * (
            TILE_SIDE + num_fingerprints / 2 ** (FINGERPRINT_BITS // segments)
        )

    return min(range(1, max(max_distance, 1) + 1), key=estimate_cost)


def connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the lowest id in its component, given edges ``(left[i], right[i])``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        left, right = root[left], root[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return root


def _find_tile_edges(
    probes: np.ndarray, members: np.ndarray, max_distance: int
) -> np.ndarray | None:
    """Return a spanning forest of the tile's matching pairs as a 2 x N array, or None if empty."""
    distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
    left, right = np.nonzero((distances <= max_distance) & (distances > 0))
    if not len(left):
        return None
    fingerprints, node_ids = np.unique(
        np.concatenate([probes, members]), return_inverse=True
    )
    roots = fingerprints[
        connected_components(
            node_ids[left], node_ids[len(probes) + right], len(fingerprints)
        )
    ]
    return np.stack([fingerprints, roots])[:, fingerprints != roots]


def _iter_list_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _build_candidate_tiles(
    fingerprints: DataFrame, max_distance: int, segments: int, tile_side: int
) -> DataFrame:
    """Build ``probes`` and ``members`` lists so that every matching pair appears in some row."""
    balls = [
        F.struct(
            F.lit(mask).cast("long").alias("mask"),
            F.split(F.lit(" ".join(map(str, flips))), " ")
            .cast("array<long>")
            .alias("flips"),
        )
        for mask, flips in segment_balls(max_distance, segments)
    ]
    source_bucket = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_bucket = source_bucket.bitwiseXOR(F.col("flip"))
    # Distance is symmetric, so only the higher of two buckets needs to probe the lower.
    probes = (
        fingerprints.select("fingerprint", F.inline(F.array(*balls)))
        .select("fingerprint", "mask", F.explode("flips").alias("flip"))
        .filter(probe_bucket <= source_bucket)
        .select(
            "fingerprint",
            "mask",
            probe_bucket.alias("cell"),
            (F.col("flip") == 0).alias("member"),
        )
    )
    tile_grids = (
        probes.groupBy("mask", "cell")
        .agg(F.count("*").alias("visitors"), F.count_if("member").alias("members"))
        .filter("members > 0 AND visitors > 1")
        .select(
            "mask",
            "cell",
            F.ceil(F.col("visitors") / tile_side).alias("rows"),
            F.ceil(F.col("members") / tile_side).alias("columns"),
        )
    )
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    salt = F.xxhash64("fingerprint")
    row_start = F.pmod(salt, num_rows) * num_cols
    probe_tiles = F.sequence(row_start, row_start + num_cols - 1)
    member_tiles = F.sequence(F.pmod(salt, num_cols), num_rows * num_cols - 1, num_cols)
    roles = F.posexplode(F.array(probe_tiles, F.when(F.col("member"), member_tiles)))
    return (
        join_dimension(probes, tile_grids, ["mask", "cell"], "inner")
        .select("mask", "cell", "fingerprint", roles.alias("role", "tiles"))
        .select("mask", "cell", "fingerprint", "role", F.explode("tiles").alias("tile"))
        .groupBy("mask", "cell", "tile")
        .agg(
            F.collect_list(F.when(F.col("role") == 0, F.col("fingerprint"))).alias(
                "probes"
            ),
            F.collect_list(F.when(F.col("role") == 1, F.col("fingerprint"))).alias(
                "members"
            ),
        )
        .select("probes", "members")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have distinct long values in its ``fingerprint`` column, and is scanned
    more than once. ``segments`` and ``tile_side`` affect only performance.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    segments = segments or choose_segment_count(fingerprints.count(), max_distance)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                _iter_list_arrays(batch["probes"]), _iter_list_arrays(batch["members"])
            )
            forests = (
                _find_tile_edges(probes, members, max_distance)
                for probes, members in tiles
            )
            if edges := [forest for forest in forests if forest is not None]:
                yield pa.record_batch(list(np.hstack(edges)), ["one", "other"])

    tiles = _build_candidate_tiles(fingerprints, max_distance, segments, tile_side)
    return tiles.mapInArrow(verify_candidates, "one long, other long")
