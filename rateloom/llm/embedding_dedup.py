"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity c have squared distance 2 - 2c. When split into blocks of a few coordinates, two
such vectors must be within a proportional share of that distance in at least one block. Each block is therefore
range-joined on a grid, and every candidate pair is verified on the full vectors, so there are no false negatives or
false positives. A random rotation is applied first to spread the variance evenly across the blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from rateloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    union_components,
)
from rateloom.llm.components import connected_components
from rateloom.llm.spreading import KeySplits, Materializer
from rateloom.operators.skew import salted_join
from rateloom.sources.storage import checkpoint, scratch_tables

# Rotated coordinates are quantized to integer multiples of 1 / _GRID_SCALE. Block distances are then exact in single
# precision, so all tasks agree on which block generates a candidate pair first.
_GRID_SCALE = 2_000

# Slabs much thinner than the search radius only increase vector replication.
_MAX_SLABS = 4
_MAX_GRID_AXES = 8

_ASSIGNMENT_BATCH_SIZE = 512
_COMPARISON_BATCH_SIZE = 128


@dataclass(frozen=True)
class _Subspaces:
    """Subspace and grid configuration of the join, for vectors of any dimension."""

    min_cosine: float
    block_dims: int
    n_cells: float
    seed: int

    def blocks(self, dims: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and squared search radius in grid units, padded for rounding error."""
        blocks = []
        for start in range(0, dims, self.block_dims):
            width = min(self.block_dims, dims - start)
            radius = _GRID_SCALE * math.sqrt(
                (2 - 2 * self.min_cosine) * width / dims
            ) + math.sqrt(width)
            blocks.append((slice(start, start + width), math.ceil(radius**2) + 1))
        return blocks

    def rotation(self, dims: int) -> np.ndarray:
        """Return a random orthogonal matrix, seeded to be identical in every task."""
        q, r = np.linalg.qr(
            np.random.default_rng([self.seed, dims]).standard_normal((dims, dims))
        )
        return q * np.sign(np.diag(r))

    def slab_edges(self, dims: int, width: int) -> Iterator[np.ndarray]:
        """Yield the slab boundaries for each axis of a block, at quantiles that split random unit vectors evenly."""
        slab_counts = [1] * min(width, _MAX_GRID_AXES)
        while math.prod(slab_counts) < self.n_cells and min(slab_counts) < _MAX_SLABS:
            slab_counts[slab_counts.index(min(slab_counts))] += 1
        distribution = NormalDist(0, _GRID_SCALE / math.sqrt(dims))
        for count in slab_counts:
            yield np.array(
                [
                    -np.inf,
                    *(distribution.inv_cdf(edge / count) for edge in range(1, count)),
                    np.inf,
                ]
            )


def find_embedding_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_dims: int = 8,
    cell_rows: int = 4_096,
    tile_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine similarity is at least ``min_cosine``.

    Each row gets ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own). The other parameters affect performance only:
    each grid cell is assigned about ``cell_rows`` vectors, and a task holds at most about twice ``tile_rows``.
    Identical vectors are deduplicated before the join, oversized cells are split into tiles, and tasks return link
    counts and star graphs instead of pairs.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null id is never linked. Rows
    with a null id get a null component and are kept. Vectors of different dimensions never link. Duplicate rows link
    to each other, and rows that share an id share a component. Other columns are ignored, and empty input produces
    an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1.")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )
    with scratch_tables(vectors.sparkSession) as materialize:
        distinct = (
            rows.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        points = materialize(
            distinct.withColumn(
                "point", struct("node", xxhash64("embedding").alias("hash"))
            )
        )
        subspaces = _Subspaces(min_cosine, block_dims, points.count() / cell_rows, seed)
        matches = materialize(
            _join_blocks(points.drop("node"), subspaces, tile_rows, materialize)
        )
        degrees = matches.groupBy("point").agg(F.sum("n_links").alias("n_others"))
        rows_with_counts = salted_join(
            rows, points.join(degrees, "point", "left"), ["embedding"], "left"
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("n_others", lit(0))
        members = checkpoint(
            rows_with_counts.select("vec_id", "node", n_links.alias("n_links"))
        )
        links = matches.select("point.node", "parent").union(
            members.select("node", "vec_id")
        )
        components = connected_components(links).withColumnRenamed("node", "vec_id")
    component_id = coalesce("parent", "vec_id").alias("component_id")
    return members.join(components, "vec_id", "left").select(
        "vec_id", "n_links", component_id, isnull("parent").alias("kept")
    )


def _join_blocks(
    points: DataFrame, subspaces: _Subspaces, tile_rows: int, materialize: Materializer
) -> DataFrame:
    """Return ``point``, ``n_links`` and ``parent`` rows that together count each link once and connect its ends."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for dims in np.unique(lengths).tolist():
                same_dim_batch = batch.filter(lengths == dims)
                rotation = subspaces.rotation(dims)
                for start in range(0, len(same_dim_batch), _ASSIGNMENT_BATCH_SIZE):
                    yield _assign_cells(
                        same_dim_batch.slice(start, _ASSIGNMENT_BATCH_SIZE),
                        rotation,
                        subspaces,
                    )

    cells_ddl = "places ARRAY<STRUCT<block: BIGINT, cell: BIGINT, home: BOOLEAN>>"
    assigned = materialize(
        points.mapInArrow(
            assign_batches, f"{points.schema.toDDL()}, grid BINARY, {cells_ddl}"
        )
    )
    cell_points = assigned.select(
        *points.columns, "grid", size("embedding").alias("dims"), inline("places")
    )
    cell_key = struct("dims", "block", "cell")
    n_parts = KeySplits(cell_points, cell_key, lit(1), tile_rows).of(cell_key)
    replicated = cell_points.withColumn("part", pmod("point.hash", n_parts)).withColumn(
        "other_part", explode(sequence(lit(0), n_parts - 1))
    )
    tiles = replicated.withColumns(
        {"low": least("part", "other_part"), "high": greatest("part", "other_part")}
    )
    return tiles.groupBy("dims", "block", "cell", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, subspaces),
        "point STRUCT<node: BIGINT, hash: BIGINT>, n_links BIGINT, parent BIGINT",
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two to keep squares in range."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(
    points: pa.RecordBatch, rotation: np.ndarray, subspaces: _Subspaces
) -> pa.RecordBatch:
    """Add each vector's rotated ``grid`` coordinates and ``places``: its home cells and those it is replicated to."""
    matrix = _to_scaled_matrix(points["embedding"])
    dims = len(rotation)
    grid = np.rint(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ rotation * _GRID_SCALE
    ).astype(np.int16)
    block_assignments = []
    for block_id, (axes, radius_sq) in enumerate(subspaces.blocks(dims)):
        rows, cells, is_home = _find_cells_in_range(
            grid[:, axes], subspaces.slab_edges(dims, axes.stop - axes.start), radius_sq
        )
        block_assignments.append((rows, np.full(len(rows), block_id), cells, is_home))
    rows, *columns = map(np.concatenate, zip(*block_assignments, strict=True))
    assignments = pa.StructArray.from_arrays(columns, ["block", "cell", "home"]).take(
        np.argsort(rows, kind="stable")
    )
    packed_grid = to_binary_array(grid.ravel(), np.arange(len(grid) + 1) * dims).cast(
        pa.binary()
    )
    assignments_by_row = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows)), assignments
    )
    return points.append_column("grid", packed_grid).append_column(
        "places", assignments_by_row
    )


def _find_cells_in_range(
    block: np.ndarray, slab_edges: Iterator[np.ndarray], radius_sq: int
) -> tuple[np.ndarray, ...]:
    """Find each row's home cell and the in-range cells to replicate it to, as row indices, cell ids and home flags.

    Replication between two cells goes in one direction only, and each cell receives from about half its neighbours.
    """
    rows = np.arange(len(block))
    dist_sq = np.zeros(len(block))
    cells = home_cells = np.zeros(len(block), np.int64)
    for values, edges in zip(block.T, slab_edges, strict=False):
        gaps = values[:, None] - np.clip(values[:, None], edges[:-1], edges[1:])
        totals = dist_sq[:, None] + gaps[rows] ** 2
        in_range, slabs = np.nonzero(totals <= radius_sq)
        rows = rows[in_range]
        cells = cells[in_range] * (len(edges) - 1) + slabs
        dist_sq = totals[in_range, slabs]
        home_cells = home_cells * (len(edges) - 1) + np.searchsorted(
            edges[1:-1], values
        )
    home_cells = home_cells[rows]
    keep_mask = (cells == home_cells) | (
        (cells > home_cells) == ((cells + home_cells) % 2 == 0)
    )
    return rows[keep_mask], cells[keep_mask], (cells == home_cells)[keep_mask]


def _join_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    """Verify the candidate pairs between a tile's two parts.

    A pair is checked only if at least one vector is in its home cell and no earlier block generates the same pair.
    """
    tile = tile.sort_by([("home", "descending")])
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    copy_counts = tile["copies"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, candidates in _generate_candidate_pairs(tile, subspaces):
        is_match = candidates & (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= subspaces.min_cosine
        )
        n_links[left] += is_match @ copy_counts[right]
        n_links[right] += copy_counts[left] @ is_match
        rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
        roots = union_components(roots, left[rows], right[columns])
    nodes = tile["point"].combine_chunks().field("node").to_numpy()
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table(
        {"point": tile["point"], "n_links": n_links, "parent": min_nodes[roots]}
    ).filter(n_links > 0)


def _generate_candidate_pairs(
    tile: pa.Table, subspaces: _Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of left indices, right indices and a candidate pair mask. Home rows must be sorted first."""
    grid = (
        flatten_bytes(tile["grid"])[0]
        .view(np.int16)
        .reshape(len(tile), -1)
        .astype(np.float32)
    )
    *earlier_blocks, current_block = subspaces.blocks(grid.shape[1])[
        : tile["block"][0].as_py() + 1
    ]
    parts, other_parts, is_home = (
        tile[name].to_numpy() for name in ("part", "other_part", "home")
    )
    for part in np.unique(parts):
        left_rows = np.flatnonzero(is_home & (parts == part))
        right_rows = np.flatnonzero(other_parts == part)
        for start in range(0, len(left_rows), _COMPARISON_BATCH_SIZE):
            left = left_rows[start : start + _COMPARISON_BATCH_SIZE]
            right = right_rows[right_rows > left[0]]
            left, right, candidates = _drop_unpaired(
                left, right, _within_distance(grid, left, right, *current_block)
            )
            candidates &= left[:, None] < right
            for block in earlier_blocks:
                left, right, candidates = _drop_unpaired(
                    left,
                    right,
                    candidates & ~_within_distance(grid, left, right, *block),
                )
            yield left, right, candidates


def _within_distance(
    grid: np.ndarray, left: np.ndarray, right: np.ndarray, axes: slice, radius_sq: int
) -> np.ndarray:
    left_coords = grid[left, axes]
    right_coords = grid[right, axes]
    scores = left_coords @ right_coords.T
    scores -= (right_coords**2).sum(axis=1) / 2
    return scores >= ((left_coords**2).sum(axis=1, keepdims=True) - radius_sq) / 2


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns that have no candidate pair."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return left[rows], right[columns], mask[np.ix_(rows, columns)]
