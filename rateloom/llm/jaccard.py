"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles ordered by ascending frequency, two similar sets must share a shingle in their short prefixes. Sets with
the same size and prefix form a group. Pairs of groups are filtered by prefix, size and position, and only then
expanded to their members, which are verified on their full sets.

Pairs are never materialized. Sets are partitioned into size-bounded packs that co-locate similar sets, and a group is
replicated to another pack only if the filters find a candidate match there. The first pass joins each pack with
itself and with one leader set per prefix shingle, which already connects most near-duplicates. The second pass
replicates only the sets that are not yet in a leader's component, so the cost of a large family of near-duplicates
is roughly linear in its size.
"""

from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from rateloom.llm.arrays import counts_to_offsets, concat_ranges, run_offsets, run_sums
from rateloom.llm.components import LINK_SCHEMA, connected_components
from rateloom.llm.shingles import build_ranked_sets, set_summary
from rateloom.llm.spreading import (
    KeySplits,
    Materializer,
    compute_bucket_count,
    sum_column,
)
from rateloom.operators.skew import salted_join
from rateloom.sources.storage import checkpoint, scratch_tables

# Fixed per-set overhead added to the shingle count, which limits how many tiny sets fit in a pack.
_SET_WEIGHT = 64

# Smaller packs mean more replication within a family, so cap the ratio of a full pack's weight to the target weight.
_MAX_SPLIT_FACTOR = 16

Numbers = TypeVar("Numbers", Column, np.ndarray)


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    pack_shingles: int = 131_072,
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` by Jaccard similarity.

    Each row gets ``n_shingles`` and ``component_id``, the smallest id in its connected component. A text's shingle set
    is its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter text is a single shingle. Two rows are
    linked if their Jaccard similarity is at least ``min_percent`` percent. No link is skipped, regardless of shingle
    frequency or text length. ``pack_shingles`` controls task size and does not affect the result.

    A text that is null or has no words has an empty set and is never linked. Rows with a null id are never linked
    either, and get a null component. Rows that share an id share a component, and duplicate rows are preserved. Other
    columns are ignored, and empty input produces an empty result.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be 1 to 100 percent."
        )
    rows = documents.select(col("doc_id").cast("long"), "text")
    summaries = checkpoint(
        rows.select("doc_id", set_summary(col("text"), width).alias("s")).select(
            "doc_id", "s.*"
        )
    )
    valid_docs = summaries.filter("doc_id IS NOT NULL AND size > 0")
    with scratch_tables(documents.sparkSession) as materialize:
        sets = materialize(
            valid_docs.groupBy("set_key", "size").agg(
                F.min("doc_id").alias("node"), count("*").alias("n")
            )
        )
        exact_links = salted_join(
            valid_docs, sets.filter("n > 1"), ["set_key", "size"]
        ).select("node", "doc_id")
        ranked_sets = materialize(
            build_ranked_sets(rows.dropna(), sets.drop("n"), width, min_percent)
        )
        links = _link_similar_sets(
            ranked_sets, min_percent, pack_shingles, materialize
        ).union(materialize(exact_links))
        components = connected_components(links).withColumnRenamed("node", "doc_id")
    return summaries.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("parent", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Ties on id are broken by keeping the greatest text. All rows with a null id are kept.
    """
    clusters = cluster_by_jaccard(documents, width, min_percent).dropna()
    id_counts = clusters.groupBy("doc_id", "component_id").count()
    is_canonical = col("doc_id") == col("component_id")
    duplicate_ids = checkpoint(id_counts.filter(~is_canonical | (col("count") > 1)))
    unique_docs = documents.join(
        duplicate_ids.select("doc_id"), "doc_id", "anti"
    ).select(documents["*"])
    if duplicate_ids.filter(is_canonical).count() == 0:
        return unique_docs
    tied_docs = documents.join(
        duplicate_ids.filter(is_canonical).select("doc_id"), "doc_id", "semi"
    )
    deduped = (
        tied_docs.groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text")).alias("row"))
        .select("row.*")
    )
    return unique_docs.unionByName(deduped)


def _scaled_prefix_length(
    n_shared: Numbers, size: Numbers, min_percent: int
) -> Numbers:
    """Return 100 times the prefix length: how many leading shared shingles a similar set must overlap at least once."""
    return 100 * (n_shared + 1) - min_percent * size


def _scaled_size_bound(
    n_remaining: Numbers, size: Numbers, min_percent: int
) -> Numbers:
    """Return ``min_percent`` times the largest set size that can match with an overlap of only ``n_remaining``."""
    return (100 + min_percent) * n_remaining - min_percent * size


def _link_similar_sets(
    ranked_sets: DataFrame,
    min_percent: int,
    pack_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Return links that connect exactly the sets that are transitively connected by similar pairs.

    Large families and probe sides are split by the average pack weight. When a wide shuffle leaves packs underfilled,
    this distributes them as evenly as all other sets, so a few full tiles do not become stragglers.
    """
    weighted_sets = ranked_sets.withColumn(
        "weight", F.size("shared").cast("long") + _SET_WEIGHT
    )
    total_weight = sum_column(weighted_sets, "weight")
    n_packs = compute_bucket_count(
        ranked_sets.sparkSession, total_weight, pack_shingles
    )
    pack_weight = max(total_weight // n_packs, pack_shingles // _MAX_SPLIT_FACTOR, 1)
    members = _assign_packs(weighted_sets, min_percent, n_packs, pack_weight)
    postings = materialize(_build_cross_pack_postings(members, min_percent))
    pack_bounds = postings.groupBy("shingle", col("pack").alias("stop")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("best_reach")
    )

    def probe_packs(
        labelled_sets: DataFrame, probe_postings: DataFrame, within_packs: bool
    ) -> DataFrame:
        in_bounds = (min_percent * col("least_size") <= col("reach")) & (
            min_percent * col("size") <= col("best_reach")
        )
        targets = probe_postings.join(pack_bounds, "shingle").filter(
            in_bounds & (col("stop") != col("pack"))
        )
        probe_sets = labelled_sets.join(
            materialize(targets.select("group", "label", "stop").distinct()),
            ["group", "label"],
        )
        tiles = _build_tiles(
            labelled_sets,
            probe_sets.withColumn("pack", col("stop")),
            within_packs,
            pack_weight,
        )
        return materialize(
            tiles.groupBy("pack", "lane").applyInArrow(
                lambda tile: _join_tile(tile, min_percent), LINK_SCHEMA
            )
        )

    leaders = postings.filter("node = leader").withColumn("label", col("node"))
    components = connected_components(
        probe_packs(members.withColumn("label", col("node")), leaders, True),
        materialize,
    )

    # Two sets in the component of a shingle's leader are already connected. Any other pair includes a set outside
    # that component, so only those sets need to probe.
    label = coalesce("parent", "node")
    cross_pack_members = members.select("node", "group").join(postings, "group", "semi")
    labels = materialize(
        cross_pack_members.join(components, "node", "left").select(
            "node", "group", label.alias("label")
        )
    )
    by_leader = postings.drop("node").withColumnRenamed("leader", "node")
    by_leader = salted_join(by_leader, components, ["node"], "left").withColumn(
        "leading_label", label
    )
    unmerged = by_leader.join(
        labels.select("group", "label").distinct(), "group"
    ).filter("label != leading_label")
    return components.union(
        probe_packs(members.join(labels, ["node", "group"]), unmerged, False)
    )


def _assign_packs(
    weighted_sets: DataFrame, min_percent: int, n_packs: int, pack_weight: int
) -> DataFrame:
    """Add each set's ``pack``, ``prefix`` and ``group``. Large families are salted across several packs."""
    n_shared = F.size("shared").cast("long")
    family = col("family")
    salt = pmod(
        xxhash64("node"),
        KeySplits(weighted_sets, family, col("weight"), pack_weight).of(family),
    )
    prefix = F.slice(
        "shared",
        1,
        (_scaled_prefix_length(n_shared, col("size"), min_percent) / 100).cast("int"),
    )
    packed = weighted_sets.withColumns(
        {"pack": pmod(xxhash64(family, salt), lit(n_packs)), "prefix": prefix}
    )
    return packed.withColumn("group", xxhash64("pack", "size", "prefix"))


def _build_cross_pack_postings(members: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per group and prefix shingle that occurs in multiple packs, with the shingle's ``leader``.

    The leader is the set with the fewest rarer shingles, which tends to be central among its near-duplicates.
    """
    groups = members.groupBy("group", "pack", "size", "prefix").agg(
        F.min("node").alias("node"),
        F.min(F.size("shared")).cast("long").alias("n_shared"),
    )
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    postings = exploded.selectExpr(
        "shingle", "group", "pack", "size", "node", "n_shared - place AS n_left"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min(struct(col("size") - col("n_left"), "node")).node.alias("leader"),
        (F.min("pack") < F.max("pack")).alias("spread"),
    )
    joined = salted_join(
        postings, shingle_stats.filter("spread").drop("spread"), ["shingle"]
    )
    return joined.withColumn(
        "reach", _scaled_size_bound(col("n_left"), col("size"), min_percent)
    ).drop("n_left")


def _build_tiles(
    indexed_sets: DataFrame, probe_sets: DataFrame, within_packs: bool, pack_weight: int
) -> DataFrame:
    """Split each pack's probe sets into buckets of bounded weight, and replicate its indexed sets to every bucket."""
    n_buckets = KeySplits(probe_sets, col("pack"), col("weight"), 2 * pack_weight).of(
        col("pack")
    )
    columns = "pack", "group", "label", "size", "shared"
    replicas = indexed_sets.select(
        *columns, explode(sequence(lit(0), n_buckets - 1)).alias("lane")
    )
    replicas = replicas.withColumns(
        {"indexed": lit(True), "probing": lit(within_packs) & (col("lane") == 0)}
    )
    return replicas.union(
        probe_sets.select(
            *columns, pmod(xxhash64("node"), n_buckets), lit(False), lit(True)
        )
    )


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Join a tile's probe sets with its indexed sets, and link each label to the smallest label in its component."""
    tile = tile.sort_by("group")
    sets = _TileSets(tile, min_percent)
    index = _GroupIndex(sets, np.flatnonzero(tile["indexed"].to_numpy()))
    probe_rows = np.flatnonzero(tile["probing"].to_numpy())
    labels = tile["label"].to_numpy()
    components = labels.copy()
    for start, stop in pairwise(run_offsets(sets.groups[probe_rows]).tolist()):
        candidates = index.partners(probe_rows[start])
        for row in probe_rows[start:stop]:
            unmerged = candidates[components[candidates] != components[row]]
            if len(unmerged) and len(matches := sets.similar(row, unmerged)):
                merged_labels = np.append(components[matches], components[row])
                components[np.isin(components, merged_labels)] = merged_labels.min()
    return pa.table({"node": labels, "parent": components}).filter(labels != components)


class _TileSets:
    """The sets in a tile, with their shared shingles dictionary-encoded as zero-based indices."""

    def __init__(self, tile: pa.Table, min_percent: int) -> None:
        shared = tile["shared"].combine_chunks()
        encoded = shared.flatten().dictionary_encode()
        self.percent = min_percent
        self.shingles = encoded.indices.to_numpy()
        self.counts = shared.value_lengths().to_numpy().astype(np.int64)
        self.offsets = counts_to_offsets(self.counts)
        self.sizes = tile["size"].to_numpy()
        self.groups = tile["group"].to_numpy()
        self.prefix_lengths = (
            _scaled_prefix_length(self.counts, self.sizes, min_percent) // 100
        )
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def prefixes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefix shingles of ``rows`` and the scaled size bound for each shingle."""
        lengths = self.prefix_lengths[rows]
        positions = concat_ranges(self.offsets[rows], lengths)
        row_ids = np.repeat(rows, lengths)
        return self.shingles[positions], _scaled_size_bound(
            self.offsets[row_ids + 1] - positions, self.sizes[row_ids], self.percent
        )

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        row_shingles = self.shingles[self.offsets[row] : self.offsets[row + 1]]
        counts = self.counts[candidates]
        self._marks[row_shingles] = True
        overlaps = run_sums(
            self._marks[self.shingles[concat_ranges(self.offsets[candidates], counts)]],
            counts_to_offsets(counts),
        )
        self._marks[row_shingles] = False
        return candidates[
            100 * overlaps
            >= self.percent * (self.sizes[row] + self.sizes[candidates] - overlaps)
        ]


class _GroupIndex:
    """An inverted index from prefix shingles to groups. Each group is indexed once for all its members."""

    def __init__(self, sets: _TileSets, rows: np.ndarray) -> None:
        self._sets, self._rows = sets, rows
        self._offsets = run_offsets(sets.groups[rows])
        first_rows = rows[self._offsets[:-1]]
        shingles, size_bounds = sets.prefixes(first_rows)
        order = np.argsort(shingles)
        self._groups = np.repeat(
            np.arange(len(first_rows)), sets.prefix_lengths[first_rows]
        )[order]
        self._shingles, self._reaches, self._sizes = (
            shingles[order],
            size_bounds[order],
            sets.sizes[first_rows][self._groups],
        )

    def partners(self, row: int) -> np.ndarray:
        """Return the candidates for ``row``: members of the groups that pass the prefix, size and position filters."""
        shingles, size_bounds = self._sets.prefixes(np.array([row]))
        starts = np.searchsorted(self._shingles, shingles)
        counts = np.searchsorted(self._shingles, shingles, side="right") - starts
        hits = concat_ranges(starts, counts)
        min_percent = self._sets.percent
        in_bounds = min_percent * self._sizes[hits] <= np.repeat(size_bounds, counts)
        groups = np.unique(
            self._groups[
                hits[
                    in_bounds
                    & (min_percent * self._sets.sizes[row] <= self._reaches[hits])
                ]
            ]
        )
        return self._rows[
            concat_ranges(
                self._offsets[groups], self._offsets[groups + 1] - self._offsets[groups]
            )
        ]
