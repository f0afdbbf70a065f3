"""Cluster near-duplicate documents using an exact Jaccard self-join on parity sketches.

1. `pigeonhole_keys` generates blocking keys such that similar documents share at least one.
2. A key's pivot is the smallest doc_id with that key, and documents whose keys have the same pivot
   form a neighbourhood. Similar documents therefore share a neighbourhood, and near duplicates are
   compared in a few neighbourhoods rather than once per key.
3. Within a neighbourhood, Hamming distance prunes most candidate pairs and the shingle sets verify
   the rest. Only edges that merge two components are emitted, never all pairs.
4. Large neighbourhoods are split into tiles. A few anchor documents are replicated to every tile to
   connect the largest component. Only documents outside it are then compared against all tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from farelane.llm.components import connected_components, with_component_id
from farelane.llm.corpus import (
    select_id_and_text,
    filter_documents,
    repartition_if_small,
)
from farelane.llm.parity_sketch import SetComparison, JaccardThreshold, pigeonhole_keys
from farelane.llm.ragged import RaggedArray, is_run_start
from farelane.llm.shared_keys import (
    KEY_COLUMNS,
    build_key_columns,
    filter_duplicate_keys,
)
from farelane.llm.shingles import LOT_BYTES, shingle_sets
from farelane.llm.workers import convert_in_batches, prepare_workers
from farelane.operators.joins import lookup_join, salted_join
from farelane.operators.reuse import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Approximate limit on documents or shingles per side of a tile, whichever is reached first.
TILE_DOCS, TILE_SHINGLES = 512, 2**19
ANCHOR_FRACTION = 1 / 32

# Shingles found in at least this many documents of a batch are boilerplate. The most frequent are
# excluded from the blocking keys where possible, which reduces work without changing the result.
MIN_BOILERPLATE_DOCS = 3
MAX_BOILERPLATE_SHINGLES = 500_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    docs_per_tile: int = TILE_DOCS,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in the cluster) for each row.

    Two documents are linked if their `shingle_sets` have a Jaccard similarity of at least
    `threshold`. There are no false negatives; shingles are compared by 64-bit hash. Texts are never
    truncated.

    `count_links` adds n_links, the number of other rows each row is linked to. Exact duplicates are
    counted in bulk, but groups of distinct near duplicates then need an all-pairs comparison.

    Texts without words have no links. Rows with a null id have no links and a null component_id.
    Rows that share an id are treated as one document, which has the links of all its texts and the
    maximum n_links among them.
    """
    similarity = JaccardThreshold.at_least(threshold)
    spark = prepare_workers(docs.sparkSession)
    texts = repartition_if_small(select_id_and_text(docs))
    profile = texts.mapInArrow(
        partial(_profile_shingles, shingle_words),
        "doc_id long, n_shingles long, boilerplate array<long>",
    )
    profile = materialize(profile, "shingle-survey")

    make_keys = partial(
        _keys,
        shingle_words,
        similarity,
        spark.sparkContext.broadcast(_collect_boilerplate(profile)),
    )
    sorted_texts = texts.dropna(subset="doc_id").sortWithinPartitions("doc_id", "text")
    keys = sorted_texts.mapInArrow(make_keys, f"{KEY_COLUMNS}, doc_id long")
    shared_keys = materialize(filter_duplicate_keys(keys), "shared-keys")
    pivots = materialize(
        shared_keys.groupBy("key").agg(F.min("doc_id").alias("pivot")), "pivots"
    )
    members = (
        salted_join(shared_keys, pivots, ["key"]).select("pivot", "doc_id").distinct()
    )
    members = materialize(members, "neighbourhoods")

    sets = _group_identical_sets(
        lookup_join(texts, members, "doc_id", "left_semi"), shingle_words
    )
    tiles = _Tiles(sets.where("row = first.row"), members, similarity, docs_per_tile)
    components = connected_components(
        tiles.inner_links().union(sets["doc_id", "first.doc_id"])
    )
    if tiles.any_cut():
        components = connected_components(
            tiles.links_of_strays(components).unionByName(components)
        )
    clusters = with_component_id(profile.select("doc_id", "n_shingles"), components)
    return (
        _with_link_counts(clusters, sets, tiles.partners()) if count_links else clusters
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return the lowest-id document of each `cluster_near_duplicates` cluster, unchanged.

    Rows with no words or a null id are retained. See `filter_documents` for duplicate ids.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return filter_documents(docs, clusters.withColumn("kept", is_representative))


class _Tiles:
    """Neighbourhoods partitioned into bounded-size tiles for comparison."""

    def __init__(
        self,
        sets: DataFrame,
        members: DataFrame,
        similarity: JaccardThreshold,
        docs_per_tile: int,
    ):
        self._sets = sets
        self._similarity = similarity
        self._tile_docs = docs_per_tile
        sizes = sets.groupBy("doc_id").agg(F.sum("size").alias("size"))
        self._members = materialize(members.join(sizes, "doc_id"), "members")
        self._cuts = materialize(
            self._count_tiles(self._members).where("docs > 1"), "tiles"
        )

    def any_cut(self) -> bool:
        return not self._cuts.where("tiles > 1").isEmpty()

    def inner_links(self) -> DataFrame:
        """Find the edges within each tile. This fully covers single-tile neighbourhoods."""
        anchor_bucket = pmod(xxhash64("doc_id"), ceil(col("tiles") / ANCHOR_FRACTION))
        is_anchor = (anchor_bucket == 0) | (col("doc_id") == col("pivot"))
        tile_ids = when(is_anchor, _all_bucket_ids("tiles")).otherwise(
            array(_hash_bucket_id("tiles"))
        )
        members = lookup_join(self._members, self._cuts, "pivot")
        assigned = members.withColumn("tile", explode(tile_ids)).withColumns(
            {"component_id": col("doc_id"), "probe": lit(True), "target": lit(True)}
        )
        return self._links(assigned)

    def links_of_strays(self, components: DataFrame) -> DataFrame:
        """Find cross-tile edges by probing with documents outside the largest component.

        Any edge that merges two components has at least one endpoint outside the largest.
        """
        split_members = lookup_join(
            self._members, self._cuts.where("tiles > 1"), "pivot"
        )
        members = materialize(
            with_component_id(split_members, components), "classed-members"
        )
        component_sizes = (
            members.groupBy("pivot", "component_id").count().groupBy("pivot")
        )
        largest = component_sizes.agg(
            F.max(struct("count", "component_id")).alias("class")
        )
        largest = materialize(
            largest.select("pivot", "class.component_id"), "largest-classes"
        )
        outside_largest = lookup_join(
            members, largest, ["pivot", "component_id"], "left_anti"
        )
        probe_groups = self._count_tiles(outside_largest).select(
            "pivot", col("tiles").alias("groups")
        )
        probe_groups = materialize(probe_groups, "stray-groups")

        def assign_tiles(
            df: DataFrame, replicate_dim: str, hash_dim: str, is_probe: bool
        ) -> DataFrame:
            assigned = lookup_join(df, probe_groups, "pivot").withColumn(
                f"of_{hash_dim}", _hash_bucket_id(hash_dim)
            )
            assigned = assigned.withColumn(
                f"of_{replicate_dim}", explode(_all_bucket_ids(replicate_dim))
            )
            tile = col("of_groups") * col("tiles") + col("of_tiles")
            side_flags = {"probe": lit(is_probe), "target": lit(not is_probe)}
            return assigned.withColumns({"tile": tile, **side_flags})

        probes = assign_tiles(
            outside_largest, replicate_dim="tiles", hash_dim="groups", is_probe=True
        )
        targets = assign_tiles(
            members, replicate_dim="groups", hash_dim="tiles", is_probe=False
        )
        return self._links(probes.unionByName(targets))

    def partners(self) -> DataFrame:
        """For each distinct set's `row`, count similar rows with a different set as `partners`.

        All tile pairs in a neighbourhood are compared. Each pair of documents is counted only under
        its smallest shared pivot.
        """
        members = lookup_join(self._members, self._cuts, "pivot")
        preceding_window = Window.partitionBy("doc_id").orderBy("pivot")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        assigned = members.withColumn(
            "met_in", collect_list("pivot").over(preceding_window)
        )
        own_tile = _hash_bucket_id("tiles")
        other_tile = col("other_tile")
        assigned = assigned.withColumn(
            "other_tile", explode(_all_bucket_ids("tiles"))
        ).withColumns(
            {
                "tile": least(own_tile, other_tile) * col("tiles")
                + greatest(own_tile, other_tile),
                "probe": own_tile <= other_tile,
                "target": own_tile >= other_tile,
            }
        )
        partial_counts = self._compare(
            assigned, "met_in", _count_tile_links, "row long, partners long"
        )
        return partial_counts.groupBy("row").agg(F.sum("partners").alias("partners"))

    def _count_tiles(self, members: DataFrame) -> DataFrame:
        load = greatest(count("*") / self._tile_docs, F.sum("size") / TILE_SHINGLES)
        num_tiles = least(ceil(load), count("*"))
        return members.groupBy("pivot").agg(
            count("*").alias("docs"), num_tiles.alias("tiles")
        )

    def _links(self, assigned: DataFrame) -> DataFrame:
        return self._compare(
            assigned, "component_id", _link_tile, "node long, other long"
        )

    def _compare(
        self,
        assigned: DataFrame,
        extra_col: str,
        process_tile: Callable[[pa.Table, SetComparison], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join shingle sets to their tile assignments and apply `process_tile` to each tile."""
        assignments = assigned.select(
            "doc_id", "pivot", "tile", "probe", "target", extra_col
        )
        sets = self._sets.select("doc_id", "row", "copies", "shingles")
        tiles = lookup_join(sets, materialize(assignments, "places"), "doc_id").groupBy(
            "pivot", "tile"
        )
        similarity = self._similarity
        return tiles.applyInArrow(
            lambda tile: process_tile(tile, _build_comparison(tile, similarity)), schema
        )


def _all_bucket_ids(num_buckets_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_buckets_col) - 1)


def _hash_bucket_id(num_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id", "pivot"), col(num_buckets_col))


def _profile_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingle counts per document, with each batch's boilerplate listed in its first row."""
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        sorted_shingles = np.sort(sets.values)
        lag = MIN_BOILERPLATE_DOCS - 1
        frequent = sorted_shingles[lag:][
            sorted_shingles[lag:] == sorted_shingles[:-lag]
        ]
        frequent = frequent[is_run_start(frequent)].view(np.int64)
        boilerplate = RaggedArray(
            frequent, len(frequent) * (np.arange(len(batch)) == 0)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.counts,
                "boilerplate": boilerplate.to_lists(),
            }
        )


def _collect_boilerplate(profile: DataFrame) -> pd.Index:
    batch_counts = (
        profile.select(explode("boilerplate").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    most_frequent = batch_counts.orderBy(desc("count"), "shingle").limit(
        MAX_BOILERPLATE_SHINGLES
    )
    return pd.Index(most_frequent.toArrow()["shingle"].to_numpy())


def _keys(
    width: int,
    similarity: JaccardThreshold,
    boilerplate: Broadcast[pd.Index],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_keys(texts: pa.Array) -> RaggedArray:
        sets = shingle_sets(texts, width)
        is_rare = boilerplate.value.get_indexer(sets.values.view(np.int64)) < 0
        return pigeonhole_keys(sets, is_rare, similarity)

    for batch in batches:
        keys = convert_in_batches(
            batch["text"], compute_keys, LOT_BYTES, cut_long=False
        )
        doc_ids = batch["doc_id"].take(keys.rows)
        yield pa.record_batch(build_key_columns(keys.values) | {"doc_id": doc_ids})


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each text's shingle set, with that set's `first` row and row count (`copies`)."""

    @arrow_udf("binary")
    def encode_shingles(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        return (
            RaggedArray(sets.values.view(np.uint8), 8 * sets.counts)
            .to_binaries()
            .cast(pa.binary())
        )

    sets = texts.select(
        "doc_id", encode_shingles("text").alias("shingles")
    ).withColumns(
        {
            "size": shiftright(octet_length("shingles"), 3),
            "digest": unhex(sha2("shingles", 256)),
            "row": monotonically_increasing_id(),
        }
    )
    sets = materialize(sets, "shingle-sets")
    first_row = F.min(struct("doc_id", "row")).alias("first")
    distinct_sets = sets.groupBy("digest").agg(first_row, count("*").alias("copies"))
    return lookup_join(sets, materialize(distinct_sets, "distinct-sets"), "digest")


def _with_link_counts(
    clusters: DataFrame, sets: DataFrame, match_counts: DataFrame
) -> DataFrame:
    duplicate_counts = sets.select("doc_id", "first.row", "copies")
    joined = lookup_join(
        duplicate_counts, materialize(match_counts, "partners"), "row", "left"
    )
    num_links = col("copies") - 1 + coalesce("partners", lit(0))
    link_counts = materialize(
        joined.groupBy("doc_id").agg(F.max(num_links).alias("n_links")), "link-counts"
    )
    return lookup_join(clusters, link_counts, "doc_id", "left").fillna(0, "n_links")


def _build_comparison(tile: pa.Table, similarity: JaccardThreshold) -> SetComparison:
    packed = RaggedArray.of_bytes(tile["shingles"].combine_chunks())
    sets = RaggedArray(packed.values.view(np.uint64), packed.counts // 8)
    return SetComparison(
        sets, tile["probe"].to_numpy(), tile["target"].to_numpy(), similarity
    )


def _link_tile(tile: pa.Table, comparison: SetComparison) -> pa.Table:
    old_ids = tile["component_id"].to_numpy()
    new_ids = comparison.merged(old_ids)
    return pa.table(
        {"node": old_ids[old_ids != new_ids], "other": new_ids[old_ids != new_ids]}
    )


def _count_tile_links(tile: pa.Table, comparison: SetComparison) -> pa.Table:
    earlier_pivots = [set(pivots) for pivots in tile["met_in"].to_pylist()]
    match_counts = comparison.partners(tile["copies"].to_numpy(), earlier_pivots)
    return pa.table({"row": tile["row"], "partners": match_counts})
