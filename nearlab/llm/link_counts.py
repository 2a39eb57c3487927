"""Compute exact neighbor counts within dense clusters of vectors (`clump`) without materializing the pairs.

Two angular bounds prune most comparisons. Members within half the threshold angle of a cluster's centroid form its
core; they are all mutual neighbors and only need to be counted. Each member is also within the threshold of its leader,
so pairs whose leaders are more than three threshold angles apart are skipped. The cost is therefore roughly linear in
the size of both compact and elongated clusters. The remaining pairs are compared in tiles of two buckets (`slab`).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.llm.cosines import to_scaled_matrix, iter_similarity_blocks
from nearlab.llm.lookups import skew_join
from nearlab.llm.tiles import get_tile_side_indices, build_pair_tiles, with_hash_buckets
from nearlab.operators.joins import never_broadcast, salted_join
from nearlab.sources.scratch import checkpoint

_ROUNDING_MARGIN = 1e-9
_BALL_KEY = ["clump", "leader"]
# A leader's members are co-located in chunks (`lot`) of about this fraction of a bucket.
_LOT_SHARE = 1 / 4


def count_dense_links(
    members: DataFrame, vectors: DataFrame, cosine_threshold: float, bucket_rows: int
) -> DataFrame:
    """Return partial counts (`id`, `n`) that sum to each member's neighbor count in its cluster, weighted by `copies`.

    `members` has `id`, `clump`, `leader` and `copies`. `vectors` has the `embedding` of each `id`, including leaders.
    """
    flagged_df = checkpoint(
        _with_core_flag(
            checkpoint(members.join(never_broadcast(vectors), "id")), cosine_threshold
        )
    )
    core_members = flagged_df.filter("in_core").select("clump", "id", "copies")
    core_totals = skew_join(
        core_members,
        core_members.groupBy("clump").agg(F.sum("copies").alias("n")),
        ["clump"],
        "id",
        "inner",
    )
    core_counts = core_totals.select("id", (F.col("n") - F.col("copies")).alias("n"))
    if flagged_df.filter("NOT in_core").isEmpty():
        return core_counts

    chunk_counts = flagged_df.groupBy(_BALL_KEY).agg(
        F.ceil(F.count("*") / (_LOT_SHARE * bucket_rows)).alias("lots")
    )
    chunk_key = F.struct("leader", F.pmod(F.xxhash64("id"), "lots"))
    bucketed_df = skew_join(
        flagged_df, chunk_counts, _BALL_KEY, "id", "inner"
    ).withColumn("lot", chunk_key)
    bucketed_df = with_hash_buckets(
        bucketed_df, "clump", "lot", F.col("in_core"), F.lit(1 / bucket_rows)
    )
    leader_buckets = bucketed_df.groupBy(_BALL_KEY).agg(
        F.collect_set("slab").alias("slabs")
    )
    tiles = (
        skew_join(
            bucketed_df,
            _find_candidate_buckets(
                leader_buckets, vectors, cosine_threshold, bucket_rows
            ),
            _BALL_KEY,
            "id",
            "inner",
        )
        .withColumns(
            {"low": F.least("slab", "partner"), "high": F.greatest("slab", "partner")}
        )
        .filter("low < open_slabs")
        .select("clump", "low", "high", "slab", "id", "copies", "embedding")
        .groupBy("clump", "low", "high")
    )
    return core_counts.union(
        tiles.applyInArrow(
            lambda tile: _count_in_tile(tile, cosine_threshold), "id bigint, n bigint"
        )
    )


def _with_core_flag(members: DataFrame, cosine_threshold: float) -> DataFrame:
    normalized_df = members.withColumn("unit", _l2_normalize(F.col("embedding")))
    sums = (
        normalized_df.select("clump", F.posexplode("unit"))
        .groupBy("clump", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("clump").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("mean")
    )
    core_threshold = math.cos(math.acos(cosine_threshold) / 2) + _ROUNDING_MARGIN
    in_core = _dot(F.col("unit"), F.col("mean")) > core_threshold * F.sqrt(
        _dot(F.col("mean"), F.col("mean"))
    )
    joined_df = salted_join(
        normalized_df, checkpoint(centroids), ["clump"], spread="id"
    )
    return joined_df.select(*members.columns, in_core.alias("in_core"))


def _find_candidate_buckets(
    leader_buckets: DataFrame,
    vectors: DataFrame,
    cosine_threshold: float,
    bucket_rows: int,
) -> DataFrame:
    """For each `clump` and `leader`, return every `partner` bucket that could contain a neighbor of one of its members."""
    leader_threshold = (
        math.cos(min(3 * math.acos(cosine_threshold), math.pi)) - _ROUNDING_MARGIN
    )

    def list_partner_buckets(tile: pa.Table) -> pa.Table:
        rows = pc.list_parent_indices(tile["slabs"].combine_chunks())
        buckets, columns = np.unique(
            pc.list_flatten(tile["slabs"]), return_inverse=True
        )
        in_bucket = np.zeros((tile.num_rows, len(buckets)), bool)
        in_bucket[rows, columns] = True
        is_candidate = in_bucket.copy()
        for left, right, is_similar in iter_similarity_blocks(
            to_scaled_matrix(tile["embedding"]),
            *get_tile_side_indices(tile),
            leader_threshold,
        ):
            is_candidate[left] |= is_similar.astype(np.float32) @ in_bucket[right] > 0
            is_candidate[right] |= is_similar.T.astype(np.float32) @ in_bucket[left] > 0
        rows, columns = np.nonzero(is_candidate)
        return (
            tile.select(_BALL_KEY)
            .take(rows)
            .append_column("partner", pa.array(buckets[columns]))
        )

    leaders = checkpoint(
        leader_buckets.join(
            never_broadcast(vectors.toDF("leader", "embedding")), "leader"
        )
    )
    tiles = build_pair_tiles(
        leaders, "clump", "leader", F.lit(False), F.size("slabs") / bucket_rows
    )
    schema = "clump bigint, leader bigint, partner bigint"
    return (
        tiles.groupBy("clump", "low", "high")
        .applyInArrow(list_partner_buckets, schema)
        .distinct()
    )


def _count_in_tile(tile: pa.Table, cosine_threshold: float) -> pa.Table:
    # Doubles represent these counts exactly, and matrix multiplication is much faster on doubles than on integers.
    copies = tile["copies"].to_numpy().astype(float)
    counts = np.zeros(tile.num_rows)
    for left, right, is_similar in iter_similarity_blocks(
        to_scaled_matrix(tile["embedding"]),
        *get_tile_side_indices(tile),
        cosine_threshold,
    ):
        adjacency = is_similar.astype(float)
        counts[left] += adjacency @ copies[right]
        counts[right] += copies[left] @ adjacency
    return pa.table({"id": tile["id"], "n": counts.astype(np.int64)}).filter(counts > 0)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    return F.aggregate(
        vector,
        F.lit(0.0),
        F.hypot,
        lambda norm: F.transform(vector, lambda x: x / norm),
    )
