"""Find near-duplicate vectors with sorted random-projection LSH.

Each pass sorts all vectors by the sign bits of random projections, which places similar vectors close together, and
compares them within a sliding window. Only 24-byte sketches are sorted; a full vector is fetched and verified only if
its window contains a close sketch. LSH buckets (vectors with the same sign prefix) that are larger than a window are
compared exhaustively, in tiles. The union of the verified pairs from all passes and buckets determines the components
and each vector's links. Pairs of two dense vectors are the only ones not materialized as rows: they are merged into
dense clusters, within which `link_counts` counts the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import value_hash
from nearlab.llm.components import connected_components, with_component
from nearlab.llm.cosines import (
    MATCHES_SCHEMA,
    MatchCollector,
    cosine_similarities,
    to_scaled_matrix,
    iter_similarity_blocks,
    pieces,
)
from nearlab.llm.link_counts import count_dense_links
from nearlab.llm.lookups import materialize_lookup
from nearlab.llm.minhash import binomial_cdf
from nearlab.llm.tasks import to_binary_array, flat_bytes, to_list_array
from nearlab.llm.tiles import get_tile_side_indices, build_pair_tiles
from nearlab.operators.joins import join_group_summary, never_broadcast, salted_join
from nearlab.operators.ordering import dense_row_index
from nearlab.sources.scratch import checkpoint, materialize

_CODE_BITS = 63
_SKETCH_WORDS = 3
_SKETCH_BITS = 64 * _SKETCH_WORDS
# False negative rate of the sketch prefilter, as a fraction of the false negative rate of the passes.
_PREFILTER_RATE = 1e-3
# A vector is shuffled once per tile, so each side of a bucket's tile holds several times `slab_rows` rows, capped by
# the total number of values.
_BUCKETS_PER_SIDE = 4
_VALUES_PER_SIDE = 2**22
_PREFILTER_ROWS = 32


@dataclass(frozen=True)
class ProjectionSearch:
    """Search configuration: the minimum `cosine` similarity for a link, plus recall and performance settings.

    Each vector is compared with the next `window` vectors. The number of passes is chosen so that a pair exactly at
    the threshold is missed with probability at most `miss_chance`, regardless of the data distribution: a dense region
    takes up to quadratic time but does not reduce recall. Sorted vectors are compared in blocks of `block_rows`, and
    LSH buckets and dense clusters in chunks of `slab_rows`. A vector with at least `dense_links` links in one task is
    dense. These last three settings only affect performance.
    """

    cosine: float = 0.95
    window: int = 512
    miss_chance: float = 1e-4
    seed: int = 0
    block_rows: int = 4096
    slab_rows: int = 4096
    dense_links: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine < 1
            and 0 < self.miss_chance < 1
            and 0 < self.window <= self.block_rows
        ):
            raise ValueError(
                "cosine and miss_chance must lie between 0 and 1, and a window must fit a block"
            )

    def signs(self, n_vectors: int) -> int:
        """Return the prefix length in bits that limits buckets of uniformly distributed vectors to half a window."""
        return 1 + math.ceil(math.log2(max(n_vectors / self.window, 1)))

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed for `miss_chance`. A pair is compared if any pass gives it one prefix."""
        collision_prob = (1 - math.acos(self.cosine) / math.pi) ** self.signs(n_vectors)
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))

    @cached_property
    def screen(self) -> int:
        """The maximum sketch Hamming distance, above which a pair is too unlikely to match to be worth comparing."""
        cdf = binomial_cdf(_SKETCH_BITS, math.acos(self.cosine) / math.pi)
        return sum(prob < 1 - _PREFILTER_RATE * self.miss_chance for prob in cdf)


def find_similar_vectors(
    embeddings: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Group vectors (`vec_id`, `embedding`) that are linked by high cosine similarity, computed in double precision.

    Returns one row per id with `vec_id`, `n_links` (other vectors linked directly), `component_id` (the smallest id
    in its connected component) and `kept` (whether `vec_id` equals `component_id`). No link is below the threshold.
    Exact duplicates are identified by a 128-bit hash and searched once.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions never match. Rows with the same id are deduplicated, keeping the greatest valid vector. Rows
    with a null id produce a single row, unlinked and kept. Empty input produces no rows.
    """
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    id_counts = checkpoint(input_df.groupBy("vec_id").count())
    vectors = _select_valid_vectors(
        input_df, id_counts.filter("count > 1").select("vec_id")
    )
    fingerprint = F.struct(*value_hash("embedding"))
    fingerprints = checkpoint(
        vectors.select(F.col("id").alias("vec_id"), fingerprint.alias("fingerprint"))
    )
    canonical = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    duplicate_ids = fingerprints.select(F.col("vec_id").alias("id")).join(
        canonical, "id", "left_anti"
    )

    vectors = checkpoint(
        vectors.join(materialize_lookup(duplicate_ids), "id", "left_anti")
    )
    n_vectors = canonical.count()
    encode = partial(_compute_sign_codes, search.seed, search.passes(n_vectors))
    encoded = checkpoint(
        vectors.mapInArrow(
            encode, "size int, id bigint, sketch binary, codes array<bigint>"
        )
    )
    codes = encoded.select(
        "size", F.posexplode("codes").alias("sweep", "code"), "id", "sketch"
    )
    matches = checkpoint(
        _find_window_matches(_find_window_candidates(codes, search), vectors, search)
    )
    bucket_candidates = _find_lsh_bucket_candidates(
        codes, search.signs(n_vectors), matches, search
    )
    if not bucket_candidates.isEmpty():
        matches = matches.union(
            checkpoint(_find_lsh_bucket_matches(bucket_candidates, vectors, search))
        )

    counts = _count_links(matches, canonical.select("id", "copies"), vectors, search)
    linked = canonical.join(counts, "id", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    link_stats = salted_join(
        fingerprints, linked, ["fingerprint"], spread="vec_id", how="inner"
    ).drop("fingerprint")
    component_id = F.coalesce("component_id", "id", "vec_id")
    return (
        id_counts.select("vec_id")
        .join(link_stats, "vec_id", "left")
        .select(
            "vec_id",
            (F.zeroifnull("n_others") + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _select_valid_vectors(embeddings: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return one valid `embedding` per `id`, aggregating only the rows with duplicate ids."""
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    duplicate_lookup = materialize_lookup(duplicate_ids)
    deduplicated = (
        valid.join(duplicate_lookup, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.max("embedding"))
    )
    return (
        valid.join(duplicate_lookup, "vec_id", "left_anti")
        .union(deduplicated)
        .toDF("id", "embedding")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _filter_by_ids(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter vectors to the given ids to avoid shuffling the rest."""
    return vectors.join(
        materialize_lookup(ids.select("id").distinct()), "id", "left_semi"
    )


def _find_window_candidates(codes: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return, per pass, each `id` that may have a match in its window, with its `row_index` across all passes."""

    def prefilter(sorted_codes: DataFrame) -> DataFrame:
        sketches = sorted_codes.drop("size", "sweep", "code")
        return sketches.mapInArrow(
            partial(_filter_candidates, search), sketches.schema
        ).drop("sketch")

    return dense_row_index(codes, ["size", "sweep", "code", "id"], prefilter).select(
        "id", "row_index"
    )


def _find_window_matches(
    candidates: DataFrame, vectors: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Return `MATCHES_SCHEMA` rows for similar vectors that share a window in any pass.

    Blocks are assigned by position, so a long run of vectors with the same code is split like any other range. Each
    block also includes the first window of the next.
    """
    position = F.col("row_index")
    block = F.floor(position / search.block_rows)
    blocks = F.when(
        position % search.block_rows < search.window, F.array(block - 1, block)
    ).otherwise(F.array(block))
    return (
        candidates.join(never_broadcast(_filter_by_ids(vectors, candidates)), "id")
        .select(F.explode(blocks).alias("block"), "row_index", "id", "embedding")
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_matches_in_block(block, search), MATCHES_SCHEMA
        )
    )


def _find_lsh_bucket_candidates(
    codes: DataFrame, prefix_bits: int, matches: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Find members of oversized LSH buckets whose sketch is close to one outside their dense cluster.

    A bucket holds the vectors that share the first `prefix_bits` sign bits in a pass, and is oversized if they do not
    fit in one window. Returns `crowd` (the bucket id), `id`, `size` and `clump` (the dense cluster id).
    """
    key = ["size", "sweep", "code"]
    prefixes = codes.withColumn("code", F.shiftright("code", _CODE_BITS - prefix_bits))
    oversized = (
        prefixes.groupBy(*key).count().filter(F.col("count") > search.window + 1)
    )
    bucket_ids = materialize_lookup(
        oversized.select(*key, F.monotonically_increasing_id().alias("crowd")),
        len(key) + 1,
    )
    members = prefixes.join(bucket_ids, key).drop("sweep", "code")
    if bucket_ids.isEmpty():
        return members.limit(0)
    members = _with_dense_clusters(members, matches.filter("leader IS NOT NULL"))
    without_sketch = members.drop("sketch")
    tiles = _build_lsh_bucket_tiles(checkpoint(members), F.lit(_SKETCH_WORDS), search)
    schema = without_sketch.schema
    candidates = tiles.groupBy("crowd", "low", "high").applyInArrow(
        lambda tile: _find_candidates_in_tile(tile, search).select(schema.names), schema
    )
    return checkpoint(candidates.distinct())


def _find_lsh_bucket_matches(
    candidates: DataFrame, vectors: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Return `MATCHES_SCHEMA` rows for similar vectors in the same LSH bucket but different dense clusters."""
    return (
        _build_lsh_bucket_tiles(candidates, F.col("size"), search)
        .join(never_broadcast(_filter_by_ids(vectors, candidates)), "id")
        .groupBy("crowd", "low", "high")
        .applyInArrow(lambda tile: _find_matches_in_tile(tile, search), MATCHES_SCHEMA)
    )


def _build_lsh_bucket_tiles(
    members: DataFrame, values_per_row: Column, search: ProjectionSearch
) -> DataFrame:
    """Build tiles that cover every pair in an LSH bucket, except pairs within its largest dense cluster."""
    cluster_sizes = members.groupBy("crowd", "clump").count()
    largest = cluster_sizes.groupBy("crowd").agg(
        F.max(F.struct("count", "clump"))["clump"].alias("largest")
    )
    joined = join_group_summary(members, materialize(largest), ["crowd"])
    row_weight = F.greatest(
        F.lit(1 / (_BUCKETS_PER_SIDE * search.slab_rows)),
        values_per_row / _VALUES_PER_SIDE,
    )
    return build_pair_tiles(
        joined, "crowd", "id", F.col("clump") == F.col("largest"), row_weight
    ).drop("largest")


def _with_dense_clusters(df: DataFrame, dense_edges: DataFrame) -> DataFrame:
    """Add the dense cluster id as `clump`: the smallest id reachable through edges between dense vectors."""
    return with_component(
        df, "id", connected_components(dense_edges)
    ).withColumnRenamed("component_id", "clump")


def _count_links(
    matches: DataFrame,
    copy_counts: DataFrame,
    vectors: DataFrame,
    search: ProjectionSearch,
) -> DataFrame:
    """Return `id`, `component_id` and `n_others` (neighbors, including their exact duplicates) per linked vector."""
    distinct = checkpoint(matches.distinct())
    pairs = distinct.filter("leader IS NULL").select("a", "b")
    dense_markers = distinct.filter("leader IS NOT NULL")
    counts = []
    if not dense_markers.isEmpty():
        dense = checkpoint(
            dense_markers.groupBy(F.col("a").alias("id")).agg(
                F.min("leader").alias("leader")
            )
        )
        dense_pairs = pairs.join(dense.select(F.col("id").alias("a")), "a").join(
            dense.select(F.col("id").alias("b")), "b"
        )
        dense_pairs = checkpoint(dense_pairs.select("a", "b"))
        members = _with_dense_clusters(
            dense.join(copy_counts, "id"),
            dense_markers.select("a", "b").union(dense_pairs),
        )
        required_vectors = _filter_by_ids(
            vectors, dense.select(F.explode(F.array("id", "leader")).alias("id"))
        )
        counts.append(
            count_dense_links(
                members, required_vectors, search.cosine, search.slab_rows
            )
        )
        pairs = pairs.join(dense_pairs, ["a", "b"], "left_anti")
    symmetric_pairs = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    counts.append(
        symmetric_pairs.join(copy_counts.toDF("other", "n"), "other").select("id", "n")
    )
    totals = (
        reduce(DataFrame.union, counts).groupBy("id").agg(F.sum("n").alias("n_others"))
    )
    return with_component(totals, "id", connected_components(distinct))


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and scaled matrix for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, to_scaled_matrix(vectors.take(rows))


def _compute_sketches(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Return each vector's sign bits packed into 64-bit words, using projections independent of all passes."""
    hyperplanes = np.random.default_rng([seed, 0, 1]).standard_normal(
        (matrix.shape[1], _SKETCH_BITS)
    )
    return np.packbits(matrix @ hyperplanes > 0, axis=1).view("<u8")


def _compute_sign_codes(
    seed: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's sketch and, per pass, its projection sign bits packed into an order-preserving integer."""
    bit_weights = 1 << np.arange(_CODE_BITS)[::-1]
    for batch in batches:
        for rows, matrix in _group_by_dimension(batch["embedding"]):
            rngs = (
                np.random.default_rng([seed, pass_index])
                for pass_index in range(passes)
            )
            signs = (
                matrix @ rng.standard_normal((matrix.shape[1], _CODE_BITS)) > 0
                for rng in rngs
            )
            codes = np.column_stack([bits @ bit_weights for bits in signs])
            bounds = np.arange(len(rows) + 1)
            yield pa.record_batch(
                {
                    "size": np.full(len(rows), matrix.shape[1], np.int32),
                    "id": batch["id"].take(rows),
                    "sketch": to_binary_array(
                        _compute_sketches(matrix, seed).ravel(), bounds * _SKETCH_WORDS
                    ),
                    "codes": to_list_array(codes.ravel(), bounds * passes),
                }
            )


def _filter_candidates(
    search: ProjectionSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows of a sorted partition whose window contains a close sketch or crosses a partition boundary."""
    buffered = []
    carryover_mask = np.ones(search.window, bool)
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        if (n_ready := rows.num_rows - search.window) > 0:
            is_candidate = _has_close_sketch(rows["sketch"], search)
            is_candidate[: search.window] |= carryover_mask
            yield rows[:n_ready].filter(is_candidate[:n_ready])
            rows = rows[n_ready:]
            carryover_mask = is_candidate[n_ready:]
        buffered = [rows]
    yield from buffered


def _has_close_sketch(sketches: pa.Array, search: ProjectionSearch) -> np.ndarray:
    words = np.ascontiguousarray(
        flat_bytes(sketches)[0].view("<u8").reshape(-1, _SKETCH_WORDS).T
    )
    is_candidate = np.zeros(len(sketches), bool)
    for offset in range(1, search.window + 1):
        is_close = _are_sketches_close(words[:, offset:], words[:, :-offset], search)
        is_candidate[offset:] |= is_close
        is_candidate[:-offset] |= is_close
    return is_candidate


def _are_sketches_close(
    a: np.ndarray, b: np.ndarray, search: ProjectionSearch
) -> np.ndarray:
    """Check whether corresponding sketches in `a` and `b`, one per column, are within the maximum Hamming distance."""
    return np.bitwise_count(a ^ b).sum(axis=0, dtype=np.uint8) <= search.screen


def _find_matches_in_block(block: pa.Table, search: ProjectionSearch) -> pa.Table:
    block = block.sort_by("row_index")
    window = search.window
    collector = MatchCollector(block["id"].to_numpy(), search.dense_links)
    for rows, matrix in _group_by_dimension(block["embedding"]):
        positions = block["row_index"].to_numpy()[rows]
        words = _compute_sketches(matrix, search.seed).T
        for start in range(0, len(rows), window):
            is_match = (
                cosine_similarities(
                    matrix[start:][:window], matrix[start:][: 2 * window]
                )
                >= search.cosine
            )
            a, b = start + np.array(np.nonzero(np.triu(is_match, 1)))
            # Rows at partition boundaries bypass the prefilter. Reapply it so that links do not depend on partitioning.
            is_linked = (positions[b] - positions[a] <= window) & _are_sketches_close(
                words.take(a, 1), words.take(b, 1), search
            )
            collector.add(rows[a[is_linked]], rows[b[is_linked]])
    return collector.table()


def _find_candidates_in_tile(tile: pa.Table, search: ProjectionSearch) -> pa.Table:
    words = (
        flat_bytes(tile["sketch"].combine_chunks())[0]
        .view("<u8")
        .reshape(-1, _SKETCH_WORDS)
        .T.copy()
    )
    cluster_ids, (left, right) = tile["clump"].to_numpy(), get_tile_side_indices(tile)
    is_candidate = np.zeros(tile.num_rows, bool)
    for rows, other_rows in (
        [(left, right)]
        if np.array_equal(left, right)
        else [(left, right), (right, left)]
    ):
        for chunk in pieces(other_rows, _PREFILTER_ROWS):
            is_close = _are_sketches_close(
                words.take(chunk, 1)[:, :, None], words.take(rows, 1)[:, None], search
            )
            is_candidate[rows] = (
                is_close & (cluster_ids[chunk, None] != cluster_ids[rows])
            ).any(axis=0)
            rows = rows[~is_candidate[rows]]
    return tile.filter(is_candidate)


def _find_matches_in_tile(tile: pa.Table, search: ProjectionSearch) -> pa.Table:
    ids = tile["id"].to_numpy()
    cluster_ids = tile["clump"].to_numpy()
    collector = MatchCollector(ids, search.dense_links, is_dense=ids != cluster_ids)
    for left_rows, right_rows, is_match in iter_similarity_blocks(
        to_scaled_matrix(tile["embedding"]), *get_tile_side_indices(tile), search.cosine
    ):
        a, b = np.nonzero(
            is_match & (cluster_ids[left_rows, None] != cluster_ids[right_rows])
        )
        collector.add(left_rows[a], right_rows[b])
    return collector.table()
