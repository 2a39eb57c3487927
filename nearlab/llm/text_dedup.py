"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Signatures that share an index key form a bucket. Buckets with the same minimum document id, their centre, are merged
   into a candidate group. A pair that occurs in several groups is compared in the first of them.
3. Documents in large groups (`in_crowd`) are regrouped by their rarest shingles. This preserves every similar pair but
   separates pages that only share a template.
4. Each group is split into tiles of bounded size. Within a tile, signature distances select the documents whose full
   shingle sets are fetched, and only the links needed for connectivity are verified. Pairs are never expanded to rows.
5. At this point, a multi-tile group is mostly a single component. Only the documents outside that component are
   compared across tiles, so even a very large group of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearlab.llm.components import LINKS_SCHEMA, connected_components, with_component
from nearlab.llm.lookups import skew_join, materialize_lookup
from nearlab.llm.minhash import MinHash, hamming_distances
from nearlab.llm.rare_shingles import group_by_rare_shingles
from nearlab.llm.tasks import (
    lengths_to_bounds,
    flat_bytes,
    select_id_and_text,
    iter_chunks,
    run_bounds,
)
from nearlab.llm.tiles import apply_to_tiles, build_pair_tiles
from nearlab.llm.words import WordIndex, shingle_sets
from nearlab.operators.joins import join_group_summary, never_broadcast, salted_join
from nearlab.sources.scratch import checkpoint, materialize

TILE_DOCUMENTS = 1024

# Long documents take up one tile slot per this many shingles.
_SHINGLES_PER_SLOT = 1024
# A bucket is hot if it has at least _HOT_IN_SAMPLE documents in a 1-in-_SAMPLE_STEP sample.
_HOT_IN_SAMPLE, _SAMPLE_STEP = 16, 64
# Candidate groups with more documents than this are regrouped by rare shingles.
_SMALL_GROUP_DOCUMENTS = 32
# Maximum number of earlier groups tracked per document, used to skip pairs that an earlier group covers.
_MAX_EARLIER_CENTRES = 8
_SHINGLE_DTYPE = np.dtype("<i8")
_TILE_KEY = ("centre", "low", "high")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_documents: int = TILE_DOCUMENTS
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) by the Jaccard similarity of their word shingle sets.

    Words are split on ASCII whitespace, with A-Z lower-cased. For each input row, returns `doc_id`, `n_shingles`,
    `component_id` (the minimum id in its connected component) and `kept` (whether the two ids are equal). The threshold
    is inclusive. Every link is verified against the full sets, stored as 64-bit hashes; `MinHash.miss_chance` bounds
    the probability of missing a link.

    A text shorter than the shingle size is a single shingle. Null and blank texts have no shingles and are never
    linked. Rows with a null id are not linked either, and are kept with a null component. Rows with the same id count
    as one document: they share a component and can be linked through any of their texts. Texts are never truncated.
    Empty input yields empty output.
    """
    texts = select_id_and_text(docs)
    sketch_schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
    )
    sketches = checkpoint(
        texts.mapInArrow(partial(_compute_sketches, minhash), sketch_schema)
    )
    unique_sketches, exact_links = _deduplicate_shingle_sets(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )

    weight = F.least(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1)) / tile_documents,
        F.lit(1),
    )
    members = checkpoint(
        _with_sketches(
            _build_candidate_groups(unique_sketches, minhash), unique_sketches
        )
    )
    is_large = ((F.count("*") > _SMALL_GROUP_DOCUMENTS) | (F.sum(weight) > 1)).alias(
        "is_large"
    )
    large_groups = members.groupBy("centre").agg(is_large).filter("is_large")
    members = skew_join(members, large_groups, ["centre"], spread="doc_id", how="left")
    regroup_ids = materialize_lookup(
        members.filter("is_large")
        .select("doc_id", F.lit(True).alias("in_crowd"))
        .distinct()
    )
    small_group_members = (
        members.filter("is_large IS NULL")
        .join(regroup_ids, "doc_id", "left")
        .withColumn("slabs", F.lit(1))
    )

    candidates = checkpoint(
        _prefilter_by_signature(
            _build_single_bucket_tiles(small_group_members), minhash
        )
    )
    candidate_texts = _filter_by_ids(
        texts,
        candidates.select("doc_id").union(regroup_ids.select("doc_id")),
        "left_semi",
    )
    sets = checkpoint(
        candidate_texts.mapInArrow(
            partial(_serialize_shingle_sets, minhash), "doc_id bigint, shingles binary"
        )
    )
    links = exact_links.union(_confirm(candidates, sets, minhash))
    if not regroup_ids.isEmpty():
        links = links.union(
            _find_large_group_links(
                sets.join(regroup_ids, "doc_id", "left_semi"),
                unique_sketches,
                weight,
                minhash,
            )
        )
    components = connected_components(links)

    labelled = with_component(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), versions: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as kept, preserving all columns.

    `versions` (`doc_id`, `text`) optionally provides alternative texts of the same documents to match on as well.
    """
    texts = (
        select_id_and_text(docs)
        if versions is None
        else select_id_and_text(docs).union(select_id_and_text(versions))
    )
    return _filter_by_ids(
        docs,
        find_near_duplicates(texts, minhash).filter("NOT kept").select("doc_id"),
        "left_anti",
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_id`. Avoids shuffling the texts when `ids` is small enough to broadcast."""
    return docs.join(materialize_lookup(ids.distinct()), "doc_id", how).select(
        docs["*"]
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of the lowest-id document per shingle set, and links to that document from its duplicates."""
    min_max_ids = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    unique_sketches = checkpoint(
        sketches.groupBy("fingerprint", "n_shingles", "signature").agg(*min_max_ids)
    )
    duplicated = unique_sketches.filter("last > doc_id").select(
        "fingerprint", F.col("doc_id").alias("b")
    )
    fingerprints = sketches.select("fingerprint", F.col("doc_id").alias("a"))
    links = salted_join(
        fingerprints, duplicated, ["fingerprint"], spread="a", how="inner"
    )
    return unique_sketches.select("doc_id", "n_shingles", "signature"), links.select(
        "a", "b"
    )


def _build_candidate_groups(unique_sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (`centre`, `doc_id`) rows such that any two documents that share an index key also share a centre."""

    def explode_keys(sketches: DataFrame) -> DataFrame:
        return sketches.mapInArrow(
            partial(_explode_index_keys, minhash), "key bigint, doc_id bigint"
        )

    # Any member can be the centre. Hot buckets take theirs from a sample to avoid shuffling all their rows to one task.
    sample = explode_keys(
        unique_sketches.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_STEP)) == 0)
    )
    key_counts = sample.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("appointed")
    )
    hot_keys = key_counts.filter(F.col("n") >= _HOT_IN_SAMPLE).drop("n")
    bucket = F.when(F.col("appointed").isNull(), F.col("key")).otherwise(
        F.xxhash64("key", "doc_id")
    )
    return (
        skew_join(
            explode_keys(unique_sketches),
            hot_keys,
            ["key"],
            spread="doc_id",
            how="left",
        )
        .select(bucket.alias("bucket"), "doc_id", "appointed")
        .withColumn(
            "centre",
            F.coalesce("appointed", F.min("doc_id").over(Window.partitionBy("bucket"))),
        )
        .filter("doc_id != centre")
        .select("centre", F.explode(F.array("doc_id", "centre")).alias("doc_id"))
        .distinct()
    )


def _with_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add each member's sketch and `earlier`, a capped list of the centres of earlier groups it also belongs to."""
    centres = members.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("centre")).alias("centres")
    )
    joined = centres.withColumn(
        "earlier", F.slice("centres", 1, _MAX_EARLIER_CENTRES)
    ).join(sketches, "doc_id")
    exploded = joined.select(
        *sketches.columns, "earlier", F.posexplode("centres").alias("place", "centre")
    )
    return exploded.withColumn(
        "earlier", F.slice("earlier", 1, "place").cast("array<bigint>")
    ).drop("place")


def _find_large_group_links(
    sets: DataFrame, unique_sketches: DataFrame, weight: Column, minhash: MinHash
) -> DataFrame:
    """Regroup the documents in `sets` by rare shingles and return links that connect the similar ones."""
    shingles = sets.mapInArrow(
        _explode_shingles, "doc_id bigint, version bigint, size bigint, shingle bigint"
    )
    members = _with_sketches(
        group_by_rare_shingles(shingles, minhash.similarity_pct), unique_sketches
    )
    members = checkpoint(members.withColumn("in_crowd", F.lit(False)))
    large_groups = materialize(
        members.groupBy("centre")
        .agg(F.ceil(F.sum(weight)).alias("slabs"))
        .filter("slabs > 1")
    )
    members = join_group_summary(members, large_groups, ["centre"])
    links = _confirm(
        _prefilter_by_signature(_build_single_bucket_tiles(members), minhash),
        sets,
        minhash,
    )
    if large_groups.isEmpty():
        return links

    components = connected_components(links)
    members = checkpoint(
        with_component(members.filter("slabs IS NOT NULL"), "doc_id", components)
    )
    sizes = members.groupBy("centre", "component_id").count()
    largest = sizes.groupBy("centre").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
    )
    with_largest = join_group_summary(members, materialize(largest), ["centre"])
    tiles = build_pair_tiles(
        with_largest,
        "centre",
        "doc_id",
        F.col("component_id") == F.col("largest"),
        weight,
    )
    return _confirm(_prefilter_by_signature(tiles, minhash), sets, minhash).union(
        components
    )


def _build_single_bucket_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into `slabs` tiles (default 1), replicating the centre to each to connect them."""
    n_buckets = F.coalesce("slabs", F.lit(1))
    own_bucket = F.array(F.pmod(F.xxhash64("centre", "doc_id"), n_buckets))
    buckets = F.when(
        F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), n_buckets - 1)
    ).otherwise(own_bucket)
    bucketed = members.withColumn("slab", F.explode(buckets))
    return bucketed.withColumns(
        {"low": F.col("slab"), "high": F.col("slab"), "component_id": F.col("doc_id")}
    )


def _prefilter_by_signature(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep rows whose signature is close to that of a document from another component in the same tile."""

    def filter_candidates(batch: pa.Table) -> pa.Table:
        return batch.filter(
            (_pending_pair_distances(batch, minhash) <= minhash.screen).any(axis=1)
        )

    projected = tiles.select(
        *_TILE_KEY, "slab", "doc_id", "component_id", "signature", "earlier", "in_crowd"
    )
    return apply_to_tiles(
        projected, _TILE_KEY, filter_candidates, projected.schema.toNullable()
    )


def _confirm(candidates: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidates against their full shingle sets and return a spanning forest of similarity links per tile."""
    distinct_sets = never_broadcast(sets.repartition("doc_id").distinct())
    return apply_to_tiles(
        candidates.join(distinct_sets, "doc_id"),
        _TILE_KEY,
        partial(_spanning_links, minhash=minhash),
        LINKS_SCHEMA,
    )


def _compute_shingle_sets(batch: pa.RecordBatch, minhash: MinHash) -> list[np.ndarray]:
    return shingle_sets(
        WordIndex.of(pc.ascii_lower(batch["text"])), minhash.shingle_words
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        sets = _compute_shingle_sets(batch, minhash)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "signature": [
                    minhash.signature(shingles).tobytes() for shingles in sets
                ],
            }
        )


def _serialize_shingle_sets(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        blobs = [
            shingles.tobytes() for shingles in _compute_shingle_sets(batch, minhash)
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": blobs}).filter(
            [bool(blob) for blob in blobs]
        )


def _explode_index_keys(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "signature"):
        keys = minhash.index_keys(minhash.unpack(batch["signature"].to_pylist()))
        yield pa.record_batch(
            {
                "key": keys.ravel(),
                "doc_id": batch["doc_id"].to_numpy().repeat(keys.shape[1]),
            }
        )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "shingles"):
        shingles, sizes = _deserialize_shingle_sets(batch["shingles"])
        versions = np.add.reduceat(shingles, lengths_to_bounds(sizes)[:-1])
        per_set = {
            "doc_id": batch["doc_id"].to_numpy(),
            "version": versions,
            "size": sizes,
        }
        yield pa.record_batch(
            {
                **{name: values.repeat(sizes) for name, values in per_set.items()},
                "shingle": shingles,
            }
        )


def _deserialize_shingle_sets(serialized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of the serialized sets, and the size of each set."""
    data, bounds = flat_bytes(serialized)
    return data.view(_SHINGLE_DTYPE), np.diff(bounds) // _SHINGLE_DTYPE.itemsize


def _pending_pair_distances(tiles: pa.Table, minhash: MinHash) -> np.ndarray:
    """Return the pairwise Hamming distances between signatures.

    Pairs that are already connected or out of scope for their tile get a distance above `minhash.screen`.
    """
    centre, low, high, bucket, component = (
        tiles[name].to_numpy() for name in (*_TILE_KEY, "slab", "component_id")
    )
    in_large_group = tiles["in_crowd"].fill_null(False).to_numpy()
    earlier = tiles["earlier"].combine_chunks()
    excluded = (
        (centre[:, None] != centre) | (low[:, None] != low) | (high[:, None] != high)
    )
    excluded |= ((bucket[:, None] == bucket) & (low != high)) | (
        component[:, None] == component
    )
    excluded |= in_large_group[:, None] & in_large_group
    earlier_centres = earlier.flatten().to_numpy()
    rows = pc.list_parent_indices(earlier).to_numpy()[np.argsort(earlier_centres)]
    for start, stop in pairwise(run_bounds(np.sort(earlier_centres))):
        excluded[rows[start:stop, None], rows[start:stop]] = True
    return np.where(
        excluded,
        minhash.screen + 1,
        hamming_distances(minhash.unpack(tiles["signature"].to_pylist())),
    )


def _spanning_links(tiles: pa.Table, minhash: MinHash) -> pa.Table:
    # Sort centres last so the reverse loop visits them first: most members of a large group match their centre.
    tiles = tiles.take(
        np.argsort(
            tiles["doc_id"].to_numpy() == tiles["centre"].to_numpy(), kind="stable"
        )
    )
    distances = _pending_pair_distances(tiles, minhash)
    shingles, sizes = _deserialize_shingle_sets(tiles["shingles"].combine_chunks())
    encoded = pa.array(shingles).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), bool)

    def filter_similar(i: int, others: np.ndarray) -> np.ndarray:
        shingle_mask[sets[i]] = True
        is_shared = shingle_mask[np.concatenate([sets[j] for j in others])]
        shingle_mask[sets[i]] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_bounds(sizes[others])[:-1], dtype=np.int64
        )
        return others[
            100 * n_shared
            >= minhash.similarity_pct * (sizes[i] + sizes[others] - n_shared)
        ]

    component = tiles["component_id"].to_numpy().copy()
    links = []
    for i, row in reversed(list(enumerate(distances))):
        candidates = np.flatnonzero(row[:i] <= minhash.screen)
        # Try the nearest candidate first: it usually links the document to its cluster, so the rest can be skipped.
        pending = candidates[np.argsort(row[candidates], kind="stable")]
        batch_size = 1
        while len(pending := pending[component[pending] != component[i]]):
            for j in filter_similar(i, pending[:batch_size]):
                if component[j] != component[i]:
                    links.append((i, j))
                    component[component == component[j]] = component[i]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
    a, b = tiles["doc_id"].to_numpy()[np.array(links, int).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})
