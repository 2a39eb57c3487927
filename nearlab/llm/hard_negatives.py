"""Hard negative mining for contrastive training: find vectors of another class that score almost as high as a positive.

Anchors and candidate rows are hashed into blocks of bounded size, and each pair of blocks (a tile) is scored exactly.
The first pass finds each anchor's positives, whose scores define the score windows that the second pass searches for
negatives. Each tile emits only its top N per window, so large classes and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearlab.llm.residues import exact_inner_products
from nearlab.operators.joins import first_per_key, never_broadcast
from nearlab.sources.scratch import checkpoint

_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "window_id", "id", "score"], pa.int64())
)
_MAX_SCORE = 2**63 - 1
_MAX_COMPONENT = float(np.finfo(np.float32).max)
# Approximate memory used by a row in addition to its vector, measured in vector components.
_ROW_OVERHEAD = 8
_ANCHORS_AT_ONCE = 256
_FEWEST_ROWS_AT_ONCE = 32
_MOST_ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each component x is quantized to floor(`scale` * x), and a score is the inner product of two quantized vectors.
    An anchor gets up to `positives` positives, each with up to `negatives` negatives that score from `low_pct` to
    `high_pct` percent of its score. `block_numbers` is the approximate number of values per block and does not affect
    the result.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    low_pct: int = 80
    high_pct: int = 100
    block_numbers: int = 2**23

    def __post_init__(self) -> None:
        if min(self.scale, self.positives, self.negatives, self.block_numbers) < 1:
            raise ValueError(
                "the scale, the counts and the block size must be positive"
            )
        if not 0 <= self.low_pct <= self.high_pct <= 100:
            raise ValueError("the window must lie within 0 and 100 percent")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine hard negatives by exact search for the rows of `vectors` (`vec_id`, `embedding`, `label`) matching `is_anchor`.

    Candidates are ranked by descending score, with ties broken by the smaller id. Positives are the top other rows with
    the anchor's label, and their negatives are the top rows with any other label in the inclusive score window. Returns
    `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`. A positive
    without negatives produces no row; if its score is below 0, its window is empty unless both bounds are equal.

    Rows are ignored if their id, label or vector is null, or if a component is null or not finite in single precision.
    Rows are deduplicated by id, keeping the greatest label and vector. Vectors of different dimensions are not
    compared, and pairs whose score overflows 64 bits are skipped. The result is empty if there are no rows or anchors.
    """
    valid_df = checkpoint(_select_valid_rows(vectors, is_anchor))
    row_size = F.size("embedding") + _ROW_OVERHEAD
    totals = valid_df.agg(
        F.sum(F.when(F.col("is_anchor"), row_size)), F.sum(row_size)
    ).first()
    n_anchor_blocks, n_row_blocks = (
        math.ceil((total or 1) / config.block_numbers) for total in totals
    )
    n_row_blocks = max(
        n_row_blocks,
        valid_df.sparkSession.sparkContext.defaultParallelism // n_anchor_blocks,
    )

    def search(anchors: DataFrame, same_label: bool, n: int) -> DataFrame:
        tiled_anchors = _replicate_to_tiles(
            anchors, "anchor_block", n_anchor_blocks, "row_block", n_row_blocks
        )
        tiled_rows = _replicate_to_tiles(
            valid_df, "row_block", n_row_blocks, "anchor_block", n_anchor_blocks
        )
        tiles = tiled_anchors.groupBy("anchor_block", "row_block").cogroup(
            tiled_rows.groupBy("anchor_block", "row_block")
        )
        schema = ", ".join(f"{name} bigint" for name in _SEARCH_RESULT_SCHEMA.names)
        return tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, same_label, n, config.scale),
            schema,
        )

    anchors = valid_df.filter("is_anchor")
    rank_order = [F.desc("score"), "id"]
    unbounded_windows = F.array(
        _score_window(F.col("id"), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE))
    )
    matches = search(
        anchors.withColumn("windows", unbounded_windows),
        same_label=True,
        n=config.positives,
    )
    positives = checkpoint(
        first_per_key(matches, ["anchor_id"], rank_order, config.positives)
    )
    score = F.col("score")
    low = -_floor_percent(-score, config.low_pct)
    high = _floor_percent(score, config.high_pct)
    windows = (
        positives.groupBy("anchor_id")
        .agg(F.collect_list(_score_window(F.col("id"), low, high)))
        .toDF("id", "windows")
    )

    matches = search(
        anchors.join(never_broadcast(windows), "id"),
        same_label=False,
        n=config.negatives,
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window_id").orderBy(*rank_order)
    )
    negatives = matches.select("anchor_id", "window_id", rank, "id", "score")
    negatives = negatives.toDF(
        "anchor_id", "positive_id", "rank", "negative_id", "negative_score"
    )
    positive_scores = positives.select("anchor_id", "id", "score").toDF(
        "anchor_id", "positive_id", "positive_score"
    )
    return (
        negatives.filter(F.col("rank") <= config.negatives)
        .join(positive_scores, ["anchor_id", "positive_id"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def _select_valid_rows(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    row = F.struct("label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor"))
    is_finite = F.forall("embedding", lambda x: F.abs(x) <= _MAX_COMPONENT)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    keyed_df = valid_df.select(
        F.col("vec_id").cast("long").alias("id"), row.alias("row")
    )
    return keyed_df.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block (`block_col`) and replicate it for every block of the other side (`other_block_col`)."""
    # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references.
    aliased_df = df.select(
        *(F.col(name).alias(name) for name in df.columns if name != "is_anchor")
    )
    blocks = aliased_df.withColumn(
        block_col,
        F.pmod(F.xxhash64("id", F.lit(block_col)), F.lit(n_blocks)).cast("int"),
    )
    tiles = blocks.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )
    # Tiles are CPU-bound, so base the partition count on the number of tiles rather than their size in bytes.
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(
        min(2 * n_blocks * n_other_blocks, max_partitions), "anchor_block", "row_block"
    )


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.struct(window_id.alias("id"), low.alias("low"), high.alias("high"))


def _floor_percent(score: Column, pct: int) -> Column:
    numerator = score.cast("decimal(19, 0)") * pct
    return F.call_function("div", numerator - F.pmod(numerator, F.lit(100)), F.lit(100))


def _search_tile(
    anchors: pa.Table, rows: pa.Table, same_label: bool, n: int, scale: int
) -> pa.Table:
    """Return the top `n` other rows in each anchor's `windows`, with its label if `same_label` or else a different one."""
    results = [_SEARCH_RESULT_SCHEMA.empty_table()]
    sides = (anchors.sort_by("label"), rows.sort_by("id"))
    for dim in pc.unique(pc.list_value_length(anchors["embedding"])):
        dim_anchors, dim_rows = (
            side.filter(pc.equal(pc.list_value_length(side["embedding"]), dim))
            for side in sides
        )
        for start in range(0, dim_anchors.num_rows, _ANCHORS_AT_ONCE):
            batch = dim_anchors[start : start + _ANCHORS_AT_ONCE]
            candidates = (
                dim_rows.filter(pc.is_in(dim_rows["label"], pc.unique(batch["label"])))
                if same_label
                else dim_rows
            )
            results.append(_top_n_in_windows(batch, candidates, same_label, n, scale))
    return pa.concat_tables(results)


def _top_n_in_windows(
    anchors: pa.Table, rows: pa.Table, same_label: bool, n: int, scale: int
) -> pa.Table:
    """Score the rows against a batch of anchors in id order, keeping the top `n` per window.

    Once a window has `n` rows, its lower bound rises to the n-th best score, so few later rows need to be sorted.
    """
    n_windows = pc.list_value_length(anchors["windows"]).to_numpy()
    window_mask = np.arange(n_windows.max()) < n_windows[:, None]
    window_ids, low, high = (
        np.full(window_mask.shape, fill_value) for fill_value in (0, 1, 0)
    )
    window_ids[window_mask], low[window_mask], high[window_mask] = (
        pc.list_flatten(anchors["windows"]).combine_chunks().flatten()
    )
    labels = pc.unique(anchors["label"])
    anchor_ids = anchors["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    anchor_codes, row_codes = (
        pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )

    anchor_matrix = _quantize_vectors(anchors, scale)
    thresholds = low - 1
    top = np.zeros((3, 0), np.int64)
    start = 0
    while start < rows.num_rows:
        stop = start + min(max(start, _FEWEST_ROWS_AT_ONCE), _MOST_ROWS_AT_ONCE)
        scores = exact_inner_products(
            anchor_matrix, _quantize_vectors(rows[start:stop], scale)
        )
        is_eligible = (
            (anchor_codes[:, None] == row_codes[start:stop]) == same_label
        ) & (anchor_ids[:, None] != row_ids[start:stop])
        is_match = (
            is_eligible[:, None]
            & (scores[:, None] > thresholds[..., None])
            & (scores[:, None] <= high[..., None])
        )
        window_idx, row_idx = np.divmod(np.flatnonzero(is_match), is_match.shape[2])
        top = np.hstack(
            [
                top,
                [
                    window_idx,
                    scores[window_idx // is_match.shape[1], row_idx].astype(np.int64),
                    start + row_idx,
                ],
            ]
        )
        top = top[:, np.lexsort((top[2], -top[1], top[0]))]
        rank = np.arange(top.shape[1]) - top[0].searchsorted(top[0]) + 1
        thresholds.flat[top[0, rank == n]] = top[1, rank == n]
        top, start = top[:, rank <= n], stop
    window_idx, score, row_idx = top
    return pa.table(
        [
            anchors["id"].take(window_idx // low.shape[1]),
            window_ids.flat[window_idx],
            rows["id"].take(row_idx),
            score,
        ],
        _SEARCH_RESULT_SCHEMA,
    )


def _quantize_vectors(rows: pa.Table, scale: int) -> np.ndarray:
    components = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
    return np.floor(components * scale).reshape(
        rows.num_rows, len(components) // rows.num_rows
    )
