"""Monitor running hyperparameter searches by streaming their prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearlab.operators.ranking import CONFIG_KEYS, leaderboard, top_configs
from nearlab.operators.tuning_logs import SEARCH_KEYS, search_scores
from nearlab.sources.store import Store
from nearlab.streaming.runner import start
from nearlab.streaming.tables import UpsertTable

SCORES = UpsertTable("scores", (*SEARCH_KEYS, *CONFIG_KEYS, "split_no"))
LEADERS = UpsertTable("leaders", tuple(SEARCH_KEYS))


def follow_searches(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the running F1 per config and split into `SCORES`, and each search's best config into `LEADERS`.

    Each micro-batch re-ranks only the searches whose scores it changed.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        updated_searches_df = (
            SCORES.write(store, updates_df, batch_id).select(*SEARCH_KEYS).distinct()
        )
        scores_df = SCORES.read(store).join(
            updated_searches_df, SEARCH_KEYS, "left_semi"
        )
        progress_df = scores_df.groupBy(*SEARCH_KEYS).agg(
            F.count_distinct(*CONFIG_KEYS).cast("int").alias("n_configs"),
            F.sum("n_scored").alias("n_scored"),
        )
        best_configs_df = top_configs(leaderboard(scores_df, SEARCH_KEYS), 1).select(
            *SEARCH_KEYS, *CONFIG_KEYS, "mean_f1"
        )
        LEADERS.write(store, progress_df.join(best_configs_df, SEARCH_KEYS), batch_id)

    return start(search_scores(log), store, write_batch, "update", every)
