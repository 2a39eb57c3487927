"""Regroup an oversized bucket of documents by prefix filtering on rare shingles, without missing any similar pair.

Pages that share a template also share index keys, although few are near duplicates. Shingles are sorted by ascending
document frequency. The suffix length (`rest`) at the first shingle two documents share is an upper bound on their
overlap. Similar documents need a long suffix, so they must share a shingle in their prefixes of rarest shingles.
Template shingles sort last, so they only group documents that consist almost entirely of the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearlab.llm.lookups import skew_join
from nearlab.sources.scratch import checkpoint

# Shingles at or below this document frequency are treated as equally rare and omitted from the counts table.
_RARE_THRESHOLD = 8


def group_by_rare_shingles(shingles: DataFrame, similarity_pct: int) -> DataFrame:
    """Return (`centre`, `doc_id`) rows such that any two documents with similar shingle sets share a `centre`.

    `shingles` has one row per `shingle` in each set, with the `doc_id`, the set's `size`, and a `version` that
    distinguishes sets with the same id.
    """
    counts = (
        shingles.groupBy("shingle").count().filter(F.col("count") > _RARE_THRESHOLD)
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    size, suffix_length = F.col("size"), F.col("rest")
    prefixes = checkpoint(
        skew_join(shingles, counts, ["shingle"], spread="doc_id", how="left")
        .select(
            "shingle",
            "doc_id",
            size,
            (size + 1 - F.row_number().over(frequency_window)).alias("rest"),
        )
        .filter(100 * suffix_length >= similarity_pct * size)
    )

    # Two sets are similar if (100 + pct) * overlap >= pct * (sum of sizes). The suffix of the smaller set (`host`) must
    # meet this bound against a set of equal size. The larger set's suffix must meet it against the smallest `host`.
    can_host = (100 + similarity_pct) * suffix_length >= similarity_pct * 2 * size
    min_host = F.min(
        F.when(
            can_host, F.struct(size.alias("host_size"), F.col("doc_id").alias("centre"))
        )
    ).alias("host")
    buckets = (
        prefixes.groupBy("shingle")
        .agg(min_host, F.count("*").alias("n"))
        .filter("n > 1 AND host IS NOT NULL")
    )
    return (
        skew_join(
            prefixes,
            buckets.select("shingle", "host.*"),
            ["shingle"],
            spread="doc_id",
            how="inner",
        )
        .filter(
            (100 + similarity_pct) * suffix_length
            >= similarity_pct * (size + F.col("host_size"))
        )
        .filter("doc_id != centre AND size >= host_size")
        .select("centre", F.explode(F.array("doc_id", "centre")).alias("doc_id"))
        .distinct()
    )
