import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from nearlab.llm.components import LINKS_SCHEMA, connected_components
from nearlab.llm.tiles import build_pair_tiles
from tests.compare import collect_sorted_rows
from tests.llm.corpus import brute_force_components


@pytest.mark.parametrize("links_per_task", [300, 100_000])
def test_components_match_brute_force_on_path_star_and_random_graphs(
    spark, links_per_task
):
    rng = random.Random(0)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((2000, leaf) for leaf in range(2001, 2300)),
        *((3300, leaf) for leaf in range(3000, 3300)),
        *((rng.randrange(-900, -300), rng.randrange(-900, -300)) for _ in range(400)),
        (5000, 5000),
        (2**62, -(2**62)),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:50], (None, 7)], LINKS_SCHEMA),
        links_per_task,
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(spark.createDataFrame([], LINKS_SCHEMA)).isEmpty()


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    members_df = spark.range(260).withColumn("group", (F.col("id") >= 200).cast("int"))
    tiled_df = build_pair_tiles(
        members_df, "group", "id", F.col("id") >= 50, F.lit(1 / 20)
    )
    tiles = defaultdict(list)
    for row in tiled_df.collect():
        tiles[row.group, row.low, row.high].append(row)
    pair_counts = Counter(
        tuple(sorted((a.id, b.id)))
        for (_, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if low == high or a.slab != b.slab
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(200), 2) if pair[0] < 50
    )
    assert max(map(len, tiles.values())) < 70
