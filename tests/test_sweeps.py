import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from nearlab.operators.neighbours import blocks, sweeps
from nearlab.operators.neighbours.blocks import Block, Matches, group_indices_by_code
from nearlab.operators.neighbours.cells import Cells
from nearlab.operators.neighbours.index import LoadedBlock
from tests.test_neighbours import COORDINATES, brute_force, generate_clustered_vectors


def to_neighbour_lists(
    matches: Matches, n_queries: int
) -> list[list[tuple[float, int]]]:
    return [
        [(neighbour["distance"], neighbour["id"]) for neighbour in neighbours]
        for neighbours in matches.to_arrow(n_queries).to_pylist()
    ]


def assert_sweep_is_exact(
    vectors: np.ndarray, queries: np.ndarray, k: int, p: int
) -> None:
    expected = [
        brute_force(query, vectors, range(len(vectors)), k, p) for query in queries
    ]
    block = Block(
        vectors,
        np.arange(len(vectors)),
        np.zeros(len(vectors), np.int32),
        np.ones(len(vectors), int),
    )
    query_batches = np.split(np.arange(len(queries)), [1])
    for radius in (
        np.array([neighbours[-1][0] for neighbours in expected]),
        np.full(len(queries), np.inf),
    ):
        assert (
            to_neighbour_lists(
                block.within(queries, query_batches, k, p, radius), len(queries)
            )
            == expected
        )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    arrays(float, st.tuples(st.integers(1, 40), st.just(3)), elements=COORDINATES),
    arrays(float, (4, 3), elements=COORDINATES),
    st.integers(1, 6),
    st.sampled_from([1, 2]),
)
def test_bounds_never_prune_rows_exactly_at_radius(vectors, queries, k, p):
    assert_sweep_is_exact(vectors, queries, k, p)


@pytest.mark.parametrize("p", [1, 2])
@pytest.mark.parametrize(
    ("outlier", "scale"), [(1.0, 1.0), (1e9, 1.0), (1.0, 1e-170), (1.0, 1e100)]
)
def test_sweep_is_exact_across_multiple_tiles_and_chunks(
    monkeypatch, p, outlier, scale
):
    monkeypatch.setattr(sweeps, "_HELD_PAIRS", 500)
    monkeypatch.setattr(blocks, "_UNSORTED_PAIRS", 500)
    rng = np.random.default_rng(p)
    vectors = generate_clustered_vectors(rng, 1301).round(1) * scale
    queries = generate_clustered_vectors(rng, 110).round(1) * scale
    vectors[5] *= outlier
    queries[7] *= outlier
    assert_sweep_is_exact(vectors, queries, 9, p)


@pytest.mark.parametrize("p", [1, 2])
def test_computes_few_distances_even_when_most_cells_are_within_radius(monkeypatch, p):
    rng, pair_counts = np.random.default_rng(3), []
    vectors = rng.normal(size=(8000, 12))
    queries = rng.normal(size=(2500, 12))
    cells = Cells.fit(vectors[:2048], len(vectors))
    cell_records = [
        {
            "cell": cell,
            "centre": cells.centres[cell].tobytes(),
            "probes": cells.probes,
            "vectors": vectors[ids].tobytes(),
            "ids": ids.tobytes(),
            **dict.fromkeys(["labels", "draws"], np.ones(len(ids), np.int32).tobytes()),
        }
        for cell, ids in enumerate(
            group_indices_by_code(cells.home(vectors), len(cells))
        )
    ]

    def spy_shortlist(block, prefilter, codes, *args, original=Block._shortlist):
        pair_counts.append(len(codes) * len(block.ids))
        return original(block, prefilter, codes, *args)

    def spy_distances(
        block, query_vectors, query_indices, *args, original=Block._distances
    ):
        pair_counts.append(len(query_indices))
        return original(block, query_vectors, query_indices, *args)

    monkeypatch.setattr(Block, "_shortlist", spy_shortlist)
    monkeypatch.setattr(Block, "_distances", spy_distances)
    matches = LoadedBlock(pa.Table.from_pylist(cell_records)).nearest(
        queries, 5, p, np.full(len(queries), np.inf)
    )
    expected = [
        brute_force(query, vectors, range(len(vectors)), 5, p)
        for query in queries[::50]
    ]
    assert to_neighbour_lists(matches, len(queries))[::50] == expected
    assert cells.within_reach(queries, matches.radius(len(queries), 5), p).mean() > 0.5
    assert sum(pair_counts) < 0.05 * len(queries) * len(vectors)


@pytest.mark.parametrize(
    ("n_rows", "n_queries"), [(1, 1), (64, 64), (65, 129), (4200, 70)]
)
def test_tiles_yield_each_pair_once_and_exclude_padding(monkeypatch, n_rows, n_queries):
    monkeypatch.setattr(sweeps, "_HELD_PAIRS", 100_000)
    rng = np.random.default_rng(5)
    terms, weights = (
        rng.integers(-3, 4, (n, 5)).astype(np.float32) for n in (n_rows, n_queries)
    )
    tiles = (
        sweeps._to_tiles(matrix, np.arange(len(matrix))) for matrix in (terms, weights)
    )
    pairs = np.hstack(
        list(sweeps._not_positive(*tiles, np.full(n_queries, n_rows)))
        or [np.empty((2, 0))]
    )
    assert sorted(pairs.T.tolist()) == np.argwhere(weights @ terms.T <= 0).tolist()


@pytest.mark.parametrize("p", [1, 2])
def test_nearest_cells_tighten_search_radius_for_remaining_cells(monkeypatch, p):
    rng, radii = np.random.default_rng(3), []
    vectors = rng.normal(size=(4000, 12))
    queries = rng.normal(0.3, 0.1, (20, 12))
    cells = Cells.fit(vectors[:2048], len(vectors))
    cell_records = [
        {
            "cell": cell,
            "centre": cells.centres[cell].tobytes(),
            "probes": cells.probes,
            "ids": ids.tobytes(),
        }
        | {"vectors": vectors[ids].tobytes()}
        | dict.fromkeys(["labels", "draws"], np.ones(len(ids), np.int32).tobytes())
        for cell, ids in enumerate(
            group_indices_by_code(cells.home(vectors), len(cells))
        )
    ]

    def spy_within(
        block, query_vectors, query_batches, k, p, radius, original=Block.within
    ):
        radii.append(radius.copy())
        return original(block, query_vectors, query_batches, k, p, radius)

    monkeypatch.setattr(Block, "within", spy_within)
    matches = LoadedBlock(pa.Table.from_pylist(cell_records)).nearest(
        queries, 20, p, np.full(len(queries), np.inf)
    )
    assert to_neighbour_lists(matches, len(queries)) == [
        brute_force(query, vectors, range(4000), 20, p) for query in queries
    ]
    assert (radii[len(radii) // 2] < radii[0]).all()
