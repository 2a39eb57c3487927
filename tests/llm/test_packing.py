import math
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearlab.llm.packing import (
    tokenize_into_pieces,
    find_best_subset_sum,
    assemble_sequences,
    pack_minimum_slack,
    pack_pieces,
)
from nearlab.llm.tokenizer import vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    documents,
    reference_token_ids,
    pack_token_ids,
    generate_prose,
    with_conflicting_columns,
)


def count_sequences(placements, capacity: int) -> int:
    """Count the sequences in (sequence, offset, length) rows, asserting each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_subset_sum_matches_brute_force(lengths, capacity):
    pending_by_length = {
        length: [0] * count for length, count in Counter(lengths).items()
    }
    selected = find_best_subset_sum(
        sorted(pending_by_length), pending_by_length, capacity
    )
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_uses_fewer_sequences_than_best_fit_decreasing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert best_fit_decreasing(lengths, 10) == 3
    assert count_sequences(zip(*pack_minimum_slack(lengths, 10), lengths), 10) == 2


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_minimum_slack([3, length], 10)


def test_pools_add_at_most_one_sequence_each_and_avoid_skew_on_duplicate_rows(spark):
    rng = random.Random(0)
    lengths = [
        min(2048, math.ceil(rng.lognormvariate(6, 1.2))) for _ in range(6000)
    ] + [300] * 3000
    pieces = with_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "n long")
    )
    placements = collect_sorted_rows(
        pack_pieces(pieces.withColumn("length", pieces.n), pool_pieces=3000),
        "sequence_id",
        "offset",
        "n",
    )
    assert Counter(length for _, _, length in placements) == Counter(lengths)
    assert count_sequences(placements, 2048) <= sum(lengths) / 2048 + 3
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _, _ in placements).values())
        < 3300
    )


def test_packed_sequences_preserve_all_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 62,
        "a " * 63,
        "a " * 64,
        generate_prose(1, 20_000),
        *(generate_prose(i, i) for i in range(40)),
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    packed = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), vocabulary_path(WORD_VOCABULARY), 0, 64
        ),
        64,
        300,
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            pack_token_ids(ids[start : start + 64]),
        )
        for doc_id, ids in (
            (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    ]
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids")
        == expected
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert count_sequences(
        collect_sorted_rows(packed, "sequence_id", "offset", "length"), 64
    ) == len(sequences)
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and len(sequence.ids) == 4 * sequence.n_tokens
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), vocabulary_path(WORD_VOCABULARY), 0
            )
        )
    ).isEmpty()


def test_equal_length_pieces_are_packed_in_reverse_input_order(spark):
    pieces = spark.createDataFrame(
        [(i, 5) for i in range(4)], "piece int, length long"
    ).coalesce(1)
    assert collect_sorted_rows(
        pack_pieces(pieces, capacity=10), "sequence_id", "offset", "piece"
    ) == [
        (0, 0, 3),
        (0, 5, 2),
        (1, 0, 1),
        (1, 5, 0),
    ]
