"""Tests for sequence packing: solver results against known optima, and pack/unpack round trips."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadledger.llm import packing, queries
from roadledger.llm.configurations import (
    solve_bounded_knapsack,
    plan_sequences,
    round_solution,
)
from roadledger.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows
from tests.llm.samples import frame

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_LEVEL_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_gapless_sequences(assigned_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        rows_of(assigned_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    for slots in sequences.values():
        offsets, lengths = zip(*slots)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_knapsack_solver_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths, prices, max_counts = (
            rng.integers(1, 31, 4),
            rng.random(4),
            rng.integers(1, 6, 4),
        )
        feasible = [
            c for c in product(*(range(n + 1) for n in max_counts)) if lengths @ c <= 30
        ]
        solution = solve_bounded_knapsack(lengths, prices, max_counts, 30)
        assert tuple(solution) in feasible
        assert prices @ solution == pytest.approx(
            max(prices @ candidate for candidate in feasible)
        )


@pytest.mark.parametrize("pieces", [0, 1, 30, 1000, 10**12])
def test_plan_uses_every_piece_exactly_once(pieces):
    histogram = np.random.default_rng(0).multinomial(
        pieces, [0, *[1 / 60] * 60, *[0] * 40]
    )
    plan = plan_sequences(histogram)
    used_counts = np.zeros_like(histogram)
    for configuration, n_sequences in plan.items():
        assert sum(length * count for length, count in configuration) <= 100
        for length, count in configuration:
            used_counts[length] += count * n_sequences
    assert (used_counts == histogram).all()
    assert plan.total() <= 1.005 * (histogram @ np.arange(101)) / 100 + 1


def test_linear_program_beats_best_fit_decreasing_on_its_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert round_solution(Counter(), histogram).total() == 11_000
    assert plan_sequences(histogram).total() == 9000


def test_solver_approaches_optimum_when_only_triples_save_space():
    histogram = np.zeros(257, np.int64)
    histogram[64:128] = 1000
    # At best, pieces of up to 106 tokens pack three per sequence and the rest two per sequence.
    optimum = 1000 * (43 / 3 + 21 / 2)
    assert round_solution(Counter(), histogram).total() > 1.06 * optimum
    assert plan_sequences(histogram).total() < 1.01 * optimum


def test_sample_corpus_packs_with_minimal_padding(spark, medium_dir):
    assigned_df = queries.packing_plan(spark, medium_dir)
    pieces = list(
        expected_pieces(
            fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents"), 4096
        )
    )
    assert_rows_equal(
        assigned_df.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    assert (
        count_gapless_sequences(assigned_df, 4096)
        <= math.ceil(sum(p[3] for p in pieces) / 4096) + 1
    )


def test_edge_case_rows_round_trip_through_packing(unruly, unruly_rows, tiny_slices):
    assigned_df = packing.assign_sequences(
        packing.tokenize_and_split(
            unruly, resolve_tokenizer_path(WORD_LEVEL_TOKENIZER), 1, 256
        ),
        256,
    )
    pieces = list(expected_pieces(unruly_rows, 256))
    assert_rows_equal(assigned_df.drop("sequence_id", "offset"), pieces)
    count_gapless_sequences(assigned_df, 256)
    unpacked = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in rows_of(
            packing.assemble_sequences(assigned_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 256])
    ]
    assert_rows_equal(unpacked, [(piece[0], piece[4]) for piece in pieces])


@pytest.mark.parametrize("length", [None, 0, 4097])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 4096"):
        packing.assign_sequences(
            frame(spark, [(1, 0, length)], "doc_id long, piece int, length long")
        )
