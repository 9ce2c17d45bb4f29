"""Test that a topic model refresh preserves topic IDs and can be rerun after an interruption."""

import random
from itertools import permutations

import numpy as np
import pytest
from starsift.topics.matching import solve_linear_assignment
from tests.awkward_tables import write_table

HEADER = ["Id", "ProductId", "Score", "Text"]


def make_themed_reviews(batch, vocab_size):
    """Generate synthetic reviews for two themes with disjoint vocabularies of `vocab_size` words."""
    rng = random.Random(batch)
    products = [
        (theme, f"{theme}-{batch}-{n}") for theme in ("tea", "dog") for n in range(12)
    ]
    return [
        (
            review_id,
            product_id,
            5,
            " ".join(f"{theme}{rng.randrange(vocab_size)}" for _ in range(40)),
        )
        for review_id, (theme, product_id) in enumerate(products)
    ]


def total_gain(gains, assignment):
    return gains[range(len(gains)), assignment].sum()


@pytest.mark.parametrize("size", [1, 2, 4, 6])
def test_linear_assignment_matches_brute_force_optimum(size):
    rng = np.random.default_rng(size)
    for gains in [
        *rng.random((40, size, size)),
        *rng.integers(0, 3, (40, size, size)) / 2,
    ]:
        assignment = solve_linear_assignment(gains)
        max_gain = max(
            total_gain(gains, candidate) for candidate in permutations(range(size))
        )
        assert sorted(assignment) == list(range(size))
        assert total_gain(gains, assignment) == pytest.approx(max_gain)
