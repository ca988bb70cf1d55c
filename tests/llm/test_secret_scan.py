"""All passwords and keys in this module are synthetic test data."""

import random
import string

import numpy as np
import pytest

from freshet.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
)
from tests.llm.corpora import documents


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_have_nearly_uniform_p_values(encoding):
    rng = random.Random(1)
    alphabet = "".join(ENCODINGS[encoding])
    p_values = np.array(
        [
            randomness_p_value("".join(rng.choices(alphabet, k=32)), encoding)
            for _ in range(2000)
        ]
    )
    assert infer_encoding(alphabet) == encoding
    assert (
        np.mean(p_values < 0.1) == pytest.approx(0.1, abs=0.03)
        and np.mean(p_values < 0.001) < 0.01
    )


def test_statistical_tests_detect_non_random_patterns():
    assert (
        runs_test([0, 15] * 16, 16) < 1e-6
        and runs_test([0] * 16 + [15] * 16, 16) < 1e-6
    )
    assert serial_correlation_test(list(range(64)), 64) < 1e-6
    tail_probs = [
        chi_squared_tail(3.841, 1),
        chi_squared_tail(15.507, 8),
        chi_squared_tail(24.996, 15),
    ]
    assert tail_probs == pytest.approx([0.05] * 3, abs=1e-4)
