"""Seeded random hyperparameter search. Trials are independent, so they can be trained in parallel."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from freshet.operators.splits import DEFAULT_SEED

_MAX_DRAWS_PER_TRIAL = 100


@dataclass(frozen=True)
class Uniform:
    """A continuous uniform distribution between ``low`` and ``high``."""

    low: float
    high: float


Params = Mapping[str, Any]
SearchSpace = Mapping[str, Uniform | Sequence]


def sample_configurations(
    space: SearchSpace, count: int, seed: int = DEFAULT_SEED
) -> list[Params]:
    """Sample ``count`` distinct configurations. Each dimension is a :class:`Uniform` or a sequence of choices."""
    rng = random.Random(seed)

    def sample_value(dimension: Uniform | Sequence) -> Any:
        if isinstance(dimension, Uniform):
            return rng.uniform(dimension.low, dimension.high)
        return rng.choice(dimension)

    configurations: list[Params] = []
    for _ in range(count * _MAX_DRAWS_PER_TRIAL):
        configuration = {
            name: sample_value(dimension) for name, dimension in space.items()
        }
        if configuration not in configurations:
            configurations.append(configuration)
        if len(configurations) == count:
            return configurations
    raise ValueError(f"cannot draw {count} different configurations from this space")
