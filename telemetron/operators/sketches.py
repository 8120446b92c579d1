"""Quantiles from mergeable sketches of bounded size (KLL), for values that can't be kept."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetron.operators.convert import QUANTILE_COLUMNS, QUANTILE_FRACTIONS

# Constants of the sketch's rank error, as its library documents them: 2.296 / size ** 0.9723 at 99 % confidence.
_ERROR, _POWER = 2.296, 0.9723
_LARGEST = 65_535


def sketch_size(accuracy: int) -> int:
    """The sketch size for a rank error of 1/``accuracy`` of the count, at 99 % confidence."""
    size = math.ceil((_ERROR * accuracy) ** (1 / _POWER))
    if size > _LARGEST:
        raise ValueError(f"accuracy must be at most {int(_LARGEST**_POWER / _ERROR)}")
    return max(size, 8)


def sketch_quantiles(sketch: str, factor: float | None = None) -> list[Column]:
    """The six snapshot quantiles of a sketch of longs, each a value that occurs; ``factor`` scales them."""
    values = [F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).cast("double") for q in QUANTILE_FRACTIONS]
    return [(v if factor is None else v * F.lit(factor)).alias(c) for v, c in zip(values, QUANTILE_COLUMNS)]
