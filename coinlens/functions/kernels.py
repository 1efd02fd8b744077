"""The Gaussian kernel used to weight neighbours in mean shift."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Neighbour radius of the clustering job (strict: pairs at exactly this distance are out).
DEFAULT_RADIUS = 10.0
#: Kernel bandwidth of the clustering job.
DEFAULT_BANDWIDTH = 5.0


def kernel_constant(bandwidth: float) -> float:
    """The project's normalising constant ``1 / sqrt(2 pi h)``.

    It differs from the normal density's ``1 / (h sqrt(2 pi))`` but is kept: it
    cancels in the shifted position and shows only in raw weights and masses.
    """
    return 1.0 / math.sqrt(2.0 * math.pi * bandwidth)


def gaussian_weight(squared_distance: Column, bandwidth: float = DEFAULT_BANDWIDTH) -> Column:
    """``exp(-d^2 / (2 h^2)) / sqrt(2 pi h)`` from the squared distance ``d^2``."""
    if not bandwidth > 0:
        raise ValueError("bandwidth must be positive")
    return F.exp(squared_distance * F.lit(-0.5 / (bandwidth * bandwidth))) * F.lit(kernel_constant(bandwidth))
