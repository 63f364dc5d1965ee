"""Banding of map values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual precipitation band edges in mm and their labels; band k covers
# [edge k-1, edge k), band 1 everything below the first edge.
PRECIPITATION_EDGES_MM = (300, 600, 1200, 1600, 2400, 3200)
PRECIPITATION_LABELS = ("0-300", "300-600", "600-1200", "1200-1600", "1600-2400", "2400-3200", "3200+")

# Equal-width temperature bands per map metric: (low, high, number of bands), °C.
TEMPERATURE_BANDS = {"tavg": (-4.0, 32.0, 9), "tmax": (0.0, 40.0, 8), "tmin": (-40.0, 10.0, 5)}


def band_by_edges(value: Column, edges: Sequence[float]) -> Column:
    """1 below the first edge, k + 1 from edge k up to edge k + 1."""
    out = F.lit(len(edges) + 1)
    for i in range(len(edges) - 1, -1, -1):
        out = F.when(value < edges[i], F.lit(i + 1)).otherwise(out)
    return out


def band_label(band: Column, labels: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), band)
