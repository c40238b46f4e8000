"""Positions in degrees and the square grid cells that they lie in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_cell(degrees: Column | str, per_degree: int) -> Column:
    """Number of the grid cell of a longitude or latitude, with ``per_degree`` cells a degree."""
    degrees = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.floor(degrees * per_degree).cast("int")


def is_fixed(*degrees: str) -> Column:
    """True when no coordinate is NULL or 0.0, what a device without a position reports."""
    known = F.lit(True)
    for name in degrees:
        known &= F.coalesce(F.col(name) != 0, F.lit(False))
    return known


def is_on_earth(*positions: tuple[str, str]) -> Column:
    """True when every (longitude, latitude) is fixed and within the range of its kind."""
    known = F.lit(True)
    for longitude, latitude in positions:
        known &= is_fixed(longitude, latitude) & F.col(longitude).between(-180, 180) & F.col(latitude).between(-90, 90)
    return known
