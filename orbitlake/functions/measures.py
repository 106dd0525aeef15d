"""Measures derived from object documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitlake.operators.columns import as_column

# Constant term of the albedo formula 10^(-2*log10(D) + 6.2472 - 0.4*H),
# D the mean diameter in km and H the absolute magnitude.
ALBEDO_CONSTANT = 6.2472


def count_matching(arr: Column | str, field: str, value: str) -> Column:
    """Number of array elements whose ``field`` equals ``value`` exactly.

    Case and surrounding spaces count, a null field never matches, an empty
    array gives 0 and a null array gives null.  Evaluated per row with a
    higher-order function: no explode, no shuffle.
    """
    return F.size(F.filter(as_column(arr), lambda x: x[field] == F.lit(value)))


def midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Mean of two diameters, each narrowed to float32 first, summed in double.

    Narrowing first reproduces single-precision storage of the diameters;
    the sum and the halving are done in double precision.
    """
    lo32 = as_column(lo).cast("float").cast("double")
    hi32 = as_column(hi).cast("float").cast("double")
    return (lo32 + hi32) / F.lit(2.0)


def albedo(diameter_km: Column | str, magnitude: Column | str) -> Column:
    """Geometric albedo from mean diameter (km) and absolute magnitude H.

    ``10^(-2*log10(D) + 6.2472 - 0.4*H)`` in double; H is narrowed to float32
    first.  Null when D <= 0 or an input is null.  Never clamped.
    """
    d = as_column(diameter_km).cast("double")
    h = as_column(magnitude).cast("float").cast("double")
    exponent = F.lit(-2.0) * F.log10(d) + F.lit(ALBEDO_CONSTANT) - F.lit(0.4) * h
    return F.when(d > 0, F.pow(F.lit(10.0), exponent))
