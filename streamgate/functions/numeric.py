"""Numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def scaled(value: Column, input_scale: int = 6) -> Column:
    """A value as a whole number of its last decimal; NULL for NULL, NaN and infinite values."""
    return F.round(value * F.lit(float(10**input_scale))).try_cast("long")


def rounded_quotient(total: Column, n: Column, decimals: int = 1, input_scale: int = 6) -> Column:
    """The mean of ``n`` values from the sum of their ``scaled`` forms, rounded half away from zero; NULL without values."""
    unit = 10 ** (input_scale - decimals)
    numerator = F.lit(2) * F.abs(total) + n * F.lit(unit)
    denominator = F.lit(2 * unit) * n
    quotient = F.round((numerator - F.pmod(numerator, denominator)) / denominator)
    return F.when(n > 0, F.signum(total) * quotient / F.lit(float(10**decimals)))


def rounded_mean(value: Column, decimals: int = 1, input_scale: int = 6) -> Column:
    """Exact arithmetic mean rounded half away from zero, as an aggregate expression.

    Values are scaled to integers with ``input_scale`` decimals (readings carry
    at most six), summed exactly as longs and divided in integer arithmetic, so
    the result does not depend on summation order and ties round the same way
    on every engine.  NULL, NaN and infinite values are skipped; the result is NULL when there is no value.
    """
    whole = scaled(value, input_scale)
    return rounded_quotient(F.sum(whole), F.count(whole), decimals, input_scale)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def on_globe(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds inclusive; FALSE for NULL."""
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))
