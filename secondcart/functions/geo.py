"""Column helpers for zip prefixes, distances and regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_PREFIX_LENGTH = 5
EARTH_RADIUS_KM = 6371.0

# Brazil's five macro-regions and the two-letter codes of their states.
REGION_STATES = {
    "N": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "NE": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "CO": ("DF", "GO", "MS", "MT"),
    "SE": ("ES", "MG", "RJ", "SP"),
    "S": ("PR", "RS", "SC"),
}


def pad_zip_prefix(prefix: Column) -> Column:
    """Left-pad a zip prefix to restore leading zeros. Longer prefixes are not truncated."""
    too_short = F.length(prefix) < ZIP_PREFIX_LENGTH
    return F.when(too_short, F.lpad(prefix, ZIP_PREFIX_LENGTH, "0")).otherwise(prefix)


def haversine_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two ``(lat, lng)`` structs given in degrees.

    Returns null if either point is missing.
    """

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(origin["lat"])) * F.cos(
        F.radians(destination["lat"])
    )
    hav_angle = haversine("lat") + cos_lat_product * haversine("lng")
    # Floating-point error can push the value just outside [0, 1], which would yield NaN.
    hav_angle = F.when(hav_angle > 1, 1.0).otherwise(F.abs(hav_angle))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(hav_angle))


def state_to_region(state: Column) -> Column:
    """Map a state code to its macro-region, or to null if the code is unknown."""
    return F.coalesce(
        *[
            F.when(state.isin(*states), region)
            for region, states in REGION_STATES.items()
        ]
    )
