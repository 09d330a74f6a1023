"""Column expressions for fire origin coordinates and the distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberledger.functions.numbers import finite_or_null

EARTH_RADIUS_KM = 6371.0

_DMS_PATTERN = r"(?s)\A([0-9]++)[^0-9]++([0-9]++)[^0-9]++([0-9]++).*"


def parse_dms(text: Column) -> Column:
    """Parse leading degrees, minutes and seconds, with any separators, into decimal degrees."""
    normalized = F.when(
        text.rlike(_DMS_PATTERN), F.regexp_replace(text, _DMS_PATTERN, "$1 $2 $3")
    )
    parts = F.split(normalized, " ").cast("array<double>")
    return finite_or_null(parts[0] + parts[1] / 60 + parts[2] / 3600)


def north_from_minutes(degrees: Column, minutes: Column) -> Column:
    """Convert degrees and minutes to a decimal latitude; null if ``minutes`` is 60 or more."""
    return F.when(minutes < 60, degrees + minutes / 60)


def west_from_minutes(degrees: Column, minutes: Column) -> Column:
    """Convert degrees of either sign and minutes to a western longitude; null if ``minutes`` is 60 or more."""
    return F.when(minutes < 60, to_western_longitude(degrees) - minutes / 60)


def to_western_longitude(longitude: Column | str) -> Column:
    """Force a longitude to be negative. All reported fires are west of Greenwich, but the sign is often omitted."""
    return -F.abs(longitude)


def has_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return true only if both coordinates are non-null and neither is the placeholder zero."""
    return (latitude != 0) & (longitude != 0)


def coordinates_or_null(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Return both coordinates, or two nulls if either is null or zero."""
    is_present = has_coordinates(latitude, longitude)
    return F.when(is_present, latitude), F.when(is_present, longitude)


def is_in_coordinate_range(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    hav_angle = haversine(lat_b - lat_a) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lon_b - lon_a)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def to_cartesian_metres(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which avoid grid discontinuities at the poles and date line."""
    radius = EARTH_RADIUS_KM * 1000
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * radius
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        F.sin(lat_rad) * radius,
    )
