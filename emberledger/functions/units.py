"""Convert the area units and yes/no codes used on report forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors to square kilometres, keyed by the unit label on the form.
KM2_PER_UNIT = {
    "ACRES": 0.00404686,
    "HECTARES": 0.01,
    "SQ MILES": 2.58999,
    "SQ KM": 1.0,
}


def acres_to_km2(acres: Column) -> Column:
    """Convert acres to square kilometres."""
    return acres * KM2_PER_UNIT["ACRES"]


def km2_from(area: Column, unit: Column) -> Column:
    """Convert an area to square kilometres; null unless ``unit`` exactly matches a known label."""
    return area * F.coalesce(
        *(F.when(unit == name, factor) for name, factor in KM2_PER_UNIT.items())
    )


def parse_boolean(code: Column, yes: str, no: str) -> Column:
    """Map the ``yes`` code to true, the ``no`` code to false and any other value to null."""
    return F.when(code == yes, True).when(code == no, False)
