"""Definitions of the three archive formats and the rules for selecting each incident's latest report."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.geo import (
    north_from_minutes,
    west_from_minutes,
    to_western_longitude,
    coordinates_or_null,
)
from emberledger.functions.numbers import nonzero
from emberledger.functions.text import incident_id, without_leading_zeros
from emberledger.functions.times import parse_timestamp
from emberledger.functions.units import km2_from, acres_to_km2
from emberledger.operators.columns import compute_once
from emberledger.operators.groups import last_per_key, nulls_last_keys
from emberledger.schemas import AREA, IGNITION_DATE, LATITUDE, LONGITUDE, Table

# Default as-of date for the built-in queries: the archives are complete through 2024, and the feed covers the rest.
DEFAULT_AS_OF = datetime.date(2025, 1, 1)


@dataclass(frozen=True)
class Corrections:
    """Opt-in corrections to the legacy rules for building the historical table."""

    # Order report times as timestamps rather than strings, and treat nulls as oldest rather than newest.
    chronological: bool = False
    # Group era C by incident ID, so that unrelated fires with the same incident number are not merged.
    key_by_id: bool = False
    # Deduplicate incidents across eras, keeping the row from the newest era.
    dedupe_eras: bool = False


NO_CORRECTIONS = Corrections()
ALL_CORRECTIONS = Corrections(chronological=True, key_by_id=True, dedupe_eras=True)


@dataclass(frozen=True)
class Era:
    """Column mapping from one format's report table to the fields common to all formats."""

    letter: str
    table: Table
    number: str
    name: str
    started: str
    reported: str
    area_and_origin: Callable[[], tuple[Column, Column, Column]]
    first_archive_year: int | None = None
    # Ignition dates after this year are data entry errors. None means the format is still in use.
    last_ignition_year: int | None = None
    grouped_by_number: bool = False

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter out archive years in which the table held data for an earlier format."""
        return (
            df
            if self.first_archive_year is None
            else df.filter(f"data_year >= {self.first_archive_year}")
        )

    def identified(self, reports: DataFrame) -> DataFrame:
        """Add the ignition date and ``ics_id``."""
        dated_reports = compute_once(
            reports,
            **{IGNITION_DATE: parse_timestamp(F.col(self.started)).cast("date")},
        )
        return dated_reports.withColumn(
            "ics_id", incident_id(IGNITION_DATE, self.number, self.name)
        )

    def measured(self, reports: DataFrame) -> DataFrame:
        """Add ``era``, ``ics_name`` and the harmonized area and point of origin."""
        spatial_columns = dict(zip((AREA, LATITUDE, LONGITUDE), self.area_and_origin()))
        return reports.withColumns(
            {"era": F.lit(self.letter), "ics_name": F.col(self.name), **spatial_columns}
        )

    def reported_at(self) -> Column:
        """Return the report timestamp, or null if it cannot be parsed."""
        return parse_timestamp(F.col(self.reported))

    def recency(self, chronological: bool = False) -> list[Column]:
        """Return sort keys that put the latest report last. In string order, December sorts after the next January."""
        time_keys = (
            [self.reported_at()]
            if chronological
            else nulls_last_keys(F.col(self.reported))
        )
        return [*time_keys, F.col("row_id")]

    def cutoff(self, as_of: datetime.date) -> datetime.date:
        """Return the exclusive upper bound on ignition dates for this format."""
        return datetime.date(
            (
                as_of.year
                if self.last_ignition_year is None
                else self.last_ignition_year + 1
            ),
            1,
            1,
        )

    def last_reports(
        self, reports: DataFrame, corrections: Corrections = NO_CORRECTIONS
    ) -> DataFrame:
        """Return the latest report for each incident, with its ignition date and ``ics_id``."""
        reports = self.own_rows(reports)
        sort_keys = self.recency(corrections.chronological)
        if self.grouped_by_number and not corrections.key_by_id:
            # Deduplication does not use the ID here, so parse dates only for the selected reports.
            return self.identified(
                last_per_key(reports, [without_leading_zeros(self.number)], sort_keys)
            )
        return last_per_key(self.identified(reports), ["ics_id"], sort_keys)

    def final_reports(
        self,
        reports: DataFrame,
        as_of: datetime.date = DEFAULT_AS_OF,
        corrections: Corrections = NO_CORRECTIONS,
    ) -> DataFrame:
        """Return the latest reports with an ignition date before the cutoff, adding the harmonized columns.

        If an incident's latest report is filtered out, there is no fallback to an earlier one.
        """
        return self.measured(
            self.last_reports(reports, corrections).filter(
                F.col(IGNITION_DATE) < self.cutoff(as_of)
            )
        )


def _era_a_area_and_origin() -> tuple[Column, Column, Column]:
    return (
        acres_to_km2(F.col("acres")),
        north_from_minutes(F.col("latdeg"), F.col("latmin")),
        west_from_minutes(F.col("longdeg"), F.col("longmin")),
    )


def _era_b_area_and_origin() -> tuple[Column, Column, Column]:
    return (
        km2_from(F.col("area"), F.col("area_measurement")),
        F.col("latitude"),
        to_western_longitude("longitude"),
    )


def _era_c_area_and_origin() -> tuple[Column, Column, Column]:
    return (
        acres_to_km2(F.col("curr_incident_area")),
        F.col("poo_latitude"),
        to_western_longitude("poo_longitude"),
    )


ERA_A = Era(
    "A",
    schemas.ERA_A_REPORTS,
    number="event_id",
    name="ename",
    started="startdate",
    reported="repdate",
    area_and_origin=_era_a_area_and_origin,
    last_ignition_year=2002,
)
ERA_B = Era(
    "B",
    schemas.ERA_B_REPORTS,
    number="incident_number",
    name="incident_name",
    started="start_date",
    reported="report_date",
    area_and_origin=_era_b_area_and_origin,
    first_archive_year=2002,
    last_ignition_year=2013,
)
ERA_C = Era(
    "C",
    schemas.ERA_C_REPORTS,
    number="incident_number",
    name="incident_name",
    started="discovery_date",
    reported="last_modified_date",
    area_and_origin=_era_c_area_and_origin,
    grouped_by_number=True,
)
ERAS = (ERA_A, ERA_B, ERA_C)


def nullify_placeholders(incidents: DataFrame) -> DataFrame:
    """Replace placeholder zeros in the area and coordinates, and incomplete coordinate pairs, with null."""
    latitude, longitude = coordinates_or_null(F.col(LATITUDE), F.col(LONGITUDE))
    return incidents.withColumns(
        {AREA: nonzero(F.col(AREA)), LATITUDE: latitude, LONGITUDE: longitude}
    )
