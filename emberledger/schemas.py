"""Schema definitions for the input tables and the harmonized output."""

from __future__ import annotations

from dataclasses import dataclass

PROVENANCE_COLUMNS = ("row_id", "data_year")
UNUSED_COLUMNS = ("remarks", "structure_type")


def parse_ddl(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into a mapping from column name to data type."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: dict[str, str]) -> str:
    """Format a mapping from column name to data type as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """An input table's schema, plus its source name and year range if it comes from the yearly exports."""

    name: str
    columns: dict[str, str]
    source_name: str | None = None
    years: range | None = None
    all_optional: bool = False

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def exported(self) -> dict[str, str]:
        """The columns that an export file of this table may contain."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in PROVENANCE_COLUMNS
        }

    @property
    def expected(self) -> list[str]:
        """The exported columns that harmonization reads."""
        return [name for name in self.exported if name not in UNUSED_COLUMNS]

    @property
    def required(self) -> list[str]:
        """The exported columns that must be present."""
        return [] if self.all_optional else self.expected


ERA_C_YEARS = range(2013, 2030)

ERA_A_REPORTS = Table(
    "era_a_reports",
    parse_ddl(
        """row_id bigint, data_year int, event_id string, repdate string, startdate string, ename string,
        acres double, latdeg double, latmin double, longdeg double, longmin double, un_ustate string,
        remarks string"""
    ),
    source_name="IMSR_INCIDENT_INFORMATIONS",
    years=range(1999, 2003),
)
ERA_A_STRUCTURES = Table(
    "era_a_structures",
    parse_ddl(
        """ii_event_id string, data_year int, ii_repdate string, dcount double, tcount double,
        structure_type string"""
    ),
    source_name="IMSR_INCIDENT_STRUCTURES",
    years=range(1999, 2003),
)
ERA_B_REPORTS = Table(
    "era_b_reports",
    parse_ddl(
        """row_id bigint, data_year int, incident_number string, report_date string, start_date string,
        incident_name string, area double, area_measurement string, latitude double, longitude double,
        un_ustate string, ownership_state string, county string, complex string, fatalities double,
        injuries double, injuries_to_date double, est_final_costs double, remarks string"""
    ),
    source_name="IMSR_IMSR_209_INCIDENTS",
    years=range(1999, 2014),
    all_optional=True,
)
ERA_B_STRUCTURES = Table(
    "era_b_structures",
    parse_ddl(
        """im_incident_number string, data_year int, im_report_date string, destroyed double,
        threatened double, structure_type string"""
    ),
    source_name="IMSR_IMSR_209_INCIDENT_STRUCTURES",
    years=range(2002, 2014),
)
ERA_C_REPORTS = Table(
    "era_c_reports",
    parse_ddl(
        """row_id bigint, data_year int, inc209r_identifier bigint, inc_identifier bigint,
        incident_number string, incident_name string, discovery_date string, last_modified_date string,
        curr_incident_area double, poo_latitude double, poo_longitude double, poo_state_code string,
        poo_county_code string, single_complex_flag string, projected_final_im_cost double, remarks string"""
    ),
    source_name="SIT209_HISTORY_INCIDENT_209_REPORTS",
    years=ERA_C_YEARS,
)
ERA_C_STRUCTURES = Table(
    "era_c_structures",
    parse_ddl(
        """row_id bigint, data_year int, inc209r_identifier bigint, qty_destroyed double,
        qty_threatened_72 double, structure_type string"""
    ),
    source_name="SIT209_HISTORY_INCIDENT_209_AFFECTED_STRUCTS",
    years=ERA_C_YEARS,
)
ERA_C_CASUALTIES = Table(
    "era_c_casualties",
    parse_ddl(
        """inc209r_identifier bigint, data_year int, cit_identifier bigint, responder_public_flag string,
        qty_to_date double"""
    ),
    source_name="SIT209_HISTORY_INCIDENT_209_CSLTY_ILLNESSES",
    years=ERA_C_YEARS,
)
ERA_C_INCIDENTS = Table(
    "era_c_incidents",
    parse_ddl(
        "incident_identifier bigint, data_year int, incident_number string, irwin_identifier string"
    ),
    source_name="SIT209_HISTORY_INCIDENTS",
    years=ERA_C_YEARS,
)
LOOKUP_CODES = Table(
    "lookup_codes",
    parse_ddl(
        "lucodes_identifier bigint, data_year int, code_type string, code_name string"
    ),
    source_name="SIT209_HISTORY_SIT209_LOOKUP_CODES",
    years=ERA_C_YEARS,
)
FIPS_CODES = Table(
    "fips_codes",
    parse_ddl(
        "state string, state_code bigint, state_name string, county_code bigint, county string"
    ),
)
FEED_SNAPSHOTS = Table(
    "feed_snapshots",
    parse_ddl(
        "snapshot_id bigint, fetched_at timestamp_ntz, dispatch_area string, json_text string"
    ),
)
ARCHIVE_FILES = Table(
    "archive_files",
    parse_ddl("file_path string, landed_at timestamp_ntz, file_text string"),
)

EXPORTED_TABLES = (
    ERA_A_REPORTS,
    ERA_A_STRUCTURES,
    ERA_B_REPORTS,
    ERA_B_STRUCTURES,
    ERA_C_REPORTS,
    ERA_C_STRUCTURES,
    ERA_C_CASUALTIES,
    ERA_C_INCIDENTS,
    LOOKUP_CODES,
)

# Through this archive year, the era B report table also serves as era A's casualty table and requires these columns.
ERA_A_LAST_YEAR = 2002
ERA_A_CASUALTY_COLUMNS = (
    "incident_number",
    "report_date",
    "fatalities",
    "injuries",
    "county",
    "est_final_costs",
)

# The keys of a live feed record. All values are read as strings.
FEED_KEYS = (
    "INCIDENT_NUMBER",
    "INCIDENT_NAME",
    "DISCOVERY_DATE",
    "SUBMITTED_DATE",
    "DISP_INC_AREA",
    "DISP_INC_AREA_UNIT",
    "FATALITIES",
    "INJURIES_TO_DATE",
    "INJURIES_THIS_REP_PERIOD",
    "STRUCTURES_DESTROYED_COUNT",
    "STRUCTURES_THREATENED_COUNT",
    "PROJECTED_FINAL_IM_COST",
    "POO_LATITUDE",
    "POO_LONGITUDE",
    "STATE",
    "POO_COUNTY",
    "COMPLEX_FLAG",
)

# The harmonized columns shared by all formats.
INCIDENT_COLUMNS = parse_ddl(
    """ics_id string, ics_wildfire_ignition_date date, ics_wildfire_fatalities_tot double,
    ics_wildfire_injuries_tot double, ics_name string, ics_wildfire_area double,
    ics_wildfire_struct_destroyed double, ics_wildfire_struct_threatened double, ics_wildfire_poo_lat double,
    ics_wildfire_poo_lon double, ics_state string, ics_county string, ics_wildfire_cost double,
    ics_complex boolean"""
)
# The historical table adds the columns that only era C populates.
HISTORICAL_COLUMNS = INCIDENT_COLUMNS | parse_ddl(
    """ics_irwin_id string, ics_wildfire_fatalities_civ double, ics_wildfire_injuries_civ double,
    ics_wildfire_evacuation_tot double, ics_wildfire_evacuation_civ double"""
)

IGNITION_DATE = "ics_wildfire_ignition_date"
AREA = "ics_wildfire_area"
LATITUDE = "ics_wildfire_poo_lat"
LONGITUDE = "ics_wildfire_poo_lon"
DESTROYED = "ics_wildfire_struct_destroyed"
THREATENED = "ics_wildfire_struct_threatened"
FATALITIES = "ics_wildfire_fatalities_tot"
INJURIES = "ics_wildfire_injuries_tot"
COST = "ics_wildfire_cost"

MEASURES = tuple(
    name
    for name, dtype in HISTORICAL_COLUMNS.items()
    if dtype == "double" and name not in (LATITUDE, LONGITUDE)
)
