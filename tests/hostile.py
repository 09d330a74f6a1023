"""Small fuzz input tables made up mostly of edge-case values, with frequent key collisions.

All data is synthetic, including the deliberately malformed CSV and JSON payloads.
"""

import datetime
import json
import math
import random

from emberledger import schemas

NBSP = "\N{NO-BREAK SPACE}"

NUMBERS = [
    None,
    "",
    "0",
    "000",
    "7",
    "007",
    " 7",
    "7 ",
    f"7{NBSP}",
    "NA",
    "ca-1",
    "CA-1",
    "999999",
    "999999",
]
NAMES = [
    None,
    "",
    "na",
    "Oak",
    " oak\t",
    "Oak Hill",
    "Oak Hills",
    "Oak  Hill",
    "Peña_2",
    "PEÑA_2",
    "Straße",
    "🔥 Ridge",
]
COUNTIES = [
    None,
    "",
    "Ash County",
    " ash ",
    "Ash Co.",
    "Asp",
    "Añsh",
    "Birch",
    "BIRCH COUNTY COUNTY",
    "Elm",
]
STATES = [None, "", "QA", "QA", "qa", "QB"]
CODES = [
    None,
    "",
    "1",
    "01",
    "1.0",
    " 1 ",
    "1e0",
    "3",
    "2",
    "1.5",
    "-0",
    "1e30",
    "9007199254740993",
    "UNK",
]
NUMERIC_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.0,
    1.0,
    1.0,
    2.0,
    3.0,
    5.0,
    8.5,
    1e-9,
    1e9,
]
LATITUDES = [
    None,
    math.nan,
    0.0,
    40.0,
    40.0,
    40.03,
    40.06,
    44.0,
    90.0,
    89.99,
    -120.0,
    91.0,
]
LONGITUDES = [None, 0.0, 120.0, -120.0, -120.0, -120.04, 180.0, -179.99, 181.0, 40.0]
MINUTES = [None, 0.0, 0.0, 1.5, 59.9, 60.0, -5.0]
NUMBER_TEXTS = [
    None,
    "",
    "0",
    "3",
    " 4.5 ",
    "-.5",
    "+6.",
    "1e2",
    "1,000",
    "2f",
    "NaN",
    "1e999",
    "2147483648",
    "-3.7",
]
DMS_TEXTS = [
    None,
    "",
    "45 30 36.9 N",
    "120° 15' 00\"",
    "-120 15 00",
    " 1 2 3",
    "45.5",
    "0 0 0",
    "1:2:3:4",
]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "02/30/14 00:00:00",
    "1/1/14 24:00:00",
    "1/1/0999 0:00:00",
    "7/4/14",
    "1/1/014 1:00:00",
]
CASUALTY_TYPES = [
    None,
    "Fatalities",
    "With Injuries/Illness",
    "Evacuated",
    "fatalities",
    "Missing",
]


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    generator = _FuzzDataGenerator(seed)
    row_counts = {"era_c_reports": 400, "lookup_codes": 90}
    tables = {
        table.name: generator.rows(table, row_counts.get(table.name, 200))
        for table in schemas.EXPORTED_TABLES
    }
    counties = [
        ("QA", 1, 1, "Ash County"),
        ("QA", 1, 3, "Birch County"),
        ("QB", 2, 1, "Ash County"),
        ("QC", 2, 2, "Elm County"),
    ]
    tables["fips_codes"] = [
        {
            "state": state,
            "state_code": state_code,
            "state_name": state,
            "county_code": county_code,
            "county": county,
        }
        for state, state_code, county_code, county in counties
    ]
    tables["feed_snapshots"] = [generator.snapshot(index) for index in range(60)]
    tables["archive_files"] = [generator.export(index) for index in range(90)]
    return tables


class _FuzzDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rows(self, table: schemas.Table, count: int) -> list[dict]:
        row_ids = self.random.sample(range(-50, 10 * count), count)
        return [
            {name: self.value(table, name) for name in table.columns}
            | {"row_id": row_id}
            for row_id in row_ids
        ]

    def value(self, table: schemas.Table, column: str):
        years = {
            "era_a": [1999, 2002, 2002, 2003],
            "era_b": [2001, 2002, 2013, 2014],
        }.get(table.name[:5], [2013, 2023, 2024, 2025])
        if column == "data_year":
            return self.pick(years * 10 + [2024])
        if column.endswith("date") and table.columns[column] == "string":
            return self.time_text(years, spread=column == "last_modified_date")
        if column.endswith(("incident_number", "event_id")):
            return self.pick(
                NUMBERS
                + (
                    [str(self.random.randrange(200))] * 14
                    if column == "incident_number"
                    else []
                )
            )
        value_pools = {
            ("ename", "incident_name"): NAMES,
            ("county",): COUNTIES,
            ("un_ustate", "ownership_state"): STATES,
            ("poo_state_code", "poo_county_code"): CODES,
            ("latdeg", "latitude", "poo_latitude"): LATITUDES,
            ("longdeg", "longitude", "poo_longitude"): LONGITUDES,
            ("latmin", "longmin"): MINUTES,
            ("area_measurement",): [
                None,
                "ACRES",
                "HECTARES",
                "SQ MILES",
                "SQ KM",
                "Acres",
            ],
            ("complex", "single_complex_flag"): [None, "Y", "N", "C", "S", "s"],
            ("responder_public_flag",): [None, "p", *"PPPPRRRR"],
            ("qty_to_date",): [None, -1.0, *map(float, range(12))],
            ("inc209r_identifier",): [None, None, 0, *range(60)],
            ("inc_identifier", "incident_identifier"): [None, *[0] * 20, *range(50)],
            ("cit_identifier", "lucodes_identifier"): [None, 0, 1, 2, 3, 4],
            ("code_type",): [
                None,
                "OTHER",
                "CASUALTY_ILLNESS_TYPE",
                "CASUALTY_ILLNESS_TYPE",
            ],
            ("code_name",): CASUALTY_TYPES,
            ("irwin_identifier",): [
                None,
                "",
                " ",
                "ab",
                "AB ",
                *(f"id-{index}" for index in range(150)),
            ],
            ("remarks", "structure_type"): [None, "", "HOME", 'a "b",\r\nc'],
        }
        return self.pick(
            next(
                (pool for columns, pool in value_pools.items() if column in columns),
                NUMERIC_VALUES,
            )
        )

    def time_text(self, years: list[int], spread: bool = False) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(BAD_TIMES)
        year = self.pick(years)
        day = self.random.randint(1, 28) if spread else self.pick([1, 3])
        return self.pick(
            [
                f"01/{day:02}/{year % 100:02} 00:00:00",
                f"12/31/{year} 23:59:59",
                f"{NBSP}3/10/{year} 2:30:00\t",
            ]
        )

    def snapshot(self, index: int) -> dict:
        text = json.dumps(
            [self.feed_record() for _ in range(self.pick([0, 3, 8, 15]))],
            indent=self.pick([None, 1]),
        )
        invalid_payloads = [
            None,
            "",
            text[:-1],
            text + " x",
            text + text,
            '{"error": "denied"}',
            "[1]",
            "[null]",
            "null",
            "<html>",
        ]
        fetched_at = datetime.datetime(
            2025,
            self.pick([1, 3, 7, 8, 8]),
            self.pick([1, 9]),
            self.pick([0, 2]),
            0,
            0,
            self.pick([0, 500]),
        )
        return {
            "snapshot_id": index * 7 % 60,
            "fetched_at": fetched_at,
            "dispatch_area": self.pick(["north", "north", "south", ""]),
            "json_text": invalid_payloads[index // 6] if index % 6 == 0 else text,
        }

    def feed_record(self) -> dict:
        record = {
            key: self.pick([*NUMBER_TEXTS, 12, True]) for key in schemas.FEED_KEYS
        }
        record |= {
            "INCIDENT_NUMBER": self.pick([None, "7", " 7", 7, "007"]),
            "INCIDENT_NAME": self.pick(NAMES),
            "DISCOVERY_DATE": self.pick(
                [None, "1/3/24", " 01/03/2025 ", "2/30/25", "1/3/25 0:00:00"]
            ),
            "SUBMITTED_DATE": self.time_text([2024, 2025]),
            "POO_LATITUDE": self.pick(DMS_TEXTS),
            "POO_LONGITUDE": self.pick(DMS_TEXTS),
            "STATE": self.pick(STATES),
            "POO_COUNTY": self.pick([*COUNTIES, {"a": [1]}]),
            "COMPLEX_FLAG": self.pick([None, "X", "x", ""]),
            self.pick(["state", "EXTRA", "a/b"]): self.pick([None, "?", [1, {}]]),
        }
        sampled_fields = {
            key: value for key, value in record.items() if self.random.random() < 0.9
        }
        return sampled_fields | {
            "DISP_INC_AREA_UNIT": self.pick(
                ["Acres"] * 90 + [None, "acres", "Hectares"]
            )
        }

    def export(self, index: int) -> dict:
        table = schemas.EXPORTED_TABLES[index % len(schemas.EXPORTED_TABLES)]
        columns = [name for name in table.exported if self.random.random() < 0.98]
        self.random.shuffle(columns)
        extra_columns = self.pick(
            [[], [], ["Extra"], ["EXTRA"], ["file_path"], ["a.b `c`"]]
        )
        lines = [[name.upper() for name in columns] + extra_columns]
        for row in self.rows(table, self.pick([0, 5, 25, 25])):
            lines.append(
                [row[name] for name in columns]
                + [self.pick(["TRUE", "FALSE", "NA"]) for _ in extra_columns]
            )
        line_ending = self.pick(["\n", "\r\n", "\n\n"])
        text = (
            self.pick(["", "\N{BYTE ORDER MARK}"])
            + line_ending.join(",".join(map(self.field, line)) for line in lines)
            + self.pick(["", line_ending])
        )
        invalid_payloads = [
            None,
            "",
            "\n",
            text + '\n"cut',
            text + "\nshort",
            "A,a\n1,2",
            "A,\n1,2",
            'A\nx"y',
            "A\r1",
        ]
        year = self.pick([table.years[0], table.years[-1], table.years[-1], 2012, 2024])
        file_stem = self.pick(
            [table.source_name] * 8
            + [
                f"12_{table.source_name}",
                f"X_{table.source_name}",
                f"{table.source_name}_T",
                "ü n:*",
            ]
        )
        folder = self.pick([year] * 20 + ["old"])
        extension = self.pick([".csv"] * 20 + [".CSV"])
        office = "".join(chr(ord("a") + int(digit)) for digit in str(index))
        return {
            "file_path": f"extracts/{folder}/{office}/{file_stem}{extension}",
            "landed_at": datetime.datetime(2025, 1, 1 + index % 20),
            "file_text": invalid_payloads[index // 10] if index % 10 == 0 else text,
        }

    def field(self, value) -> str:
        text = (
            self.pick(["", "NA", " NA\t"])
            if value is None
            else self.pick(["", "", " "]) + str(value)
        )
        needs_quotes = any(char in text for char in '",\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or self.random.random() < 0.3
            else text
        )
