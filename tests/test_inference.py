"""Tests for cross-format matching, complex membership and anomaly scores on synthetic data with known ground truth."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from emberledger.operators.components import component_roots
from emberledger.operators.joins import grid_join
from emberledger.plans import anomalies, complexes, matching
from emberledger.plans.current_sql import PUBLISH_ALL_INCIDENTS_SQL
from emberledger.plans.historical import STORED_COLUMNS
from emberledger.plans.historical_sql import BUILD_HISTORICAL_CORRECTED_SQL
from emberledger.plans.reports_sql import REPORT_LOG_SQL
from emberledger.schemas import (
    AREA,
    COST,
    DESTROYED,
    IGNITION_DATE,
    LATITUDE,
    LONGITUDE,
    to_ddl,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    physical_plan,
    rows,
    run_sql,
    write_tables,
)

JULY = date(2013, 7, 1)


def make_incident(
    era: str, number: str, name: str | None, day: date | None = JULY, **columns
) -> dict:
    ics_id = f"{day.year if day else 'NA'}_{number}_{(name or 'NA').upper()}"
    return {
        "era": era,
        "ics_id": ics_id,
        "ics_name": name,
        IGNITION_DATE: day,
        "ics_state": "QA",
        LATITUDE: 40.0,
        LONGITUDE: -120.0,
        **columns,
    }


def test_matches_duplicates_without_merging_distinct_fires_from_same_storm(spark):
    rng = random.Random(9)
    records, expected = [], set()
    for number in range(400):
        storm = number // 5
        name = "".join(rng.choices("abcdefghijklmnop", k=8))
        day = JULY + timedelta(storm + rng.randrange(3))
        attributes = {
            LATITUDE: 30 + storm / 5 + rng.random() / 15,
            LONGITUDE: -120 + rng.random() / 15,
            AREA: rng.lognormvariate(0, 2),
        }
        variants = [(str(number), name, day)] * 4 + [
            (f"00{number}", name, day),
            (str(number), None, day),
            (str(number), name[:-1] + "z", day),
            (f"x{number}", f"{name} Fire", day),
            (str(number), name, day.replace(year=2003)),
        ]
        cluster = [
            make_incident("B", str(number), name, day, **attributes),
            make_incident("C", *rng.choice(variants), **attributes),
        ]
        cluster = rng.choice([cluster, cluster, cluster[:1], cluster[1:]])
        records += cluster
        expected.add(frozenset((record["era"], record["ics_id"]) for record in cluster))
    keys_by_fire_id = defaultdict(set)
    labelled_df = matching.with_fire_id(
        create_df(spark, to_ddl(STORED_COLUMNS), records)
    )
    for fire_id, era, ics_id in rows(labelled_df, "fire_id", "era", "ics_id"):
        keys_by_fire_id[fire_id].add((era, ics_id))
    actual = set(map(frozenset, keys_by_fire_id.values()))
    assert len(actual & expected) >= 0.98 * max(len(expected), len(actual))


def test_golden_record_takes_highest_priority_non_null_value_per_column(spark):
    records = [
        make_incident("A", "7", "Oak", **{COST: 1.0, DESTROYED: 1.0, AREA: 1.0}),
        make_incident("B", "7", "Oak", **{DESTROYED: 2.0, AREA: 1.05}),
        make_incident("C", "007", "Oak Fire", **{AREA: 1.1}),
        make_incident("C", "7", None, **{AREA: 1.0}),
        make_incident("F", "7", "oak", day=None, ics_county="Ash"),
    ]
    golden_df = matching.build_golden_records(
        matching.with_fire_id(create_df(spark, to_ddl(STORED_COLUMNS), records))
    )
    assert rows(golden_df, "fire_id", "formats", "n_records") == [
        ("A:2013_7_OAK", "ABCF", 5)
    ]
    assert rows(golden_df, "ics_id", AREA, DESTROYED, COST, "ics_county") == [
        ("2013_007_OAK FIRE", 1.1, 2.0, 1.0, "Ash")
    ]


def test_name_blocking_pairs_records_across_formats_only(spark):
    records = [
        make_incident(era, f"{era}{n}", "Oak", **{LATITUDE: 30.0 + n})
        for era in "BC"
        for n in range(9)
    ]
    records += [
        make_incident("F", f"F{n}", "Oak", JULY + timedelta(n), **{LATITUDE: 1.0})
        for n in (-15, -14, 14, 15)
    ]
    pairs_df = matching.generate_candidate_pairs(
        matching.with_match_fields(create_df(spark, to_ddl(STORED_COLUMNS), records))
    )
    numbers = [f"{era}{n}" for era in "BC" for n in range(9)] + ["F-14", "F14"]
    expected = {(a, b) for a in numbers for b in numbers if a[0] < b[0]}
    assert_rows(pairs_df.selectExpr("a.number AS a", "b.number AS b"), expected)


@pytest.fixture
def sent_to_pairing(monkeypatch) -> list[str]:
    """Capture the key of each full record shuffled into the candidate join, once per copy."""
    record_keys = []

    def grid_join_spy(older_df, newer_df, *args):
        record_keys.extend(
            key
            for (key,) in rows(
                older_df.select("a.record").union(newer_df.select("b.record"))
            )
        )
        return grid_join(older_df, newer_df, *args)

    monkeypatch.setattr(matching, "grid_join", grid_join_spy)
    return record_keys


def test_records_are_shuffled_only_to_blocks_with_multiple_formats(
    spark, sent_to_pairing
):
    records = [
        make_incident(era, f"{era}{n}", f"Elm {era}", **{LATITUDE: 30.0 + offset})
        for offset, era in enumerate("ABCF")
        for n in range(20)
    ]
    records += [
        make_incident("B", "1", "Oak", **{LATITUDE: 50.0}),
        make_incident("C", "2", "Oak", **{LATITUDE: 51.0}),
    ]
    pairs_df = matching.generate_candidate_pairs(
        matching.with_match_fields(create_df(spark, to_ddl(STORED_COLUMNS), records))
    )
    assert_rows(
        pairs_df.selectExpr("a.record AS a", "b.record AS b"),
        [("B:2013_1_OAK", "C:2013_2_OAK")],
    )
    assert sent_to_pairing == ["B:2013_1_OAK", "C:2013_2_OAK"]


def test_candidate_pairs_match_cross_join_filtered_by_blocking_rules(spark):
    rng = random.Random(11)
    random_records = (
        make_incident(
            rng.choice("ABCF"),
            rng.choice(["NA", *map(str, range(40))]),
            rng.choice([None, *(f"Oak {n}" for n in range(15))]),
            rng.choice([None, *(JULY + timedelta(n) for n in range(0, 400, 7))]),
            **{LATITUDE: rng.choice([None, *map(float, range(30, 45))])},
        )
        for _ in range(400)
    )
    records_by_key = {
        (record["era"], record["ics_id"]): record for record in random_records
    }
    records_df = matching.with_match_fields(
        create_df(spark, to_ddl(STORED_COLUMNS), records_by_key.values())
    )
    blocking_condition = f"""a.era < b.era AND (a.ics_id = b.ics_id OR a.number = b.number AND a.name = b.name
        OR abs(a.day - b.day) <= 14 AND (a.number = b.number OR a.name = b.name OR a.{LATITUDE} = b.{LATITUDE}))"""
    key_exprs = ("a.record AS a", "b.record AS b")
    expected = rows(
        records_df.alias("a")
        .crossJoin(records_df.alias("b"))
        .filter(blocking_condition)
        .selectExpr(*key_exprs)
    )
    assert expected
    assert_rows(
        matching.generate_candidate_pairs(records_df).selectExpr(*key_exprs), expected
    )


def test_crosswalk_includes_incidents_excluded_from_candidate_join(
    spark, tmp_path, sent_to_pairing
):
    def make_reports(date_column: str, *numbers: str) -> list[dict]:
        base_report = {"data_year": 2013, date_column: "07/01/13 12:00:00"}
        return [
            base_report
            | {"row_id": int(n), "incident_number": n, "incident_name": f"Oak {n}"}
            for n in numbers
        ]

    data_dir = write_tables(
        tmp_path,
        era_b_reports=make_reports("start_date", "1", "2"),
        era_c_reports=make_reports("discovery_date", "2", "3"),
    )
    assert rows(matching.fire_id_crosswalk(spark, data_dir)) == [
        ("B", "2013_1_OAK 1", "B:2013_1_OAK 1"),
        ("B", "2013_2_OAK 2", "B:2013_2_OAK 2"),
        ("C", "2013_2_OAK 2", "B:2013_2_OAK 2"),
        ("C", "2013_3_OAK 3", "C:2013_3_OAK 3"),
    ]
    assert set(sent_to_pairing) == {"B:2013_2_OAK 2", "C:2013_2_OAK 2"}


def test_match_edges_of_heavily_duplicated_fire_are_sparsified_before_shuffle(
    spark, monkeypatch
):
    captured_dfs = []

    def component_roots_spy(edges_df):
        captured_dfs.append(edges_df)
        return component_roots(edges_df)

    monkeypatch.setattr(matching, "component_roots", component_roots_spy)
    records = [
        make_incident(era, str(n), "Oak", **{AREA: 1.0})
        for era in "BC"
        for n in range(100, 500)
    ]
    labelled_df = matching.with_fire_id(
        create_df(spark, to_ddl(STORED_COLUMNS), records)
    )
    assert rows(labelled_df, "fire_id") == [("B:2013_100_OAK",)] * len(records)
    (edges_df,) = captured_dfs
    assert edges_df.count() <= 3 * len(records)
    post_join_plan, join, _ = physical_plan(edges_df).partition("Join")
    assert join and "Exchange" not in post_join_plan


def fire(
    name: str,
    area: float | None,
    north_km: float,
    is_complex=False,
    day=JULY,
    destroyed=None,
) -> dict:
    attributes = {AREA: area, LATITUDE: 40 + north_km / 111.2, DESTROYED: destroyed}
    return make_incident(
        "C", "1", name, day, ics_id=name, ics_complex=is_complex, **attributes
    )


def test_every_complex_can_have_members_and_rejected_fire_falls_back_to_next_complex(
    spark,
):
    records = [
        fire("near", 100.0, 0, is_complex=True),
        fire("next", 100.0, -0.2, is_complex=True),
    ]
    records += [
        fire("first", 60.0, 1),
        fire("second", 50.0, 2),
        fire("small", 1.0, 3),
        fire("on next", 2.0, -0.2),
    ]
    records += [fire("left over", 49.0, 4)]
    result_df = complexes.resolve_complex_memberships(
        create_df(spark, to_ddl(STORED_COLUMNS), records)
    ).filter("complex_id IS NOT NULL")
    expected = {"first": "near", "second": "next", "small": "near", "on next": "next"}
    assert dict(rows(result_df, "ics_id", "complex_id")) == expected


def test_nested_complexes_count_each_fire_once(spark):
    records = [
        fire("outer", 100.0, 0, is_complex=True, destroyed=1.0),
        fire("inner", 30.0, 12, is_complex=True, destroyed=2.0),
        fire("in inner", 20.0, 17, destroyed=2.0),
        fire("no room", 15.0, 20),
        fire("in outer", None, 1, is_complex=None, destroyed=3.0),
        fire("too large", 200.0, 1),
        fire("too late", 1.0, 1, day=JULY + timedelta(8)),
        fire("too far", 1.0, -16),
    ]
    result_df = complexes.resolve_complex_memberships(
        create_df(spark, to_ddl(STORED_COLUMNS), records)
    )
    expected = [
        ("outer", None, None, 3, 100.0, 5.0),
        ("inner", "outer", "outer", 0, 0.0, 0.0),
        ("in inner", "inner", "outer", 0, 0.0, 0.0),
        ("in outer", "outer", "outer", 0, 0.0, 0.0),
        *(
            (name, None, None, 0, area, None)
            for name, area in {
                "no room": 15.0,
                "too large": 200.0,
                "too late": 1.0,
                "too far": 1.0,
            }.items()
        ),
    ]
    assert_rows(
        result_df.select(
            "ics_id",
            "complex_id",
            "top_complex_id",
            "n_members",
            "counted_area_km2",
            "counted_destroyed",
        ),
        expected,
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(10)
    reports = []
    for number in range(200):
        area = rng.lognormvariate(0, 0.5)
        for day in range(7):
            area *= rng.uniform(1, 1.5)
            reports.append(
                {
                    "era": "C",
                    "row_id": len(reports),
                    "ics_id": str(number),
                    "reported_at": datetime(2020, 7, 1 + day),
                    "area_km2": area,
                    "cost": area * rng.uniform(5e4, 2e5),
                    "latitude": 30 + number / 20,
                    "longitude": -120.0,
                }
            )
    expected_reasons = {
        3: "area",
        10: "cost",
        17: "location",
        24: "area",
        31: "location",
    }
    reports[3] |= {"area_km2": reports[3]["area_km2"] * 100, "cost": None}
    reports[10]["cost"] *= 1000
    reports[17]["longitude"] = -110.0
    reports[24]["area_km2"] = -1.0
    reports[31]["latitude"] = -120.0
    # Inject a cost that is normal for the fire's size but far above its other days, and a lone report in Antarctica.
    for row_id in range(49, 56):
        reports[row_id]["cost"] = reports[row_id]["area_km2"] * (
            5e5 if row_id == 52 else 2e4
        )
    reports.append(
        reports[0]
        | {"row_id": 9999, "ics_id": "lone", "latitude": -80.0, "longitude": -5.0}
    )
    expected_reasons |= {52: "cost", 9999: "location"}
    reports[40] |= dict.fromkeys(
        ["reported_at", "area_km2", "cost", "latitude", "longitude"]
    )
    schema = (
        "era string, row_id bigint, ics_id string, reported_at timestamp_ntz, "
        + ", ".join(
            f"{name} double" for name in ("area_km2", "cost", "latitude", "longitude")
        )
    )
    scores_df = anomalies.compute_anomaly_scores(create_df(spark, schema, reports))
    assert (
        dict(
            rows(
                scores_df.filter(f"rank <= {len(expected_reasons)}"),
                "row_id",
                "main_reason",
            )
        )
        == expected_reasons
    )
    assert rows(scores_df.filter("row_id = 40"), "score", "main_reason") == [
        (0.0, None)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir", "empty_dir"])
class TestNoDroppedOrDuplicatedRows:
    @pytest.fixture
    def data_dir(self, request, folder) -> str:
        return request.getfixturevalue(folder)

    def test_matching(self, spark, data_dir):
        crosswalk = matching.fire_id_crosswalk(spark, data_dir).toArrow()
        assert len(set(rows(crosswalk, "era", "ics_id"))) == crosswalk.num_rows
        id_pairs = set(rows(crosswalk, "ics_id", "fire_id"))
        assert_rows(
            [(ics_id,) for ics_id, _ in id_pairs],
            rows(run_sql(data_dir, PUBLISH_ALL_INCIDENTS_SQL), "ics_id"),
        )
        fires_df = matching.match_incidents_across_formats(spark, data_dir)
        assert_rows(
            fires_df.select("fire_id", "n_records"),
            Counter(crosswalk["fire_id"].to_pylist()).items(),
        )

    def test_complexes(self, spark, data_dir):
        result = complexes.assign_complex_members(spark, data_dir).toArrow()
        expected = run_sql(data_dir, BUILD_HISTORICAL_CORRECTED_SQL)
        assert rows(result, "ics_id", "ics_complex") == rows(
            expected, "ics_id", "ics_complex"
        )
        member_counts = Counter(
            root_id for (root_id,) in rows(result, "top_complex_id") if root_id
        )
        assert member_counts == {
            ics_id: count
            for ics_id, count in rows(result, "ics_id", "n_members")
            if count
        }

    def test_anomalies(self, spark, data_dir):
        result_df = anomalies.score_report_anomalies(spark, data_dir)
        row_count = assert_matches_sql(
            result_df.select("era", "row_id"),
            data_dir,
            f"SELECT era, row_id FROM ({REPORT_LOG_SQL})",
        )
        ranked = rows(result_df, "rank", "score")
        assert [rank for rank, _ in ranked] == list(range(1, row_count + 1))
        assert all(
            higher >= lower >= 0 for (_, higher), (_, lower) in zip(ranked, ranked[1:])
        )
