"""Anomaly scoring that ranks reports for manual review, most anomalous first.

A report's area, cost and point of origin are each compared with its incident's other days and with similar fires.
Each comparison yields an absolute robust z-score within a peer group. A field's score is its largest z-score, and the
overall score is the Euclidean norm of the three field scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.geo import distance_km, is_in_coordinate_range
from emberledger.operators.joins import salted_join
from emberledger.operators.ordered import with_global_row_number
from emberledger.operators.sets import union_by_name
from emberledger.plans.reports import ReportTables, harmonize_reports, read_reports
from emberledger.schemas import AREA, LATITUDE, LONGITUDE
from emberledger.scratch import materialize

# The z-score assigned to a negative area or cost and to out-of-range coordinates.
INVALID_VALUE_SCORE = 10.0
# Minimum standard deviation, on a log scale, so that tiny differences among near-identical reports aren't flagged.
MIN_SPREAD = 0.4
CELL_DEGREES = 2
# The distance from other fires at which a point starts to count as remote.
REMOTE_THRESHOLD_KM = 400

_COST_COLUMNS = {
    "A": "double(NULL)",
    "B": "est_final_costs",
    "C": "projected_final_im_cost",
}
_INVALID_CONDITIONS = {
    "area": "area_km2 < 0",
    "cost": "cost < 0",
    "location": "NOT on_globe",
}
_SIGNAL_CATEGORIES = {
    "area": "area",
    "cost": "cost",
    "cost_jump": "cost",
    "displacement": "location",
    "remoteness": "location",
}
# An active cell has at least this many fires, and at least this fraction of the fire-weighted mean count per cell.
_ACTIVE_CELL_MIN_FIRES = 3
_ACTIVE_CELL_MIN_SHARE = 0.02
# A normal distribution has this many standard deviations between its 10th and 90th percentiles.
_NORMAL_INTERDECILE_RANGE = 2.563
_COORDINATE_COLUMNS = ("latitude", "longitude")
_INCIDENT_DAY_KEYS = ["era", "ics_id", "day"]


def compute_anomaly_scores(reports: DataFrame) -> DataFrame:
    """Score and rank reports. Input rows have an era, row id, incident id, time, area, cost and coordinates."""
    signals = materialize(_with_signals(reports), "signals")
    baselines = _compute_baselines(signals)
    for name in _SIGNAL_CATEGORIES:
        peer_baselines = baselines.filter(f"signal = '{name}'").selectExpr(
            "era", f"peers AS {name}_peers", "centre", "spread"
        )
        signals = (
            signals.join(peer_baselines, ["era", f"{name}_peers"], "left")
            .withColumn(
                f"{name}_deviation", F.expr(f"abs({name}_signal - centre) / spread")
            )
            .drop("centre", "spread")
        )
    for field, is_invalid in _INVALID_CONDITIONS.items():
        deviations = ", ".join(
            f"{name}_deviation"
            for name in _SIGNAL_CATEGORIES
            if _SIGNAL_CATEGORIES[name] == field
        )
        score = F.expr(
            f"IF({is_invalid}, {INVALID_VALUE_SCORE}D, greatest({deviations}, 0))"
        )
        signals = signals.withColumn(f"{field}_score", score)

    score_columns = [f"{name}_score" for name in _INVALID_CONDITIONS]
    top_field = F.greatest(
        *(
            F.expr(f"struct({name}_score AS score, '{name}' AS name)")
            for name in _INVALID_CONDITIONS
        )
    )
    scored = signals.select(
        *reports.columns,
        *score_columns,
        F.sqrt(sum(F.pow(score, 2) for score in score_columns)).alias("score"),
        F.when(top_field["score"] > 0, top_field["name"]).alias("main_reason"),
    )
    return with_global_row_number(
        materialize(scored, "scores"), [-F.col("score"), "era", "row_id"], "rank"
    )


def _with_signals(reports: DataFrame) -> DataFrame:
    """Add each log-scale ``<name>_signal`` and its peer group key, ``<name>_peers``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    flagged_reports = reports.withColumns(
        {
            "day": F.expr("date(reported_at)"),
            "on_globe": is_in_coordinate_range(latitude, longitude),
        }
    )
    cell_centre = ", ".join(
        f"round({axis} / {CELL_DEGREES}) * {CELL_DEGREES} AS {axis}"
        for axis in _COORDINATE_COLUMNS
    )
    gridded_reports = materialize(
        flagged_reports.withColumn(
            "cell", F.expr(f"IF(on_globe, struct({cell_centre}), NULL)")
        )
    )
    # Aggregating to one row per day bounds each incident's window size and stops duplicates from masking an anomaly.
    daily_averages = gridded_reports.groupBy(*_INCIDENT_DAY_KEYS).agg(
        F.expr("avg(IF(day IS NULL, NULL, ln(area_km2))) AS size"),
        F.expr("avg(IF(day IS NULL, NULL, ln(cost))) AS price"),
        *(
            F.expr(f"avg(IF(on_globe, {axis}, NULL)) AS {axis}")
            for axis in _COORDINATE_COLUMNS
        ),
    )
    incident_window = "PARTITION BY era, ics_id"
    history = daily_averages.selectExpr(
        *_INCIDENT_DAY_KEYS,
        *(
            f"IF(day IS NULL, NULL, {window_function}({name}) IGNORE NULLS OVER ({incident_window} ORDER BY day)) AS {name}_{suffix}"
            for name in ("size", "price")
            for window_function, suffix in (("lag", "before"), ("lead", "after"))
        ),
        *(
            f"median({axis}) OVER ({incident_window}) AS usual_{axis}"
            for axis in _COORDINATE_COLUMNS
        ),
    )

    def clamp_to_neighbours(value: str, name: str) -> str:
        """Return SQL for the expected value: ``value`` clamped to the neighbouring days' range, or null without any."""
        lower, upper = (
            f"{function}({name}_before, {name}_after)"
            for function in ("least", "greatest")
        )
        return f"IF({lower} IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"

    displacement = distance_km(
        latitude, longitude, F.col("usual_latitude"), F.col("usual_longitude")
    )
    enriched = salted_join(
        gridded_reports, history, _INCIDENT_DAY_KEYS, spread_by="row_id"
    ).join(F.broadcast(_compute_cell_remoteness(gridded_reports)), "cell", "left")
    return enriched.withColumns(
        {
            "area_signal": F.expr(
                f"ln(area_km2) - nvl({clamp_to_neighbours('ln(area_km2)', 'size')}, 0)"
            ),
            "area_peers": F.expr(
                "2 * int(size_before IS NULL) + int(size_after IS NULL)"
            ),
            "cost_signal": F.expr("ln(cost)"),
            "cost_peers": F.expr("nvl(try_cast(floor(ln(area_km2)) AS int), -1000)"),
            "cost_jump_signal": F.expr(
                f"ln(cost) - {clamp_to_neighbours('ln(cost)', 'price')}"
            ),
            "cost_jump_peers": F.expr(
                "2 * int(price_before IS NULL) + int(price_after IS NULL)"
            ),
            "displacement_signal": F.log1p(displacement),
            "displacement_peers": F.lit(0),
            "remoteness_signal": F.log1p(F.col("remoteness_km") / REMOTE_THRESHOLD_KM),
            "remoteness_peers": F.lit(0),
        }
    )


def _compute_cell_remoteness(reports: DataFrame) -> DataFrame:
    """Compute the distance from each ``cell`` to the nearest active cell. The grid bounds the number of cells."""
    cells = (
        reports.filter("on_globe")
        .groupBy("cell")
        .agg(F.count_distinct("ics_id").alias("n"))
    )
    cells = materialize(cells, "cells")
    (weighted_mean_count,) = cells.selectExpr(
        "nvl(sum(double(n) * n) / sum(n), 0)"
    ).first()
    active_cells = cells.filter(
        F.col("n")
        >= max(_ACTIVE_CELL_MIN_FIRES, _ACTIVE_CELL_MIN_SHARE * weighted_mean_count)
    ).agg(F.collect_list("cell"))
    cell_centre = F.col("cell.latitude"), F.col("cell.longitude")
    distances = F.transform(
        "common",
        lambda other: distance_km(*cell_centre, other.latitude, other.longitude),
    )
    return cells.withColumn("common", active_cells.scalar()).select(
        "cell", F.array_min(distances).alias("remoteness_km")
    )


def _compute_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's median and robust spread per era and peer group. Rounding bounds the value cardinality."""
    stack_args = ", ".join(
        f"{name!r}, {name}_peers, rint({name}_signal * 100) / 100"
        for name in _SIGNAL_CATEGORIES
    )
    unpivoted = signals.selectExpr(
        "era",
        f"stack({len(_SIGNAL_CATEGORIES)}, {stack_args}) AS (signal, peers, value)",
    ).dropna()
    deciles = unpivoted.groupBy("era", "signal", "peers").agg(
        F.percentile("value", [0.1, 0.5, 0.9]).alias("at")
    )
    spread = f"greatest((at[2] - at[0]) / {_NORMAL_INTERDECILE_RANGE}, {MIN_SPREAD}) AS spread"
    return materialize(
        deciles.selectExpr("era", "signal", "peers", "at[1] AS centre", spread), "norms"
    )


def prepare_reports_for_scoring(tables: ReportTables) -> DataFrame:
    """Union the reports of all eras, selecting the columns needed for scoring."""
    return union_by_name(
        harmonize_reports(era, reports).selectExpr(
            "era",
            "row_id",
            "ics_id",
            "reported_at",
            f"{AREA} AS area_km2",
            f"{_COST_COLUMNS[era.letter]} AS cost",
            f"{LATITUDE} AS latitude",
            f"{LONGITUDE} AS longitude",
        )
        for era, reports in tables.items()
    )


def score_report_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived reports by how anomalous their area, cost and location are."""
    return compute_anomaly_scores(
        prepare_reports_for_scoring(read_reports(spark, data_dir))
    )
