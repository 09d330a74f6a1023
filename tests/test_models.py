"""Tests for model accuracy on held-out data, label leakage and behaviour on very small inputs."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberledger.plans import models
from emberledger.plans.duplicates_sql import IGNITIONS_SQL
from emberledger.plans.historical import build_corrected_incidents
from emberledger.plans.timelines_sql import FINAL_REPORTS_SQL, TIMED_REPORTS_SQL
from emberledger.schemas import (
    ERA_C_REPORTS,
    ERA_C_STRUCTURES,
    FIPS_CODES,
    IGNITION_DATE,
    LATITUDE,
    LONGITUDE,
)
from emberledger.scratch import materialize
from emberledger.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, assert_rows, create_df, rows


def split(predictions_df):
    pdf = predictions_df.toArrow().to_pandas()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    assert len(train) >= 500 and len(test) >= 200
    return train, test


def area_under_roc(labels, scores) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def check_regions(regions_df, n_regions: int) -> float:
    """Assert that the regions form a converged k-means clustering and return the fraction of variance unexplained."""
    pdf = regions_df.toArrow().to_pandas()
    points = pdf[["latitude", "longitude"]].to_numpy()
    centroids = pdf[["centre_lat", "centre_lon"]].to_numpy()
    assert sorted(pdf.region.unique()) == list(range(1, n_regions + 1))
    distances = np.linalg.norm(points - centroids, axis=1)
    assert all(
        (distances <= np.linalg.norm(points - centroid, axis=1) + 1e-9).all()
        for centroid in np.unique(centroids, axis=0)
    )
    means = (
        pdf.groupby("region")[["latitude", "longitude"]].transform("mean").to_numpy()
    )
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.25
    return (distances**2).sum() / max(((points - points.mean(axis=0)) ** 2).sum(), 1e-9)


def test_cost_model_beats_geometric_mean_baseline(spark, sample_dir):
    train, test = split(models.impute_cost(spark, sample_dir))
    log_actual = np.log(test.actual_cost)
    assert (log_actual - np.log(test.predicted_cost)).abs().mean() <= 0.7 * (
        log_actual - np.log(train.actual_cost).mean()
    ).abs().mean()


def test_loss_model_meets_auc_threshold_on_later_years(spark, sample_dir):
    _, test = split(models.predict_structure_loss(spark, sample_dir))
    assert area_under_roc(test.had_loss, test.loss_probability) >= 0.7


def test_state_model_meets_held_out_accuracy_threshold(spark, sample_dir):
    train, test = split(models.infer_missing_state(spark, sample_dir))
    assert (test.known_state == test.predicted_state).mean() >= 0.85
    assert set(test.predicted_state) <= set(train.known_state)


def test_complex_flag_model_meets_held_out_auc_threshold(spark, sample_dir):
    _, test = split(models.infer_complex_flag(spark, sample_dir))
    assert area_under_roc(test.ics_complex, test.complex_probability) >= 0.75


def test_regions_explain_most_of_the_variance(spark, sample_dir):
    regions_df = models.fire_regions(spark, sample_dir)
    assert check_regions(regions_df, 12) <= 0.15
    points_sql = (
        f"SELECT ics_id, lat AS latitude, lon AS longitude FROM ({IGNITIONS_SQL})"
    )
    assert_matches_sql(
        regions_df.select("ics_id", "latitude", "longitude"), sample_dir, points_sql
    )


@pytest.mark.parametrize("n_points", [1, 5, 12, 13])
def test_no_region_is_empty_when_most_rows_share_one_location(spark, n_points):
    point_ids = [0] * 500 + list(range(n_points))
    schema = (
        f"ics_id string, {IGNITION_DATE} date, {LATITUDE} double, {LONGITUDE} double"
    )
    incidents_df = create_df(
        spark,
        schema,
        [
            (str(number), date(2020, 1, 1), 40 + 2**point_id / 1000, -120.0)
            for number, point_id in enumerate(point_ids)
        ],
    )
    check_regions(models.assign_ignition_regions(incidents_df), min(n_points, 12))


def test_held_out_costs_and_states_do_not_leak_into_predictions(spark, sample_dir):
    reports_df, fips_df = read_tables(spark, sample_dir, ERA_C_REPORTS, FIPS_CODES)
    perturbed_df = reports_df.withColumns(
        {
            "projected_final_im_cost": F.expr(
                "projected_final_im_cost * IF(data_year % 4 = 0, 1000, 1)"
            ),
            "poo_state_code": F.expr("IF(data_year % 4 = 0, NULL, poo_state_code)"),
            "poo_longitude": -F.col("poo_longitude"),
        }
    ).repartition(5)
    assert_rows(
        *(
            models.predict_costs(df).drop("actual_cost")
            for df in (reports_df, perturbed_df)
        )
    )
    assert_rows(
        *(
            models.predict_states(df, fips_df).drop("role", "known_state")
            for df in (reports_df, perturbed_df)
        )
    )


def test_complex_probabilities_are_invariant_to_held_out_labels_and_name_case(
    spark, sample_dir
):
    incidents_df = materialize(build_corrected_incidents(spark, sample_dir))
    perturbed_df = incidents_df.withColumns(
        {
            "ics_complex": F.expr(f"ics_complex != (year({IGNITION_DATE}) % 4 = 0)"),
            "ics_name": F.expr("' ' || lower(ics_name)"),
        }
    )
    assert_rows(
        *(
            models.predict_complex_flags(df).drop("ics_complex")
            for df in (incidents_df, perturbed_df)
        )
    )


def test_forecasts_ignore_later_reports_and_held_out_losses(spark):
    def forecast_losses(later_area: float, held_out_loss: float):
        reports, structure_rows = [], []
        for number in range(60):
            year = 2020 if number < 40 else 2023
            destroyed = float(number % 7 > 3) if number < 40 else held_out_loss
            for day, area in [(1, float(number % 7)), (2, later_area)]:
                keys = {
                    "row_id": 2 * number + day,
                    "inc209r_identifier": 2 * number + day,
                    "data_year": year,
                }
                reports.append(
                    {
                        **keys,
                        "inc_identifier": number,
                        "last_modified_date": f"7/{day}/{year} 0:00:00",
                        "curr_incident_area": area,
                    }
                )
                structure_rows.append(
                    {**keys, "qty_threatened_72": area, "qty_destroyed": destroyed}
                )
        predictions_df = models.predict_losses(
            create_df(spark, ERA_C_REPORTS.ddl, reports),
            create_df(spark, ERA_C_STRUCTURES.ddl, structure_rows),
        )
        return predictions_df.drop("had_loss")

    assert_rows(
        forecast_losses(later_area=1.0, held_out_loss=0.0),
        forecast_losses(later_area=900.0, held_out_loss=5.0),
    )


def test_every_edge_case_incident_gets_a_valid_prediction(spark, hostile_dir):
    costs_df = models.impute_cost(spark, hostile_dir)
    losses_df = models.predict_structure_loss(spark, hostile_dir)
    actual_cost_expr = "CASE WHEN projected_final_im_cost > 0 THEN projected_final_im_cost END AS actual_cost"
    assert_matches_sql(
        costs_df.select("inc_identifier", "actual_cost"),
        hostile_dir,
        f"SELECT inc_identifier, {actual_cost_expr} FROM ({FINAL_REPORTS_SQL})",
    )
    had_loss_sql = f"""
        SELECT inc_identifier, count(*) FILTER (qty_destroyed > 0 AND isfinite(qty_destroyed)) > 0 AS had_loss
        FROM ({TIMED_REPORTS_SQL}) LEFT JOIN era_c_structures USING (inc209r_identifier) GROUP BY ALL"""
    assert_matches_sql(
        losses_df.select("inc_identifier", "had_loss"), hostile_dir, had_loss_sql
    )
    assert all(0 < cost < math.inf for (cost,) in rows(costs_df, "predicted_cost"))
    assert all(
        0 <= probability <= 1 for (probability,) in rows(losses_df, "loss_probability")
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in rows(
            models.infer_complex_flag(spark, hostile_dir), "complex_probability"
        )
    )


@pytest.mark.parametrize(("train_year", "prediction"), [(2020, None), (2021, 50.0)])
def test_cost_model_handles_zero_or_one_training_row(spark, train_year, prediction):
    reports = [
        {
            "row_id": number,
            "inc_identifier": number,
            "data_year": train_year,
            "last_modified_date": "7/1/20 0:00:00",
            "projected_final_im_cost": cost,
        }
        for number, cost in enumerate([50.0, None])
    ]
    assert_rows(
        models.predict_costs(create_df(spark, ERA_C_REPORTS.ddl, reports)).select(
            "predicted_cost"
        ),
        [(prediction,)] * 2,
    )


def test_state_is_imputed_for_point_far_from_training_data(spark, hostile_dir):
    reports = [
        {
            "row_id": number,
            "inc_identifier": number,
            "data_year": 2021,
            "last_modified_date": "7/1/21 0:00:00",
            "poo_state_code": code,
            "poo_latitude": latitude,
            "poo_longitude": longitude,
        }
        for number, (code, latitude, longitude) in enumerate(
            [("1", 90.0, 180.0), (None, -90.0, 0.5)]
        )
    ]
    states_df = models.predict_states(
        create_df(spark, ERA_C_REPORTS.ddl, reports),
        read_table(spark, hostile_dir, FIPS_CODES),
    )
    assert_rows(states_df, [(0, "train", "QA", "QA"), (1, "impute", None, "QA")])


@pytest.mark.parametrize(
    "query",
    [
        models.impute_cost,
        models.predict_structure_loss,
        models.infer_missing_state,
        models.infer_complex_flag,
        models.fire_regions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_predictive_token_is_used_regardless_of_frequency_rank(spark):
    frequent_tokens_expr = "concat_ws(' ', transform(sequence(1, 40), n -> IF(pmod(hash(id, n), 2) = 0, 'word' || n, NULL)))"
    incidents_df = spark.range(1200).selectExpr(
        "string(id) AS ics_id",
        f"make_date(2000 + id % 4, 7, 1) AS {IGNITION_DATE}",
        "id % 9 = 0 AS ics_complex",
        f"{frequent_tokens_expr} || ' name' || id || IF(ics_complex, ' Complex', '') AS ics_name",
        "1D AS ics_wildfire_area",
    )
    _, test = split(models.predict_complex_flags(incidents_df))
    assert area_under_roc(test.ics_complex, test.complex_probability) >= 0.99
