"""Models that estimate values missing from the reports: cost, risk of loss, state, complex flag and region.

Every supervised job records each row's split in ``role``. It fits on the ``train`` rows only, holds out whole years
as ``test`` rows so that accuracy can be evaluated from the output, and predicts for all rows, including those
marked ``impute``. The regressions are solved with normal equations, which need few passes over the data and give
the same model regardless of partitioning.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger import schemas
from emberledger.functions.geo import (
    has_coordinates,
    is_in_coordinate_range,
    to_western_longitude,
)
from emberledger.functions.text import normalize_text
from emberledger.operators.joins import salted_join
from emberledger.operators.regions import with_region, with_majority_label
from emberledger.plans.duplicates import ORIGIN_COLUMNS, ignitions
from emberledger.plans.historical import build_corrected_incidents
from emberledger.plans.losses import REPORT_ID
from emberledger.plans.places import with_state
from emberledger.plans.timelines import (
    INCIDENT_ID,
    TIME_ORDER,
    final_reports,
    get_timestamped_reports,
)
from emberledger.schemas import AREA, IGNITION_DATE
from emberledger.scratch import materialize
from emberledger.sources.tables import read_table, read_tables

HOLD_OUT_EVERY_YEARS = 4
FIRST_FORECAST_YEAR = 2022
N_REGIONS = 12

_RIDGE_REG_PARAM = 1e-3
_WORD_FOLDS = 5
# Smoothing pseudo-count that shrinks rare words toward the base rate.
_WORD_PRIOR_WEIGHT = 10
_WORD_AGGREGATIONS = {"strongest_word": F.max, "weakest_word": F.min}


def predict_costs(reports: DataFrame) -> DataFrame:
    """Predict each incident's final cost from its final report's area, complex flag and year, fitting on log cost."""
    features = [
        *_log_features("curr_incident_area"),
        "single_complex_flag <=> 'C'",
        "(data_year - 2020) / 10",
    ]
    examples = materialize(
        final_reports(reports)
        .withColumn(
            "actual_cost",
            F.expr("IF(projected_final_im_cost > 0, projected_final_im_cost, NULL)"),
        )
        .select(
            INCIDENT_ID,
            _assign_split("actual_cost", "data_year"),
            "actual_cost",
            _assemble_features(features),
        ),
        "examples",
    )
    predictions = _with_prediction(examples, F.log("actual_cost"), "gaussian")
    return predictions.selectExpr(
        INCIDENT_ID, "role", "actual_cost", "exp(prediction) AS predicted_cost"
    )


def predict_losses(reports: DataFrame, structures: DataFrame) -> DataFrame:
    """Predict whether an incident will ever report a destroyed structure, using only its first report."""
    report_losses = (
        structures.filter(f"{REPORT_ID} IS NOT NULL")
        .groupBy(REPORT_ID)
        .agg(
            F.expr("bool_or(qty_destroyed > 0) AS has_loss"),
            F.max("qty_threatened_72").alias("threatened"),
        )
    )
    first_report_columns = (
        "data_year",
        "threatened",
        "curr_incident_area",
        "projected_final_im_cost",
        "single_complex_flag",
    )
    incidents = (
        salted_join(
            get_timestamped_reports(reports),
            report_losses,
            [REPORT_ID],
            spread_by="row_id",
        )
        .groupBy(INCIDENT_ID)
        .agg(
            F.min(F.struct(*TIME_ORDER, *first_report_columns)).alias("first"),
            F.expr("bool_or(has_loss IS TRUE) AS had_loss"),
        )
        .select("*", "first.*")
    )
    features = [
        *_log_features("greatest(threatened, 0) + 1"),
        "threatened IS NULL",
        *_log_features("curr_incident_area"),
        *_log_features("projected_final_im_cost"),
        "single_complex_flag <=> 'C'",
    ]
    split = F.expr(f"IF(data_year < {FIRST_FORECAST_YEAR}, 'train', 'test') AS role")
    examples = materialize(
        incidents.select(INCIDENT_ID, split, "had_loss", _assemble_features(features)),
        "examples",
    )
    predictions = _with_prediction(examples, F.col("had_loss"), "binomial")
    return predictions.selectExpr(
        INCIDENT_ID, "role", "had_loss", "prediction AS loss_probability"
    )


def predict_states(reports: DataFrame, fips: DataFrame) -> DataFrame:
    """Predict each geolocated incident's state by majority vote of the incidents near its final point of origin."""
    latitude = F.col("poo_latitude")
    longitude = to_western_longitude("poo_longitude")
    geolocated = final_reports(reports).filter(
        has_coordinates(latitude, longitude)
        & is_in_coordinate_range(latitude, longitude)
    )
    columns = {
        "known_state": F.col("state"),
        "latitude": latitude,
        "longitude": longitude,
    }
    labelled = with_state(geolocated, fips).withColumns(columns)
    points = materialize(
        labelled.select(INCIDENT_ID, _assign_split("state", "data_year"), *columns),
        "points",
    )
    predictions = with_majority_label(
        points,
        points.filter("role = 'train'"),
        label="known_state",
        prediction="predicted_state",
    )
    return predictions.drop("latitude", "longitude")


def predict_complex_flags(incidents: DataFrame) -> DataFrame:
    """Predict whether an incident is a complex from its area and the target-encoded words in its name."""
    words = F.array_distinct(
        F.regexp_extract_all(
            normalize_text(F.nvl("ics_name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
        )
    )
    split = _assign_split("ics_complex", f"year({IGNITION_DATE})")
    tokenized = materialize(
        incidents.select("ics_id", split, "ics_complex", words.alias("words"), AREA),
        "names",
    )
    features = _assemble_features(
        [*_log_features(AREA), *(f"nvl({name}, 0)" for name in _WORD_AGGREGATIONS)]
    )
    examples = tokenized.join(
        _compute_word_log_odds(tokenized), "ics_id", "left"
    ).select("ics_id", "role", "ics_complex", features)
    predictions = _with_prediction(
        materialize(examples, "examples"), F.col("ics_complex"), "binomial"
    )
    return predictions.selectExpr(
        "ics_id", "role", "ics_complex", "prediction AS complex_probability"
    )


def assign_ignition_regions(
    incidents: DataFrame, n_regions: int = N_REGIONS
) -> DataFrame:
    """Cluster geolocated incidents into ``n_regions`` compact regions."""
    return with_region(
        ignitions(incidents).selectExpr("id AS ics_id", "latitude", "longitude"),
        n_regions,
    )


def _compute_word_log_odds(tokenized: DataFrame) -> DataFrame:
    """Score words by their log odds ratio for the complex flag in training, and return each incident's max and min.

    Training rows are scored out of fold to avoid target leakage, which would make rare words look highly predictive.
    """
    (base_rate,) = (
        tokenized.filter("role = 'train'")
        .selectExpr("(count_if(ics_complex) + 1) / (count(*) + 2)")
        .first()
    )
    fold = f"IF(role = 'train', pmod(xxhash64(ics_id), {_WORD_FOLDS}), {_WORD_FOLDS}) AS fold"
    incident_words = tokenized.selectExpr(
        "ics_id", "ics_complex", fold, "explode(words) AS word"
    )

    def out_of_fold_log_odds(held_out_fold: int) -> Column:
        n_positive, n_negative = (
            F.count_if(F.expr(f"fold != {held_out_fold} AND ics_complex = {flag}"))
            for flag in (True, False)
        )
        return F.log(
            (n_positive / base_rate + _WORD_PRIOR_WEIGHT)
            / (n_negative / (1 - base_rate) + _WORD_PRIOR_WEIGHT)
        )

    log_odds_by_fold = F.array(
        *map(out_of_fold_log_odds, range(_WORD_FOLDS + 1))
    ).alias("by_fold")
    word_weights = (
        incident_words.filter(f"fold < {_WORD_FOLDS}")
        .groupBy("word")
        .agg(log_odds_by_fold)
    )
    weight = F.expr("nvl(by_fold[int(fold)], 0)")
    by_incident = salted_join(
        incident_words, word_weights, ["word"], spread_by="ics_id"
    ).groupBy("ics_id")
    return by_incident.agg(
        *(agg_func(weight).alias(name) for name, agg_func in _WORD_AGGREGATIONS.items())
    )


def _assign_split(label: str, year: str) -> Column:
    is_test_year = f"{year} % {HOLD_OUT_EVERY_YEARS} = 0"
    return F.expr(
        f"CASE WHEN {label} IS NULL THEN 'impute' WHEN {is_test_year} THEN 'test' ELSE 'train' END AS role"
    )


def _log_features(measure: str) -> list[str]:
    """Return a zero-filled log transform and its missing-value indicator, so that nulls don't drop rows."""
    return [f"nvl(ln({measure}), 0)", f"ln({measure}) IS NULL"]


def _assemble_features(expressions: list[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'double({feature})' for feature in expressions)}) AS features"
    )


def _with_prediction(examples: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit a ridge regression on the training rows and add ``prediction``, clipped to the training label range."""
    dataset = examples.withColumns(
        {"label": label.cast("double"), "features": array_to_vector(F.col("features"))}
    )
    train = dataset.filter("role = 'train'")
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return dataset.withColumn("prediction", F.lit(min_label).cast("double"))
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_REG_PARAM, tol=1e-4
    ).fit(train)
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(dataset).withColumn("prediction", clipped)


def impute_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the final response cost for era C incidents with no reported cost."""
    return predict_costs(read_table(spark, data_dir, schemas.ERA_C_REPORTS))


def predict_structure_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from an incident's first report whether it will destroy structures."""
    return predict_losses(
        *read_tables(spark, data_dir, schemas.ERA_C_REPORTS, schemas.ERA_C_STRUCTURES)
    )


def infer_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the state from the point of origin for era C incidents with a missing or unknown state code."""
    return predict_states(
        *read_tables(spark, data_dir, schemas.ERA_C_REPORTS, schemas.FIPS_CODES)
    )


def infer_complex_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which incidents are complexes where the flag is missing, as in all of era A."""
    return predict_complex_flags(
        build_corrected_incidents(
            spark, data_dir, "ics_id", IGNITION_DATE, "ics_name", AREA, "ics_complex"
        )
    )


def fire_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all ignition points into twelve regions, independently of any format's state field."""
    return assign_ignition_regions(
        build_corrected_incidents(spark, data_dir, *ORIGIN_COLUMNS)
    )
