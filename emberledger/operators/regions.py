"""Region assignment for ``latitude``/``longitude`` points, by nearest-neighbour classification or k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberledger.operators.groups import first_per_key
from emberledger.scratch import materialize

Point = tuple[float, float]

CELLS_PER_DEGREE = 4
# Block widths in cells, from finest to coarsest. Three of the largest blocks span the globe.
_BLOCK_WIDTHS_IN_CELLS = (1, 2, 4, 8, 16, 64, 2048)
_FREQUENCY_EXPONENT = 0.1

MAX_CENTRE_DRIFT = 0.1


def with_majority_label(
    points: DataFrame, labelled_points: DataFrame, label: str, prediction: str
) -> DataFrame:
    """Predict each point's ``label`` from nearby ``labelled_points``, or null if there are none at all.

    This is a grid-based nearest-neighbour classifier. For each cell, it finds the smallest 3 x 3 block neighbourhood
    containing labelled points and picks the label with the nearest per-block centroid, weighted slightly towards
    frequent labels. After the first aggregation, data size is bounded by the number of cells on the globe, as is the
    lookup table that is broadcast back to the points.
    """
    cell_columns = {
        axis: F.floor(F.col(name) * CELLS_PER_DEGREE)
        for axis, name in (("_y", "latitude"), ("_x", "longitude"))
    }
    block_keys = ["width", "block_y", "block_x"]

    def explode_blocks(cells: DataFrame) -> DataFrame:
        exploded = cells.selectExpr(
            "*", f"explode(array{_BLOCK_WIDTHS_IN_CELLS}) AS width"
        )
        return exploded.selectExpr(
            "*", "floor(_y / width) AS block_y", "floor(_x / width) AS block_x"
        )

    centroid_exprs = (
        "sum(count) AS n",
        "sum(_y * count) / sum(count) AS mean_y",
        "sum(_x * count) / sum(count) AS mean_x",
    )
    label_centroids = (
        explode_blocks(
            labelled_points.withColumns(cell_columns)
            .groupBy(*cell_columns, label)
            .count()
        )
        .groupBy(*block_keys, F.col(label).alias(prediction))
        .agg(*map(F.expr, centroid_exprs))
        .withColumn("block_y", F.expr("explode(sequence(block_y - 1, block_y + 1))"))
        .withColumn("block_x", F.expr("explode(sequence(block_x - 1, block_x + 1))"))
    )
    gridded_points = points.withColumns(cell_columns)
    candidates = explode_blocks(gridded_points.select(*cell_columns).distinct()).join(
        label_centroids, block_keys
    )
    score = F.expr(
        f"pow(n, {_FREQUENCY_EXPONENT}) / (1 + pow(_y - mean_y, 2) + pow(_x - mean_x, 2))"
    )
    cell_labels = first_per_key(
        candidates, list(cell_columns), ["width", score.desc(), prediction]
    ).select(*cell_columns, prediction)
    return gridded_points.join(
        F.broadcast(cell_labels), list(cell_columns), "left"
    ).drop(*cell_columns)


def with_region(points: DataFrame, n_regions: int, seed: int = 0) -> DataFrame:
    """Add a 1-based k-means ``region`` and its ``centre_lat`` and ``centre_lon``. Distances are in degrees.

    MLlib may stop early or leave a cluster empty, so its centres are refined afterwards. Each iteration moves the
    centres to their cluster means and reseeds one empty cluster with the point farthest from its centre, until no
    cluster is empty and every centre is within ``MAX_CENTRE_DRIFT`` of its mean.
    """
    sites = materialize(
        points.groupBy("latitude", "longitude").agg(F.count("*").alias("weight")),
        "sites",
    )
    centres = sorted(
        (site.latitude, site.longitude) for site in sites.take(n_regions + 1)
    )
    n_clusters = min(len(centres), n_regions)
    if len(centres) > n_regions:
        vectors = sites.select(
            "weight",
            array_to_vector(F.array("latitude", "longitude")).alias("features"),
        )
        model = KMeans(
            k=n_regions,
            weightCol="weight",
            tol=MAX_CENTRE_DRIFT / 2,
            maxIter=100,
            seed=seed,
        ).fit(vectors)
        centres = sorted(
            (float(latitude), float(longitude))
            for latitude, longitude in model.clusterCenters()
        )
    while centres:
        agg_exprs = (
            "sum(latitude * weight) / sum(weight) AS latitude",
            "sum(longitude * weight) / sum(weight) AS longitude",
            "max(struct(squared_distance, latitude, longitude)) AS farthest",
        )
        regions = (
            _assign_nearest_centre(sites, centres)
            .groupBy("region")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        means = {
            region.region: (region.latitude, region.longitude) for region in regions
        }
        if len(means) == n_clusters and all(
            math.dist(mean, centres[region_id - 1]) <= MAX_CENTRE_DRIFT
            for region_id, mean in means.items()
        ):
            break
        reseeded_centres = (
            [tuple(max(region.farthest for region in regions)[1:])]
            if len(means) < n_clusters
            else []
        )
        centres = sorted([*means.values(), *reseeded_centres])
    return _assign_nearest_centre(points, centres or [(0.0, 0.0)]).drop(
        "squared_distance"
    )


def _assign_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    centre_structs = ", ".join(
        f"struct(pow(latitude - {lat!r}D, 2) + pow(longitude - {lon!r}D, 2) AS squared_distance,"
        f" {region_id} AS region, {lat!r}D AS centre_lat, {lon!r}D AS centre_lon)"
        for region_id, (lat, lon) in enumerate(centres, start=1)
    )
    return points.selectExpr("*", f"inline(array(array_min(array({centre_structs}))))")
