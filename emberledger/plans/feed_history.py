"""History of the current table: incident versions, month-end totals, and incidents that have left the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.times import truncate_to_month
from emberledger.operators.groups import last_per_key
from emberledger.operators.ordered import (
    first_after,
    last_before,
    sum_after,
    sum_so_far,
    with_running_aggregates,
)
from emberledger.plans import feed
from emberledger.plans.current import SNAPSHOT_ORDER, STORED_COLUMNS
from emberledger.schemas import AREA, DESTROYED, FATALITIES, INCIDENT_COLUMNS
from emberledger.scratch import materialize
from emberledger.sources.snapshots import read_snapshots


def find_departed_incidents(snapshots: DataFrame) -> DataFrame:
    """Return the incidents whose dispatch area has sent an accepted snapshot since the last one that listed them."""
    accepted = feed.get_updates_with_status(snapshots).filter("status = 'accepted'")
    snapshot_incidents = materialize(
        accepted.select("ics_id", "dispatch_area", *SNAPSHOT_ORDER), "sightings"
    )
    snapshot_stats = with_running_aggregates(
        materialize(snapshot_incidents.drop("ics_id").distinct(), "downloads"),
        ["dispatch_area"],
        SNAPSHOT_ORDER,
        missing_since=first_after(F.col("fetched_at")),
        n_missed=sum_after(F.lit(1)),
    )
    updates = snapshot_incidents.filter("ics_id IS NOT NULL")
    last_seen = last_per_key(updates, ["ics_id"], SNAPSHOT_ORDER).select(
        "ics_id", "snapshot_id"
    )
    return last_seen.join(
        snapshot_stats.filter("n_missed > 0"), "snapshot_id"
    ).selectExpr(
        "ics_id",
        "dispatch_area",
        "fetched_at AS last_seen_at",
        "missing_since",
        "n_missed",
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the current table: every row version with its validity interval."""
    updates = materialize(
        feed.with_harmonized_columns(feed.get_accepted_updates(snapshots)).selectExpr(
            *STORED_COLUMNS
        ),
        "offers",
    )
    values = F.struct(*INCIDENT_COLUMNS)
    with_previous = with_running_aggregates(
        updates, ["ics_id"], SNAPSHOT_ORDER, stored=last_before(values)
    )
    changes = materialize(
        with_previous.filter(~values.eqNullSafe(F.col("stored"))).drop("stored"),
        "changes",
    )
    versioned = with_running_aggregates(
        changes,
        ["ics_id"],
        SNAPSHOT_ORDER,
        number=sum_so_far(F.lit(1)),
        valid_to=first_after(F.col("fetched_at")),
    )
    return versioned.selectExpr(
        *INCIDENT_COLUMNS,
        "int(number) AS version",
        "snapshot_id",
        "fetched_at AS valid_from",
        "valid_to",
    )


def compute_month_end_totals(snapshots: DataFrame) -> DataFrame:
    """Compute the current table's totals by state as of the end of each month.

    An incident's last update in a month is valid until the month of its next update. Updates with the same
    validity interval are pre-aggregated before the interval is exploded into months.
    """
    month = truncate_to_month(F.col("fetched_at"))
    measures = {"area_km2": AREA, "destroyed": DESTROYED, "fatalities": FATALITIES}
    latest_per_month = last_per_key(
        feed.get_accepted_updates(snapshots).withColumn("since", month),
        ["ics_id", "since"],
        SNAPSHOT_ORDER,
    )
    interval_totals = (
        feed.with_harmonized_columns(latest_per_month)
        .withColumn(
            "until",
            F.expr(
                "add_months(lead(since) OVER (PARTITION BY ics_id ORDER BY since), -1)"
            ),
        )
        .groupBy("ics_state", "since", "until")
        .agg(
            F.count("*").alias("n_incidents"),
            *(F.sum(source).alias(name) for name, source in measures.items()),
        )
        .withColumn("last_month", snapshots.agg(F.max(month)).scalar())
    )
    return (
        interval_totals.withColumn(
            "step",
            F.expr(
                "explode(sequence(0, int(months_between(nvl(until, last_month), since))))"
            ),
        )
        .groupBy(F.add_months("since", "step").alias("month"), "ics_state")
        .agg(*(F.sum(name).alias(name) for name in ("n_incidents", *measures)))
    )


def departed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incidents that remain in the current table but no longer appear in the feed."""
    return find_departed_incidents(read_snapshots(spark, data_dir))


def incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each current incident, including those overwritten by upserts."""
    return versions(read_snapshots(spark, data_dir))


def current_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season's totals by state as of the end of each month."""
    return compute_month_end_totals(read_snapshots(spark, data_dir))
