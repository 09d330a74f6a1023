"""Entity resolution: produce one record per fire, even when its id differs between formats.

Fires from 2002, 2013 and late 2024 were filed in two formats, sometimes with a different name, number or start year.
Rows that share an id are known matches. The job estimates match weights from these and the other candidate pairs.
Each connected component of likely matches is one fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberledger.functions.geo import distance_km
from emberledger.functions.text import NULL_PLACEHOLDER, normalize_text
from emberledger.operators.components import (
    component_roots,
    sparsify_edges,
    with_component,
)
from emberledger.operators.joins import PAIRS_PER_TILE, grid_join, salted_join
from emberledger.operators.linkage import (
    Comparison,
    with_comparison_levels,
    with_match_probability,
)
from emberledger.operators.sets import union_by_name
from emberledger.plans.current import corrected_current_incidents
from emberledger.plans.formats import DEFAULT_AS_OF, ERAS, Corrections
from emberledger.plans.historical import build_historical_incidents
from emberledger.schemas import (
    AREA,
    HISTORICAL_COLUMNS,
    IGNITION_DATE,
    LATITUDE,
    LONGITUDE,
)
from emberledger.scratch import materialize
from emberledger.sources.tables import read_archive

# Era code for the feed. It sorts after the archive eras because the feed is the newest format.
FEED_ERA = "F"
MATCH_THRESHOLD = 0.5
MAX_DAYS_APART = 14

_FORMATS = (*(era.letter for era in ERAS), FEED_ERA)

# Records are compared only if they share a blocking key. Dated keys also require dates within MAX_DAYS_APART.
_UNDATED_BLOCKING_KEYS = ("'id ' || ics_id", "'both ' || number || ' ' || name")
_DATED_BLOCKING_KEYS = (
    "'number ' || number",
    "'name ' || name",
    f"'place ' || floor({LATITUDE} * 10) || ' ' || floor({LONGITUDE} * 10)",
)
_DAYS_PER_PERIOD = 2 * MAX_DAYS_APART + 1
_TILE_POSITION = ("tile_row", "tile_column")

# The harmonized columns required for matching.
_MATCHED_COLUMNS = (
    "era",
    "ics_id",
    "ics_name",
    IGNITION_DATE,
    "ics_state",
    AREA,
    LATITUDE,
    LONGITUDE,
)


def with_fire_id(records: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Add the resolved ``fire_id`` to harmonized rows, which must be unique on (``era``, ``ics_id``)."""
    prepared = materialize(with_match_fields(records), "records")
    pairs = generate_candidate_pairs(prepared)
    tile_columns = pairs.drop("a", "b").columns
    matches = _score_pairs(pairs).filter(F.col("match_probability") >= threshold)
    # Matches grow quadratically with a fire's record count, so sparsify the edges in the task that produces them.
    edges = sparsify_edges(
        matches.select("record_a", "record_b", *tile_columns), within=tile_columns
    )
    return with_component(prepared, "record", component_roots(edges), "fire_id")


def build_golden_records(resolved_records: DataFrame) -> DataFrame:
    """Merge each fire's rows into a golden record, taking the highest-priority non-null value for each column.

    Rows with a complete id take priority over those with an ``NA`` part, then newer formats over older ones.
    """
    priority = (
        "struct(day IS NOT NULL AND number IS NOT NULL AND name IS NOT NULL, record)"
    )
    return (
        resolved_records.withColumn("merit", F.expr(priority))
        .groupBy("fire_id")
        .agg(
            F.expr("array_join(sort_array(collect_set(era)), '') AS formats"),
            F.count("*").alias("n_records"),
            *(
                F.expr(f"max_by({name}, IF({name} IS NULL, NULL, merit)) AS {name}")
                for name in HISTORICAL_COLUMNS
            ),
        )
    )


def with_match_fields(records: DataFrame) -> DataFrame:
    """Add a unique ``record`` key, the ignition ``day``, and normalized ``name`` and ``number`` (null if missing)."""
    name = normalize_text("ics_name")
    id_suffix = F.regexp_replace("ics_id", r"\A[^_]*_", "")
    number = F.left(
        id_suffix,
        F.length(id_suffix) - F.length(F.nvl(name, F.lit(NULL_PLACEHOLDER))) - 1,
    )
    return records.withColumns(
        {
            "record": F.expr("era || ':' || ics_id"),
            "day": F.unix_date(IGNITION_DATE),
            "name": F.nullif(
                F.regexp_replace(name, r"(?U)\bFIRE\z|[^\p{L}\p{N}]", ""), F.lit("")
            ),
            "number": F.nullif(
                F.regexp_replace(
                    F.upper(number), rf"\A(?:0+|{NULL_PLACEHOLDER}\z)", ""
                ),
                F.lit(""),
            ),
        }
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate record pairs that share a block, with ``a`` from an older format and ``b`` from a newer one.

    The newer format is part of the join key, so records of the same format are never paired, however large the block.
    Each pair is kept only in its first shared block, which deduplicates pairs without shuffling or materializing them.
    The remaining columns identify the pair's grid join tile, by which the result is partitioned.
    """
    fields = f"struct(record, ics_id, day, number, name, ics_state, {AREA}, {LATITUDE}, {LONGITUDE}, blocks) AS fields"
    candidates = records.withColumn("record_hash", F.xxhash64("record")).join(
        _find_shared_blocks(records), "record_hash"
    )
    packed = candidates.withColumn("blocks", _blocking_keys()).selectExpr(
        fields, "era", "kind", "period", "newer_era"
    )
    entries = materialize(packed, "entries").withColumns(
        {"block": F.expr("fields.blocks[kind]"), "dated": _blocking_day("fields.day")}
    )
    join_keys = ["block", "newer_era", "period"]
    older = entries.filter("era < newer_era").selectExpr(
        "fields AS a", *join_keys, "dated", "kind"
    )
    newer = entries.filter(f"era = newer_era AND period = {_period(0)}")
    newer = newer.selectExpr("fields AS b", *join_keys, "dated AS dated_b")
    pairs = grid_join(
        older, newer, join_keys, "a.record", "b.record", PAIRS_PER_TILE, _TILE_POSITION
    )
    when_clauses = (
        f"WHEN a.blocks[{i}] = b.blocks[{i}] THEN {i}"
        for i in range(len(_UNDATED_BLOCKING_KEYS + _DATED_BLOCKING_KEYS))
    )
    first_shared_block = f"CASE {' '.join(when_clauses)} END"
    unique_pairs = pairs.filter(
        f"abs(dated - dated_b) <= {MAX_DAYS_APART} AND kind = {first_shared_block}"
    )
    return unique_pairs.select("a", "b", *join_keys, *_TILE_POSITION)


def _find_shared_blocks(records: DataFrame) -> DataFrame:
    """Return each block ``kind``, ``period`` and ``newer_era`` in which a ``record_hash`` has a candidate match.

    Most blocks contain only one format. The rest can be found from hashes alone, so full records are shuffled only for
    those blocks. A hash collision may shuffle a record unnecessarily, but never drops or adds a pair.
    """
    era_bits = {era: 1 << index for index, era in enumerate(_FORMATS)}
    era_bit_cases = " ".join(
        f"WHEN {era!r} THEN {bit}" for era, bit in era_bits.items()
    )
    block_entries = (
        records.select(
            "record",
            "era",
            "day",
            F.posexplode(_blocking_keys()).alias("kind", "block"),
        )
        .filter("block IS NOT NULL")
        .withColumn("dated", _blocking_day("day"))
        .withColumn(
            "period",
            F.expr(
                f"explode(sequence({_period(-MAX_DAYS_APART)}, {_period(MAX_DAYS_APART)}))"
            ),
        )
        .selectExpr(
            "xxhash64(record) AS record_hash",
            "xxhash64(block, period) AS spot",
            "kind",
            "period",
            f"CASE era {era_bit_cases} END AS visitor",
            f"IF(period = {_period(0)}, visitor, 0) AS host",
        )
    )
    block_eras = block_entries.groupBy("spot").agg(
        F.min("visitor").alias("oldest"), F.bit_or("host").alias("hosts")
    )
    era_structs = ", ".join(
        f"struct({era!r} AS newer_era, {bit} AS newer)" for era, bit in era_bits.items()
    )
    return (
        salted_join(
            block_entries,
            block_eras.filter("hosts > oldest"),
            ["spot"],
            spread_by="record_hash",
            how="inner",
        )
        .selectExpr("*", f"inline(array({era_structs}))")
        .filter("(hosts & newer) > visitor OR (host = newer AND host > oldest)")
        .select("record_hash", "kind", "period", "newer_era")
        .distinct()
    )


def _blocking_keys() -> Column:
    return F.array(*map(F.expr, _UNDATED_BLOCKING_KEYS + _DATED_BLOCKING_KEYS))


def _blocking_day(day: str) -> Column:
    """Return ``day`` for dated blocking keys, or a constant mid-period day for undated ones."""
    return F.expr(f"IF(kind < {len(_UNDATED_BLOCKING_KEYS)}, {MAX_DAYS_APART}, {day})")


def _period(offset_days: int) -> str:
    return f"floor((dated + {offset_days}) / {_DAYS_PER_PERIOD})"


def _score_pairs(pairs: DataFrame) -> DataFrame:
    candidates = pairs.selectExpr(
        "*",
        "a.record AS record_a",
        "b.record AS record_b",
        "a.ics_id = b.ics_id AS same_id",
    )
    comparisons = _build_comparisons()
    return with_match_probability(
        with_comparison_levels(candidates, comparisons), comparisons, certain="same_id"
    )


def _build_comparisons() -> dict[str, Comparison]:
    def bucketize(difference: Column, *thresholds: float) -> Column:
        return sum((difference > threshold).cast("int") for threshold in thresholds)

    distance = distance_km(
        *(F.col(f"{side}.{axis}") for side in "ab" for axis in (LATITUDE, LONGITUDE))
    )
    edit_ratio = F.expr(
        "levenshtein(a.name, b.name) / greatest(length(a.name), length(b.name))"
    )
    log_area_ratio = F.expr(f"abs(ln(a.{AREA}) - ln(b.{AREA}))")
    return {
        "number_level": Comparison(
            F.expr("int(a.number != b.number)"), (0.9, 0.1), (0.05, 0.95)
        ),
        "name_level": Comparison(
            bucketize(edit_ratio, 0, 0.5), (0.8, 0.15, 0.05), (0.05, 0.05, 0.9)
        ),
        "day_level": Comparison(
            bucketize(F.expr("abs(a.day - b.day)"), 0, 2),
            (0.8, 0.15, 0.05),
            (0.2, 0.4, 0.4),
        ),
        "place_level": Comparison(
            bucketize(distance, 2, 20), (0.8, 0.15, 0.05), (0.2, 0.5, 0.3)
        ),
        "area_level": Comparison(
            bucketize(log_area_ratio, 0.2, 1.5), (0.6, 0.3, 0.1), (0.1, 0.3, 0.6)
        ),
        "state_level": Comparison(
            F.expr("int(a.ics_state != b.ics_state)"), (0.95, 0.05), (0.7, 0.3)
        ),
    }


def _load_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    one_row_per_id_and_era = Corrections(chronological=True, key_by_id=True)
    historical = build_historical_incidents(
        read_archive(spark, data_dir), DEFAULT_AS_OF, one_row_per_id_and_era
    )
    return union_by_name(
        [
            historical,
            corrected_current_incidents(spark, data_dir).withColumn(
                "era", F.lit(FEED_ERA)
            ),
        ]
    )


def match_incidents_across_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link archive and feed rows that describe the same fire, and merge each cluster into a golden record."""
    return build_golden_records(with_fire_id(_load_all_formats(spark, data_dir)))


def fire_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each format's incident ids to their resolved ``fire_id``."""
    records = _load_all_formats(spark, data_dir).select(*_MATCHED_COLUMNS)
    return with_fire_id(records).select("era", "ics_id", "fire_id")
