"""Jobs that validate, profile and audit the data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audits, profiling, validation
from touchline.operators.identity import find_shared_name_hashes
from touchline.operators.player_form import rolling_means
from touchline.operators.snapshots import outcomes_by_chance
from touchline.operators.training import (
    DEFAULT_WINDOW,
    build_training_table,
    with_split,
)
from touchline.plans import outputs
from touchline.plans.ingest import infer_archive_types
from touchline.plans.inputs import Inputs
from touchline.schemas import FACT_ID, STANDARD_STATS
from touchline.scratch import materialize
from touchline.sources.store import open_store
from touchline.sources.tables import create_literal_df


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fact table, the raw histories and each archived season against the declared schema."""
    inputs = Inputs(spark, data_dir)
    typed_tables = {
        outputs.FACTS: inputs.facts(),
        "match_histories": inputs.raw("match_histories"),
    }
    columns = [
        {"table_name": table_name, "column_name": column_name, "actual_type": data_type}
        for table_name, df in typed_tables.items()
        for column_name, data_type in df.dtypes
    ]
    archive_types = infer_archive_types(spark, data_dir).select(
        "season", "column_name", "inferred_type"
    )
    actual_types = create_literal_df(
        spark, columns, "table_name string, column_name string, actual_type string"
    )
    return validation.compare_schemas(actual_types.union(archive_types))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and gameweek range violations in the fact table, per season and rule."""
    return validation.count_violations(Inputs(spark, data_dir).facts())


def quarantine_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid fact rows and quarantine invalid ones, recording which columns failed validation.

    The ``verdict=valid`` and ``verdict=quarantined`` partitions of ``checked_facts`` are written in a
    single pass, so they always come from the same run and each row is in exactly one.
    """
    store = open_store(spark, output_dir)
    facts = Inputs(spark, data_dir).facts()
    validation.require_types(facts, outputs.FACTS)
    store.write(
        "checked_facts", validation.with_validation_status(facts), ["verdict", "season"]
    )
    return store.read("checked_facts").select(*FACT_ID, "verdict", "failed_columns")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact, player form and training tables per season: row and column counts, types and null counts."""
    facts = materialize(Inputs(spark, data_dir).facts())
    tables = {
        outputs.FACTS: facts,
        outputs.PLAYER_STATS: rolling_means(facts, DEFAULT_WINDOW),
        outputs.TRAINING: build_training_table(facts),
    }
    profiles = [profiling.profile_columns(df, name) for name, df in tables.items()]
    return reduce(lambda acc, profile: acc.unionByName(profile), profiles)


def gameweek_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's gameweek range and the gameweeks within it that have no fact rows."""
    return audits.season_coverage(Inputs(spark, data_dir).facts([]))


def player_gameweek_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each player's gameweek sequence. The match after a gap has no player form features for training."""
    inputs = Inputs(spark, data_dir)
    return audits.find_gaps(inputs.histories(), inputs.squads())


def dropped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw history row counts by outcome: unplayed, duplicate, unmatched player, unmatched team or kept."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_row_counts(
        inputs.histories(), inputs.players(), inputs.teams()
    )


def history_fixture_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played history rows whose fixture is unknown or has a different gameweek, opponent or score."""
    inputs = Inputs(spark, data_dir)
    return audits.find_fixture_mismatches(inputs.histories(), inputs.fixtures())


def double_gameweek_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the points lost by deduplicating the fact table to each player's first match per gameweek."""
    return audits.find_double_gameweeks(Inputs(spark, data_dir).histories())


def corrected_fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose points a later fetch corrected, to measure the label error from keeping the first record."""
    inputs = Inputs(spark, data_dir)
    facts = materialize(inputs.facts(["fixture", "history_id", "total_points"]))
    return audits.find_points_corrections(with_split(facts, facts), inputs.histories())


def name_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name hashes shared by players in a season, distinguishing identical names from true hash collisions."""
    return find_shared_name_hashes(Inputs(spark, data_dir).players())


def availability_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the chance of playing published before kickoff with actual appearances and points."""
    inputs = Inputs(spark, data_dir)
    return outcomes_by_chance(
        inputs.facts(["kickoff_time", "minutes", "total_points"]), inputs.snapshots()
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each standard stat per season and position, within a relative rank error of 0.001."""
    facts = Inputs(spark, data_dir).facts(["element_type", "minutes", *STANDARD_STATS])
    return profiling.stat_quantiles(facts, STANDARD_STATS)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active players from raw histories: per gameweek, over the last five and season to date."""
    return profiling.estimate_active_players(Inputs(spark, data_dir).histories())
