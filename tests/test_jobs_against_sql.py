"""Compare every job with an exact result against DuckDB, on both the standard and the edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.comparison import (
    UNSCALABLE_OPERATORS,
    assert_matches_sql,
    physical_plan,
    watching_writes,
)
from touchline.plans import (
    all_seasons_sql,
    facts,
    facts_sql,
    features,
    features_sql,
    form,
    form_sql,
    ingest,
    ingest_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL_BY_JOB = {
    ingest.ingest_players: ingest_sql.LATEST_PLAYERS,
    ingest.ingest_teams: ingest_sql.LATEST_TEAMS,
    ingest.ingest_fixtures: ingest_sql.LATEST_FIXTURES,
    ingest.ingest_player_histories: ingest_sql.LISTED_PLAYERS_HISTORIES,
    ingest.flatten_histories: ingest_sql.HISTORY_ENTRIES,
    ingest.rejected_payloads: ingest_sql.INVALID_PAYLOADS,
    ingest.payload_field_drift: ingest_sql.FIELD_TYPE_PROFILE,
    ingest.refetch_list: ingest_sql.PLAYERS_TO_REFETCH,
    ingest.read_archive_csv: ingest_sql.ARCHIVED_HISTORIES,
    ingest.infer_archive_types: ingest_sql.ARCHIVE_TYPES,
    ingest.union_histories: ingest_sql.ALL_HISTORIES,
    facts.clean_histories: facts_sql.CLEAN_HISTORIES,
    facts.player_gameweeks: facts_sql.FACT_TABLE,
    facts.all_season_facts: all_seasons_sql.ALL_SEASON_FACTS,
    facts.next_gameweek: facts_sql.SEASON_PROGRESS,
    facts.player_fixtures: facts_sql.FACTS_AND_FIXTURES,
    facts.point_in_time_facts: facts_sql.FACTS_AS_OF_KICKOFF,
    facts.player_attribute_history: facts_sql.ATTRIBUTE_PERIODS,
    facts.link_players_across_seasons: facts_sql.PLAYER_LINKS,
    facts.promoted_team_priors: facts_sql.TEAM_PRIORS,
    storage.csv_table_roundtrip: storage_sql.PLAYERS_CSV_ROUND_TRIP,
    storage.parquet_table_roundtrip: storage_sql.PUBLISHED_HISTORIES,
    storage.season_overwrite: storage_sql.SEASON_LOADS,
    storage.merge_history_corrections: storage_sql.CORRECTED_MATCHES,
    storage.append_player_snapshots: storage_sql.SNAPSHOTS_PER_GAMEWEEK,
    storage.append_training_gameweek: storage_sql.EXTENDED_TRAINING_TABLE,
    quality.validate_schema: quality_sql.SCHEMA_CHECK_RESULTS,
    quality.validate_rows: quality_sql.RULE_VIOLATIONS,
    quality.quarantine_facts: quality_sql.FACT_VALIDATION_RESULTS,
    quality.table_profile: quality_sql.TABLE_PROFILES,
    quality.gameweek_coverage: quality_sql.SEASON_COVERAGE,
    quality.player_gameweek_gaps: quality_sql.GAMEWEEK_GAPS,
    quality.dropped_rows_audit: quality_sql.ROW_COUNT_RECONCILIATION,
    quality.history_fixture_mismatches: quality_sql.FIXTURE_MISMATCHES,
    quality.double_gameweek_totals: quality_sql.DOUBLE_GAMEWEEKS,
    quality.corrected_fact_differences: quality_sql.CORRECTED_POINTS,
    quality.name_hash_collisions: quality_sql.SHARED_NAME_HASHES,
    quality.availability_outcomes: quality_sql.OUTCOMES_BY_CHANCE,
    form.player_stats: form_sql.LAST_MATCH_FORM,
    form.rolling_previous: form_sql.LAST_FIVE_MEANS,
    form.rolling_next: form_sql.NEXT_FIVE_MEANS,
    form.cumulative_player_stats: form_sql.SEASON_TO_DATE,
    form.weekly_team_mean: form_sql.WEEKLY_TEAM_MEANS,
    form.expanding_points_against: form_sql.RUNNING_POINTS_AGAINST,
    form.expanding_points_by: form_sql.RUNNING_POINTS_BY,
    form.player_stats_lagged: form_sql.LAGGED_PLAYER_FORM,
    form.points_against_lagged: form_sql.LAGGED_POINTS_AGAINST,
    form.points_by_lagged: form_sql.LAGGED_POINTS_BY,
    form.form_leaderboard: form_sql.TOP_PLAYERS_BY_FORM,
    form.fixture_outlook: form_sql.FIXTURE_OUTLOOK,
    form.opponent_adjusted_ratings: form_sql.ADJUSTED_RATINGS,
    features.training_data: features_sql.TRAINING_TABLE,
    features.training_data_window_5: features_sql.FIVE_MATCH_TRAINING_TABLE,
    features.point_in_time_training_data: features_sql.TRAINING_TABLE_AS_OF_KICKOFF,
    features.gap_tolerant_features: features_sql.LATEST_EARLIER_FORM,
    features.weighted_label: features_sql.WEIGHTED_LABELS,
    features.upcoming_features: features_sql.NEXT_GAMEWEEK_FEATURES,
    features.model_inputs: features_sql.TRAIN_AND_TEST_ROWS,
    features.one_hot_categories: features_sql.CATEGORY_SLOTS,
    features.standard_scale: features_sql.SCALED_FEATURES,
    features.assemble_features: features_sql.MODEL_MATRIX,
    features.feature_label_correlation: features_sql.LABEL_CORRELATIONS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    modelling.baseline_r2: modelling_sql.NAIVE_PREDICTOR_SCORES,
    streams.stream_ingest_histories: streams_sql.CURRENT_HISTORIES,
    streams.stream_player_gameweeks: streams_sql.CURRENT_FACTS,
    streams.stream_player_form: streams_sql.CURRENT_PLAYER_FORM,
    streams.stream_team_form: streams_sql.CURRENT_TEAM_FORM,
    streams.stream_latest_players: streams_sql.CURRENT_PLAYERS,
    streams.stream_quality_monitor: streams_sql.DAILY_QUALITY,
}


def assert_scalable(plan):
    assert not UNSCALABLE_OPERATORS.search(plan)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one uses only a core or two."""

    @inheritable_thread_target(spark)
    def compare(job, data_dir):
        result = job(spark, data_dir)
        assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], data_dir)
        assert_scalable(physical_plan(result))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    with watching_writes(assert_scalable):
        yield {
            (case["job"], case["tables"]): pool.submit(
                compare, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_league", "awkward_league"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql(comparisons, job, tables):
    comparisons[job, tables].result()
