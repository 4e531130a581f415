"""Input tables and the derived DataFrames shared by most jobs."""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from touchline.operators.dedup import keep_first
from touchline.operators.facts import (
    join_player_and_team,
    build_facts,
    get_latest_entries,
    squads,
    filter_valid_entries,
)
from touchline.operators.team_form import weekly_totals
from touchline.operators.training import (
    DEFAULT_WINDOW,
    LABEL,
    TRAINING_INPUTS,
    build_training_table,
    with_labels,
)
from touchline.schemas import (
    FACT_COLUMNS,
    FACT_ID,
    FACT_KEY,
    HISTORY_TYPES,
    PLAYER_RENAMES,
    TEAM_RENAMES,
)
from touchline.scratch import materialize
from touchline.session import run_concurrently
from touchline.sources import archive, payloads
from touchline.sources.tables import InputTables, union_with_label, standardize

# The history, player and team tables of each source format, highest priority first.
SOURCES = {
    "table": ("match_histories", "players", "teams"),
    "json": ("summary_payloads", "player_payloads", "team_payloads"),
    "csv": ("archive_lines", "archive_players", "archive_teams"),
}


class Inputs(InputTables):
    def facts(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Build the fact table. Pass the required ``columns`` to prune the rest before the shuffle."""
        return build_facts(self.histories(), self.players(), self.teams(), columns)

    @cached_property
    def training_facts(self) -> DataFrame:
        """The facts that models need, materialized once for all of a job's features and labels."""
        return materialize(self.facts(TRAINING_INPUTS))

    @cached_property
    def training_totals(self) -> DataFrame:
        """Weekly team totals of :attr:`training_facts`, materialized once for both training and prediction."""
        return materialize(weekly_totals(self.training_facts))

    def squads(self) -> DataFrame:
        return squads(self.players(), self.teams())

    def training_table(self, window: int = DEFAULT_WINDOW) -> DataFrame:
        return build_training_table(self.facts(TRAINING_INPUTS), window)

    def reusable_training_table(
        self, window: int = DEFAULT_WINDOW, labels: Sequence[str] = (LABEL,)
    ) -> DataFrame:
        """Materialize the training table for ``labels``, partitioned by season, for jobs that scan it repeatedly."""
        return materialize(
            with_labels(build_training_table(self.training_facts, window), labels),
            ["season"],
        )

    @cached_property
    def seasons_by_origin(self) -> dict[str, list[str]]:
        return run_concurrently(
            self.spark, lambda origin: self.seasons(*SOURCES[origin]), SOURCES
        )

    @cached_property
    def teams_by_origin(self) -> dict[str, DataFrame]:
        return {
            "table": self.teams(),
            "json": materialize(
                payloads.get_latest_records(
                    self.raw("team_payloads"), payloads.TEAM_FORMAT
                )
            ),
            "csv": standardize(self.raw("archive_teams"), TEAM_RENAMES),
        }

    def facts_of_all_origins(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Union the facts from all :data:`SOURCES`, tagged with ``origin`` and deduplicated by source priority."""
        columns = (
            FACT_COLUMNS
            if columns is None
            else list(dict.fromkeys([*FACT_ID, *columns]))
        )
        fields = [name for name in HISTORY_TYPES if name in (*columns, "team_h_score")]
        json_entries_df = get_latest_entries(
            filter_valid_entries(
                payloads.parse_history_entries(self.text("summary_payloads"), fields)
            )
        )
        json_players_df = payloads.get_latest_records(
            self.raw("player_payloads"), payloads.PLAYER_FORMAT
        )
        valid_lines_df = filter_valid_entries(
            archive.parse_archived_histories(
                archive.split_lines(self.raw("archive_lines"))
            )
        )
        csv_entries_df = keep_first(valid_lines_df, FACT_KEY, ["file_id", "line_no"])
        csv_players_df = standardize(self.raw("archive_players"), PLAYER_RENAMES)
        facts_by_origin = {
            "table": self.facts(columns).select(columns),
            "json": join_player_and_team(
                json_entries_df, json_players_df, self.teams_by_origin["json"], columns
            ),
            "csv": join_player_and_team(
                csv_entries_df, csv_players_df, self.teams_by_origin["csv"], columns
            ),
        }
        facts_df = union_with_label("origin", facts_by_origin)

        # Deduplication requires a shuffle, so limit it to seasons present in multiple sources.
        source_counts = Counter(
            season for seasons in self.seasons_by_origin.values() for season in seasons
        )
        is_multi_source = col("season").isin(
            [season for season, count in source_counts.items() if count > 1]
        )
        priority = array_position(lit(list(SOURCES)), col("origin"))
        return facts_df.filter(~is_multi_source).union(
            keep_first(facts_df.filter(is_multi_source), FACT_KEY, [priority])
        )
