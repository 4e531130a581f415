"""Full refresh pipeline that builds every output of each season from the landed JSON."""

import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from touchline.models import seasonal
from touchline.models.boosting import Boosting
from touchline.operators import schedule
from touchline.operators.facts import join_player_and_team, squads
from touchline.operators.seasons import list_seasons, filter_seasons
from touchline.operators.training import (
    CURRENT_POINTS,
    DEFAULT_TRAIN_SHARE,
    DEFAULT_WINDOW,
    LONG_RANGE_LABELS,
    require_labels,
    with_labels,
)
from touchline.plans import outputs
from touchline.scratch import materialize
from touchline.session import run_concurrently
from touchline.sources.store import Store, open_store
from touchline.sources.tables import InputTables, create_literal_df

logger = logging.getLogger(__name__)

OUTPUT_NAMES = [
    outputs.PLAYERS,
    outputs.TEAMS,
    outputs.FIXTURES,
    outputs.HISTORIES,
    outputs.FACTS,
    outputs.PLAYER_STATS,
    outputs.TRAINING,
    seasonal.MODEL_NAME,
    outputs.PREDICTIONS,
]
TRAINING_SOURCES = ("player_payloads", "team_payloads", "summary_payloads")
ALL_SOURCES = (*TRAINING_SOURCES, "fixture_payloads")

_LAST_RUN = "last_refresh"


@dataclass(frozen=True)
class Refresh:
    """A refresh run for the seasons specified by ``inputs``, defaulting to all seasons found in ``sources``.

    Each output is built from the stored upstream outputs. Outputs already completed under the store's
    run ID are skipped, so resuming an interrupted run executes only the remaining steps.
    """

    inputs: InputTables
    store: Store
    sources: tuple[str, ...] = ALL_SOURCES
    boosting: Boosting = Boosting()
    window: int = DEFAULT_WINDOW
    train_share: float = DEFAULT_TRAIN_SHARE
    label: str = CURRENT_POINTS

    def begin(self, resume: bool = False) -> "Refresh":
        """Register a new run in the store, or continue the most recently started one if ``resume`` is set."""
        require_labels([self.label])
        settings = {
            "input": self.inputs.folder,
            "seasons": self.inputs.named_seasons,
            "label": self.label,
        }
        settings |= {
            "window": self.window,
            "train_share": self.train_share,
            **asdict(self.boosting),
        }
        last_run = self.store.record(_LAST_RUN)
        if resume and last_run:
            if last_run["settings"] != settings:
                raise ValueError(
                    f"The run to resume had other settings: {last_run['settings']}"
                )
            return replace(
                self,
                store=replace(
                    self.store, run_id=last_run["run_id"], run_no=last_run["run_no"]
                ),
            )
        store = replace(
            self.store, run_id=uuid.uuid4().hex, run_no=last_run.get("run_no", 0) + 1
        )
        with store.writing(_LAST_RUN, {"settings": settings, "run_no": store.run_no}):
            return replace(self, store=store)

    @cached_property
    def seasons(self) -> list[str]:
        return self.inputs.seasons(*self.sources)

    def stored(self, name: str) -> DataFrame:
        """Read a stored table, filtered to this run's seasons."""
        return self.store.read(name, self.seasons)

    def build_training_table(self) -> None:
        """Build and write the players, teams, histories, facts and training table."""
        self._table(
            outputs.PLAYERS, outputs.store_players, self.inputs.raw("player_payloads")
        )
        self._table(
            outputs.TEAMS, outputs.store_teams, self.inputs.raw("team_payloads")
        )
        players = self.stored(outputs.PLAYERS)
        teams = self.stored(outputs.TEAMS)
        self._table(
            outputs.HISTORIES,
            outputs.store_histories,
            self.inputs.text("summary_payloads"),
            players,
        )
        facts = join_player_and_team(self.stored(outputs.HISTORIES), players, teams)
        self._table(outputs.FACTS, outputs.store_facts, facts)
        store_training_table = partial(
            outputs.store_training_table,
            window=self.window,
            train_share=self.train_share,
        )
        self._table(outputs.TRAINING, store_training_table, self.stored(outputs.FACTS))

    def build_everything(self) -> None:
        """Build and write the training table and its inputs, then the fixtures, player form, models and predictions.

        Training leaves cores idle between its many short jobs, so steps that need no model run concurrently with it.
        """
        self.build_training_table()
        steps = [self._build_models, self._prepare_predictions]
        _, features = run_concurrently(
            self.store.spark, lambda step: step(), steps
        ).values()
        if features is not None:
            models = seasonal.load_models(self.store, list_seasons(features))
            outputs.store_predictions(
                self.store, seasonal.predict_by_season(models, features), self.seasons
            )

    def _build_models(self) -> None:
        if self._is_due(seasonal.MODEL_NAME):
            training_df = with_labels(self.stored(outputs.TRAINING), [self.label])
            # Materialize look-ahead labels to avoid repeating their shuffle and sort on every pass over the table.
            training_df = (
                materialize(training_df, ["season"])
                if self.label in LONG_RANGE_LABELS
                else training_df
            )
            seasonal.train_and_store(
                self.store,
                training_df,
                self.boosting,
                self.label,
                self.window,
                self.seasons,
            )

    def _prepare_predictions(self) -> DataFrame | None:
        """Write fixtures and player form. Return the inference features, or None if predictions are already complete."""
        facts = self.stored(outputs.FACTS)
        self._table(
            outputs.FIXTURES,
            outputs.store_fixtures,
            self.inputs.raw("fixture_payloads"),
        )
        self._table(
            outputs.PLAYER_STATS,
            partial(outputs.store_player_stats, window=self.window),
            facts,
        )
        if not self._is_due(outputs.PREDICTIONS):
            return None
        upcoming = schedule.upcoming_team_fixtures(self.stored(outputs.FIXTURES))
        players = squads(self.stored(outputs.PLAYERS), self.stored(outputs.TEAMS))
        return materialize(
            schedule.next_gameweek_features(
                upcoming, players, facts, window=self.window
            ),
            ["season"],
        )

    def _table(
        self, name: str, store_table: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        if self._is_due(name):
            store_table(self.store, *inputs, self.seasons)

    def _is_due(self, name: str) -> bool:
        is_complete = self.store.finished_in_this_run(name, self.seasons)
        if is_complete:
            logger.info("Reusing %s", self.store.location(name))
        return not is_complete


def build_output_report(store: Store) -> DataFrame:
    """Report the run number and row count per stored season and output, plus the label and test score for models."""
    records = []
    for name in OUTPUT_NAMES:
        metadata = store.complete_record(name, seasons=())
        for season, run in metadata["runs"].items():
            metrics = metadata["report"]["seasons"].get(season, {})
            num_rows = metrics.get(
                "train_rows" if name == seasonal.MODEL_NAME else "num_rows", 0
            )
            records.append(
                {
                    **metrics,
                    **run,
                    "season": season,
                    "output_name": name,
                    "num_rows": num_rows,
                }
            )
    schema = "season string, output_name string, run_no bigint, label_name string, num_rows bigint, test_score double"
    return create_literal_df(store.spark, records, schema)


def refresh_seasons(
    inputs: InputTables,
    base_path: str,
    resume: bool = False,
    file_format: str = "parquet",
    **settings,
) -> DataFrame:
    """Run a full :class:`Refresh` with ``settings`` into the required ``base_path`` and report on its seasons."""
    store = Store(
        inputs.spark,
        base_path,
        outputs.window_prefix(settings.get("window", DEFAULT_WINDOW)),
        file_format,
    )
    refresh = Refresh(inputs, store, **settings).begin(resume)
    refresh.build_everything()
    return filter_seasons(build_output_report(store), refresh.seasons)


def season_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    boosting: Boosting = Boosting(),
    window: int = DEFAULT_WINDOW,
    train_share: float = DEFAULT_TRAIN_SHARE,
    file_format: str = "parquet",
    label: str = CURRENT_POINTS,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Build and write all nine outputs of every landed season, from JSON to predictions, and return the run report.

    If ``seasons`` is given, refresh only those and leave other seasons' tables and models unchanged. If ``resume``
    is set, continue the interrupted run in ``output_dir``.
    """
    if resume and output_dir is None:
        raise ValueError("Name the output folder of the run to resume")
    inputs = InputTables(spark, data_dir, seasons)
    base_path = open_store(spark, output_dir).base
    settings = {
        "boosting": boosting,
        "window": window,
        "train_share": train_share,
        "label": label,
    }
    return refresh_seasons(inputs, base_path, resume, file_format, **settings).drop(
        "run_no", "label_name"
    )


def refresh_named_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
    label: str = "total_points_weighted",
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Refresh all landed seasons, then rerun only ``seasons`` (default: the latest) with a model trained on ``label``.

    Returns a report of all stored outputs, showing which of the two runs wrote each one.
    """
    store = open_store(spark, output_dir)
    inputs = InputTables(spark, data_dir)
    require_labels([label])
    refresh_seasons(inputs, store.base, boosting=boosting)
    target_seasons = inputs.seasons(*ALL_SOURCES)[-1:] if seasons is None else seasons
    refresh_seasons(
        InputTables(spark, data_dir, target_seasons),
        store.base,
        boosting=boosting,
        label=label,
    )
    return build_output_report(store)
