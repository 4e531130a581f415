"""A small synthetic league dataset covering the edge cases allowed in the input tables.

All names, API responses and malformed lines are synthetic. Besides nulls, NaNs and duplicates, it includes teams
that share an ID, a team that plays itself, a season with no training rows and a season with constant points.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_source_names(types: dict, renames: dict) -> dict:
    source_names = {name: source_name for source_name, name in renames.items()}
    return {source_names.get(name, name): dtype for name, dtype in types.items()}


_HISTORY_ENTRY_TYPES = _to_source_names(schemas.HISTORY_TYPES, schemas.HISTORY_RENAMES)
_FETCH_METADATA_TYPES = {"season": "string", "fetched_at": "timestamp"}
_PAYLOAD_TYPES = {"payload_id": "bigint", **_FETCH_METADATA_TYPES, "body": "string"}
TABLE_TYPES = {
    "teams": {
        "season": "string",
        **_to_source_names(schemas.TEAM_TYPES, schemas.TEAM_RENAMES),
    },
    "fixtures": {"season": "string", **schemas.FIXTURE_TYPES},
    "players": {
        "season": "string",
        **_to_source_names(schemas.PLAYER_TYPES, schemas.PLAYER_RENAMES),
    },
    "match_histories": {
        "history_id": "bigint",
        **_FETCH_METADATA_TYPES,
        **_HISTORY_ENTRY_TYPES,
    },
    "player_snapshots": {
        "snapshot_id": "bigint",
        **_FETCH_METADATA_TYPES,
        **{
            name: schemas.PLAYER_TYPES[name]
            for name in ["player_id", *schemas.SNAPSHOT_STATE_COLUMNS]
        },
    },
    "team_payloads": _PAYLOAD_TYPES,
    "fixture_payloads": _PAYLOAD_TYPES,
    "player_payloads": _PAYLOAD_TYPES,
    "summary_payloads": _PAYLOAD_TYPES,
    "archive_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "season": "string",
        "line": "string",
    },
}
TABLE_TYPES |= {f"archive_{name}": TABLE_TYPES[name] for name in ("teams", "players")}

# Gameweeks played in each season. The season names exercise special characters in directory names.
_GAMEWEEKS_BY_SEASON = {
    "2019": [1, 2],
    "2020/21": [1, 2, 3, 4, 5],
    "s 21:22": [-1, *range(9), 12, 38, 39],
    "s_22": range(1, 12),
}
_TEAM_CODES = [91, 90, 54, 17, 49, 7]
_NAMES = ["ab", "a", "bc", "c", "", "Zoë", "Zoë", " Ann", "ann", "Ann"]
_LONG_TEXT = "x" * 30_000
_NEWS = [
    "",
    "a, b",
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\r\n",
    "\r",
    " edge ",
    "#1",
    "null",
    _LONG_TEXT,
]
_MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>busy</html>",
    "[]",
    "null",
    "7",
    '"text"',
    "{}",
    '{"id": 1, "code": 1, "history": []} trailing',
    '{"id": 1, "code": 1, "history": []}]',
    '{"id": 1, "code": 1, "history": []},{"id": 2}',
    '[{"id": 1, "code": 1, "history": []}]',
    "{'id': 1, 'code': 1, 'history': []}",
    '{"ID": 1, "Code": 1, "History": []}',
    '{"id": "1", "code": 1.5, "history": {"element": 1}}',
    '{"id": null, "code": true, "history": "[]"}',
    '{"id": 1, "code": 1, "history": [{"element": 1, "round": 1, "team_h_score": 1}',
    '{"nested": {"id": 1, "code": 1, "history": []}}',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, types in TABLE_TYPES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in types.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseLeague:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.tables: dict[str, list[dict]] = {name: [] for name in TABLE_TYPES}
        for year, (season, gameweeks) in enumerate(
            _GAMEWEEKS_BY_SEASON.items(), start=2019
        ):
            self.season = season
            self.opening = datetime(year, 8, 7, 23, 30, tzinfo=UTC)
            self._add_season(list(gameweeks))
        for name in ("match_histories", "player_snapshots"):
            self._number(name)
            self.tables[name] += self.random.sample(self.tables[name], 40)
        for name in [name for name in TABLE_TYPES if name.endswith("_payloads")]:
            self._number(name)
        for rows in self.tables.values():
            self.random.shuffle(rows)
        self.tables["archive_teams"] = [
            team | {"id": 12 - team["id"]} for team in self.tables["teams"]
        ]
        self.tables["archive_players"] = [
            player | {"id": player["id"] + 2} for player in self.tables["players"]
        ]

    def _number(self, table_name: str) -> None:
        self.random.shuffle(self.tables[table_name])
        for row_id, row in enumerate(self.tables[table_name], start=-3):
            row[next(iter(TABLE_TYPES[table_name]))] = row_id

    def _add_season(self, gameweeks: list[int]) -> None:
        teams = [
            self._team(index, code)
            for index, code in enumerate(self.random.sample(_TEAM_CODES, 5))
        ]
        events = [
            event
            for event in [*gameweeks, *range(max(gameweeks), max(gameweeks) + 7)]
            for _ in range(2)
        ]
        fixtures = [
            self._fixture(index, event, index < 2 * len(gameweeks))
            for index, event in enumerate(events)
        ]
        players = [
            self._player(player_id, [team["code"] for team in teams])
            for player_id in range(1, 25)
        ]
        for entity, rows in (
            ("team", teams),
            ("fixture", fixtures),
            ("player", players),
        ):
            self.tables[f"{entity}s"] += [
                {"season": self.season, **row} for row in rows
            ]
            self._land(
                entity,
                [self._as_json(self._spoil(row)) for row in rows for _ in range(3)],
            )

        summaries, archive_entries = [], []
        for player_id in range(2, 27):
            fixture_ids = [
                fixture_id
                for fixture_id in range(2 * len(gameweeks))
                if self.random.random() < 0.55
            ]
            n_polls = 12 if player_id == 7 else 1
            entries = [
                self._entry(player_id, fixture_id, events[fixture_id])
                for fixture_id in fixture_ids * n_polls
            ]
            self.tables["match_histories"] += [
                self._delivery(entry["round"]) | entry for entry in entries
            ]
            self._add_snapshots(player_id, gameweeks * (10 if player_id == 7 else 1))
            archive_entries += entries[:3]
            for _ in range(2):
                history = [
                    json.loads(self._as_json(self._spoil(entry))) for entry in entries
                ]
                summaries.append(
                    json.dumps(
                        {
                            "history": history
                            + self.random.choice([[], [], [None, {}], [3, []]])
                        }
                    )
                )
        self._land("summary", [*summaries, '{"history": []}'])
        self._archive(archive_entries)

    def _spoil(self, row: dict, keep: tuple[str, ...] = ()) -> dict:
        def to_missing(value):
            return (
                float("nan")
                if isinstance(value, float) and self.random.random() < 0.5
                else None
            )

        return {
            k: to_missing(v) if k not in keep and self.random.random() < 0.05 else v
            for k, v in row.items()
        }

    def _time(self, gameweek: int) -> datetime:
        return self.opening + timedelta(
            weeks=gameweek, hours=self.random.choice([-168, -25, -24, 0, 0, 1])
        )

    def _delivery(self, gameweek: int) -> dict:
        fetched_at = (
            self._time(gameweek) + self.random.randint(0, 1) * timedelta.resolution
        )
        return {"season": self.season, "fetched_at": fetched_at}

    def _team(self, index: int, code: int) -> dict:
        team = {
            "id": [1, 2, 10, 4, 4][index],
            "code": code,
            "name": f"Club, {code}",
            "short_name": "É",
            "strength": 3,
        }
        return self._spoil(team, keep=("id", "code"))

    def _fixture(self, fixture_id: int, event: int, started: bool) -> dict:
        team_ids = {
            side: self.random.choice([1, 2, 10, 4, 9]) for side in ("team_h", "team_a")
        }
        fixture = {
            name: self.random.randint(1, 2) for name in schemas.FIXTURE_TYPES
        } | team_ids
        fixture |= {
            "id": fixture_id,
            "event": event,
            "kickoff_time": self._time(event),
            "finished": started,
        }
        return self._spoil(
            fixture | {"started": started or self.season == "2020/21"},
            keep=("id", *team_ids),
        )

    def _player(self, player_id: int, team_codes: list[int]) -> dict:
        player = {
            "id": player_id,
            **{
                name: self.random.choice(_NAMES)
                for name in ("first_name", "second_name", "web_name")
            },
            **self._state(),
            "team_code": self.random.choice(team_codes * 3 + [999]),
            "news": _NEWS[player_id % len(_NEWS)],
        }
        return self._spoil(player, keep=("id",))

    def _state(self) -> dict:
        return {
            "element_type": self.random.randint(1, 2),
            "team_code": 91,
            "now_cost": self.random.choice([50, 50, 50, 51]),
            "selected_by_percent": self.random.randint(0, 300) / 10,
            "chance_of_playing_this_round": self.random.choice([None, 0.0, 100.0]),
            "chance_of_playing_next_round": self.random.choice(
                [None, 0.0, 75.5, 100.0]
            ),
            "status": self.random.choice("aaaaA"),
        }

    def _add_snapshots(self, player_id: int, gameweeks: list[int]) -> None:
        self.tables["player_snapshots"] += [
            {
                "player_id": player_id,
                **self._delivery(gameweek),
                **self._spoil(self._state()),
            }
            for gameweek in gameweeks
        ]

    def _entry(self, player_id: int, fixture_id: int, gameweek: int) -> dict:
        entry = {
            name: (
                self.random.randint(0, 999) / 100
                if dtype == "double"
                else self.random.randint(0, 2)
            )
            for name, dtype in _HISTORY_ENTRY_TYPES.items()
        }
        entry |= {
            "element": player_id,
            "fixture": fixture_id if self.random.random() < 0.95 else -50,
            "round": gameweek + (self.random.random() < 0.05 and 2 < gameweek < 8),
            "opponent_team": self.random.choice([1, 2, 10, 4, 20 + gameweek]),
            "total_points": (
                2
                if self.season == "2020/21"
                else self.random.randint(-2, 3) + player_id % 8
            ),
            "was_home": self.random.random() < 0.5,
            "kickoff_time": self._time(gameweek),
            "minutes": self.random.choice([0, 15, 16, 90, 90]),
        }
        return self._spoil(entry, keep=("element", "fixture", "round"))

    def _as_json(self, row: dict) -> str:
        def to_json_value(value):
            if isinstance(value, float):
                return self.random.choice(
                    ["", "n/a"] if value != value else [value, str(value)]
                )
            return (
                value.strftime("%Y-%m-%dT%H:%M:%SZ")
                if isinstance(value, datetime)
                else value
            )

        fields = [
            (name, to_json_value(value))
            for name, value in row.items()
            if self.random.random() < 0.98
        ]
        fields += self.random.sample(
            [("Minutes", 1), ("extra", {"id": 5}), ("a.b", [1]), ("season", False)], 1
        )
        self.random.shuffle(fields)
        return json.dumps(
            dict(fields),
            ensure_ascii=self.random.random() < 0.5,
            indent=self.random.choice([None, 1]),
        )

    def _land(self, entity: str, bodies: list[str]) -> None:
        self.tables[f"{entity}_payloads"] += [
            self._delivery(0) | {"body": body} for body in [*bodies, *_MALFORMED_BODIES]
        ]

    def _archive(self, entries: list[dict]) -> None:
        def to_csv_value(name: str, value) -> str:
            if isinstance(value, datetime):
                return value.strftime("%Y-%m-%dT%H:%M:%SZ")
            if name in ("team_h_score", "team_a_score", "saves") and value is not None:
                return self.random.choice([f"{value}.0"] * 12 + ["2.5", "?"])
            return "" if value is None or value != value else str(value)

        for with_header in (True, True, False):
            file_id = len(self.tables["archive_lines"])
            columns = self.random.sample(
                list(_HISTORY_ENTRY_TYPES), len(_HISTORY_ENTRY_TYPES) - 2
            )
            header = ",".join(
                ["", *(schemas.HISTORY_RENAMES.get(name, name) for name in columns)]
            )
            lines = [
                ",".join(["0", *(to_csv_value(name, entry[name]) for name in columns)])
                for entry in entries
            ]
            lines = [header, *lines, "", lines[0], lines[1] + ",", lines[2][:20]]
            self.tables["archive_lines"] += [
                {
                    "file_id": file_id,
                    "line_no": line_no,
                    "season": self.season,
                    "line": line,
                }
                for line_no, line in enumerate(lines)
                if line_no or with_header
            ]
