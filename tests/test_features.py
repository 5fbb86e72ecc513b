"""Test features against hand-computed values, and incremental refresh of the feature table."""

from __future__ import annotations

import math
import random

import pytest

from panelcast.jobs import features as jobs
from panelcast.jobs.feature_table import FeatureTable
from panelcast.plans import refreshing
from panelcast.plans.features import BY_OPPONENT, build_features, history_ends
from panelcast.plans.refreshing import get_history_tails, row_changes
from panelcast.sources.game_table import GameTable
from panelcast.sources.schemas import FEATURE_COLUMNS, GAME_LOGS, SEASON_TOTALS
from panelcast.sources.tables import read_table, replace_table
from tests.building import make_game, append_parquet, table
from tests.comparing import assert_same_rows
from tests.crashing import crash_before_move_to
from tests.measuring import measured_reading


def totals(
    player_id: int, games: int, shots: float, position: str = "C", season: int = 2023
) -> dict:
    return {
        "playerid": player_id,
        "season": season,
        "position": position,
        "games_played": games,
        "i_f_shotsongoal": shots,
    }


def features(spark, games: list[dict], season_totals: list[dict] = ()):
    totals_df = table(spark, SEASON_TOTALS, season_totals)
    return build_features(table(spark, GAME_LOGS, games), totals_df)


def test_rolling_windows_span_seasons_and_include_null_rows(spark):
    shots = [2, None, 4, 1, 0, 7, 3, 5]
    games = [
        make_game(1, n, s, season=f"s{n // 4}", toi=f"{n}:30")
        for n, s in enumerate(shots)
    ]
    features_df = features(spark, games)
    rolling_columns = (
        "shots_rolling_5",
        "shots_rolling_10",
        "shots_rolling_5_std",
        "toi_rolling_5",
    )

    assert tuple(features_df.columns) == FEATURE_COLUMNS
    assert_same_rows(
        features_df.select("game_id", *rolling_columns),
        [
            (0, None, None, None, None),
            (1, 2.0, 2.0, None, 0.5),
            (2, 2.0, 2.0, None, 1.0),
            (3, 3.0, 3.0, math.sqrt(2), 1.5),
            (4, 7 / 3, 7 / 3, math.sqrt(7 / 3), 2.0),
            (5, 1.75, 1.75, math.sqrt(35 / 12), 2.5),
            (6, 3.0, 2.8, math.sqrt(10), 3.5),
            (7, 3.0, 17 / 6, math.sqrt(7.5), 4.5),
        ],
    )


def test_opponent_window_counts_player_rows_including_same_game_teammates(spark):
    games = [make_game(1, 1, 2), make_game(2, 1, 6), make_game(1, 2, 1)]
    games += [make_game(3, 1, 9, opponent_abbrev="bbb")]
    games += [make_game(4, n, 9, opponent_abbrev=None) for n in (1, 2)]
    assert_same_rows(
        features(spark, games).select(
            "player_id", "game_id", "opponent_shots_allowed_10"
        ),
        [
            (1, 1, None),
            (2, 1, 2.0),
            (1, 2, 4.0),
            (3, 1, None),
            (4, 1, None),
            (4, 2, None),
        ],
    )


def test_joins_only_previous_season_and_duplicate_keys_fan_out(spark):
    season_totals = [
        totals(1, 80, 160.0),
        totals(1, 10, 5.0, position="D"),
        totals(2, 0, 3.0),
        totals(3, 80, 160.0, season=2022),
    ]
    features_df = features(
        spark, [make_game(player, 1, 0) for player in (1, 2, 3)], season_totals
    )
    assert_same_rows(
        features_df.select(
            "player_id", "prev_season", "season_y", "prev_shots_per_game", "is_forward"
        ),
        [
            (1, 2023, 2023, 2.0, 1),
            (1, 2023, 2023, 0.5, 0),
            (2, 2023, 2023, None, 1),
            (3, 2023, None, None, 0),
        ],
    )


class Warehouse:
    """A game table spanning three quarters, with season totals and a freshly built feature table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "features"
        self.games = GameTable(spark, str(folder / "games"))
        self.totals = append_parquet(
            spark, folder / "totals", SEASON_TOTALS, [totals(1, 8, 9.0)] * 2
        )
        history = [
            make_game(player, n, n * player % 7, opponent_abbrev=f"O{n % 4}")
            for player in (1, 2, 3)
            for n in range(player, 270, 5 * player)
        ]
        self.load(
            *history, *[make_game(1, 180, 5)] * 3, make_game(2, 0, 1, game_date=None)
        )
        jobs.build_features(
            spark, self.games.location.path, self.totals, str(self.folder)
        )

    def load(self, *games: dict) -> None:
        self.games.append(table(self.spark, GAME_LOGS, games).coalesce(1))

    def rebuilt(self):
        return build_features(
            self.games.read(), read_table(self.spark, self.totals, SEASON_TOTALS)
        )

    def refresh(self) -> set[str]:
        """Refresh the table, assert it matches a full rebuild, and return the partitions written."""
        existing_files = set(self.folder.glob("quarter=*/*.parquet"))
        paths = (self.games.location.path, self.totals, str(self.folder))
        refreshed_df = jobs.refresh_features(self.spark, *paths)
        assert_same_rows(refreshed_df, self.rebuilt())
        new_files = set(self.folder.glob("quarter=*/*.parquet")) - existing_files
        return {file.parent.name.removeprefix("quarter=") for file in new_files}


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path)


def test_refresh_rewrites_only_affected_partitions(warehouse):
    warehouse.load(
        make_game(3, 184, 9, opponent_abbrev="O1"),
        make_game(4, 300, 1, opponent_abbrev="O2"),
    )
    assert warehouse.refresh() == {"2025-04-01", "2025-07-01"}
    assert warehouse.refresh() == set()

    warehouse.load(make_game(1, 999, 4, game_date=None))
    assert warehouse.refresh() == {NULL_PARTITION}
    warehouse.load(make_game(2, 268, 4, opponent_abbrev=None))
    assert warehouse.refresh() == {"2025-04-01", NULL_PARTITION}


def test_late_arriving_game_updates_only_rows_in_affected_windows(spark, tmp_path):
    days = range(0, 900, 3)
    history = [
        make_game(p, n, n % 5, opponent_abbrev=f"O{p}") for p in (1, 2, 3) for n in days
    ]
    empty_totals_path = append_parquet(spark, tmp_path / "totals", SEASON_TOTALS, [])
    feature_table = FeatureTable(
        spark, str(tmp_path / "games"), empty_totals_path, str(tmp_path / "features")
    )
    feature_table.games.append(table(spark, GAME_LOGS, history))
    feature_table.rebuilt().publish()
    feature_table.games.append(
        table(spark, GAME_LOGS, [make_game(1, 61, 9, opponent_abbrev="O2")])
    )

    staged = feature_table.refreshed()
    rebuilt_df = build_features(
        feature_table.games.read(), table(spark, SEASON_TOTALS, [])
    )
    affected_df = rebuilt_df.filter("player_id < 3 AND game_id BETWEEN 61 AND 90")
    assert affected_df.count() == 21
    assert_same_rows(staged.rows().exceptAll(staged.replaced_rows()), affected_df)
    assert_same_rows(staged.rows(), rebuilt_df.filter("game_date < '2025-01-01'"))


def test_history_tails_keep_only_required_rows_and_duplicates(spark):
    unique_games = [make_game(1, n, n, opponent_abbrev=f"O{n % 2}") for n in range(30)]
    tails = get_history_tails(
        table(spark, GAME_LOGS, [*unique_games, *[make_game(2, 1, 1)] * 12])
    )
    assert_same_rows(
        tails, table(spark, GAME_LOGS, [*unique_games[10:], *[make_game(2, 1, 1)] * 10])
    )


def test_refresh_matches_rebuild_after_out_of_order_loads_and_compaction(warehouse):
    rng = random.Random(1)

    def load_random_games(*days: int | None) -> None:
        rows = [
            make_game(rng.randint(1, 4), day or 0, rng.randrange(9)) for day in days
        ]
        for row, day in zip(rows, days):
            row["opponent_abbrev"] = rng.choice(["O0", "O1", "BBB"])
            row["game_date"] = row["game_date"] if day else None
        warehouse.load(*rows)

    for days in ([None], [5, 460], [100], [470, None], [-200, 280], [465]):
        load_random_games(*days)
        warehouse.refresh()
    load_random_games(120)
    warehouse.games.merge_small_loads()
    assert "2024-10-01" not in warehouse.refresh()
    warehouse.games.compact()
    assert warehouse.refresh() == set()


def test_daily_refresh_scan_size_does_not_grow_with_history(spark, tmp_path):
    def count_rows_scanned(older_days: int) -> int:
        folder = tmp_path / str(older_days)
        empty_totals_path = append_parquet(spark, folder / "totals", SEASON_TOTALS, [])
        feature_table = FeatureTable(
            spark, str(folder / "games"), empty_totals_path, str(folder / "features")
        )
        games_df = spark.range(-50 * older_days, 50 * 20, numPartitions=2).selectExpr(
            "pmod(id, 50) AS player_id",
            "if(id < 0, 'older', '20242025') AS season",
            "floor(id / 50) AS game_id",
            "if(id IN (-7, 7), null, date '2024-10-01' + int(floor(id / 50))) AS game_date",
            "string(pmod(id, 4)) AS opponent_abbrev",
        )
        feature_table.games.append(
            games_df.unionByName(table(spark, GAME_LOGS, []), allowMissingColumns=True)
        )
        feature_table.rebuilt().publish()
        feature_table.games.append(
            table(spark, GAME_LOGS, [make_game(7, 20, 1), make_game(60, 12, 1)])
        )
        with measured_reading(spark) as scan_metrics:
            staged = feature_table.refreshed()
        assert staged.rows().count() == 1003
        return scan_metrics.rows

    assert 0 < count_rows_scanned(older_days=800) <= count_rows_scanned(older_days=40)


def test_row_changes_count_duplicates_and_ignore_rounding_error(spark):
    def make_df(*values: tuple):
        return table(
            spark, "key string, x double", [{"key": k, "x": x} for k, x in values]
        )

    before = make_df(
        ("a", 0.1 + 0.2), ("b", 1e-17), (None, None), ("c", 1.0), ("d", 2.0)
    )
    after = make_df(
        ("a", 0.3), ("b", 0.0), *[(None, None)] * 3, ("c", 1.00001), ("D", 2.0)
    )
    assert_same_rows(
        row_changes(before, after, ["key", "x"]),
        [
            (2, None, None),
            (-1, "c", 1.0),
            (1, "c", 1.00001),
            (-1, "d", 2.0),
            (1, "D", 2.0),
        ],
    )


def test_interrupted_refresh_reads_consistently_and_recovers_on_next_run(
    spark, warehouse
):
    warehouse.load(make_game(2, -400, 9, opponent_abbrev="O1"))
    with crash_before_move_to("features/quarter=2024-10-01"):
        warehouse.refresh()
    assert_same_rows(
        jobs.read_features(spark, str(warehouse.folder)), warehouse.rebuilt()
    )
    assert warehouse.refresh() == {"2024-10-01", "2025-01-01"}


def test_new_season_totals_trigger_full_rebuild(spark, warehouse):
    replace_table(table(spark, SEASON_TOTALS, [totals(2, 5, 5.0)]), warehouse.totals)
    assert len(warehouse.refresh()) == 4


def test_opponent_tail_sorts_only_most_recent_days(spark, monkeypatch):
    rows = [
        make_game(player, day, day, opponent_abbrev=opponent)
        for opponent, n_days in (("BBB", 40), (None, 20), ("CCC", 2))
        for day in range(n_days)
        for player in (1, 1, 2)
    ]
    games = table(spark, GAME_LOGS, [*rows, make_game(2, 0, 7, game_date=None)])
    candidates_by_history = {}

    def history_ends_spy(candidates, history):
        candidates_by_history[history] = candidates
        return history_ends(games, history)

    tails = get_history_tails(games)
    monkeypatch.setattr(refreshing, "history_ends", history_ends_spy)
    assert_same_rows(tails, get_history_tails(games))
    candidate_counts = (
        candidates_by_history[BY_OPPONENT].groupBy("opponent_abbrev").count()
    )
    assert_same_rows(candidate_counts, [("BBB", 10), (None, 12), ("CCC", 6)])
