"""Test that replaying the change log reproduces the feature table, even after a mid-cycle crash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.jobs import feature_table
from panelcast.jobs.features import read_features
from panelcast.jobs.load_cycle import run_load_cycle
from panelcast.plans.features import build_features
from panelcast.sources.game_table import GameTable
from panelcast.sources.schemas import ARRIVALS, PUBLISHED_FEATURES, SEASON_TOTALS
from tests.building import make_arrival, append_parquet, table
from tests.comparing import assert_same_rows, rows_of
from tests.crashing import crash_before_move_to


@pytest.fixture
def cycle(spark, tmp_path):
    """Return a function that runs a load cycle for player 1's games, given as (day, shots) pairs."""
    totals_path = append_parquet(spark, tmp_path / "totals", SEASON_TOTALS, [])

    def run_cycle(load_no: int, *games: tuple[int, int], **overrides):
        arrivals_path = tmp_path / f"load-{load_no}"
        if not arrivals_path.exists():
            rows = [
                make_arrival(n, 1, *game, **overrides) for n, game in enumerate(games)
            ]
            append_parquet(spark, arrivals_path, ARRIVALS, rows)
        games_path, features_path, change_log_path = (
            str(tmp_path / name) for name in ("games", "features", "changes")
        )
        changes_df = run_load_cycle(
            spark,
            load_no,
            str(arrivals_path),
            games_path,
            totals_path,
            features_path,
            change_log_path,
        )
        return rows_of(changes_df.select("delta", "shots", "shots_rolling_5"))

    return run_cycle


def test_late_arriving_game_retracts_and_reinserts_next_row(cycle):
    assert cycle(1, (1, 2), (3, 6)) == [(1, 2, None), (1, 6, 2.0)]
    expected_changes = [(-1, 6, 2.0), (1, 4, 2.0), (1, 6, 3.0)]
    assert cycle(3, (2, 4), (2, 9), (3, 9)) == expected_changes == cycle(3)
    assert cycle(4, (1, 9)) == []
    with pytest.raises(ValueError, match="after a later one"):
        cycle(2, (5, 5))


def test_loads_are_applied_exactly_once_after_crashes(spark, tmp_path, cycle):
    with crash_before_move_to("features.work/next"):
        cycle(1, (9, 1))
    crash_points = {
        2: "load=cycle-2",
        3: "changes/batch=3",
        4: "features.work/patch",
        5: "=2024-10-01",
    }
    for load_no, move_target in crash_points.items():
        with crash_before_move_to(move_target):
            cycle(load_no, (load_no, load_no), game_id=None)
        if load_no != 2:
            cycle(load_no)

    games_df = GameTable(spark, str(tmp_path / "games")).read()
    change_log_path = str(tmp_path / "changes")
    expected_df = build_features(games_df, table(spark, SEASON_TOTALS, []))
    assert_same_rows(games_df.select("shots"), spark.range(1, 6))
    assert_same_rows(read_features(spark, str(tmp_path / "features")), expected_df)

    changes_df = spark.read.parquet(change_log_path)
    assert_same_rows(
        changes_df.groupBy("load_no").sum("delta"), [(n, 1) for n in range(1, 6)]
    )
    replayed_df = (
        changes_df.groupBy(*PUBLISHED_FEATURES)
        .agg(F.sum("delta").alias("n"))
        .filter("n != 0")
    )
    assert_same_rows(replayed_df, expected_df.select(*PUBLISHED_FEATURES, lit(1)))


def test_diff_skips_rows_before_earliest_date_in_load(cycle, monkeypatch):
    cycle(1, *((day, 2) for day in (1, 2, 3, 5)))
    original_row_changes = feature_table.row_changes
    row_counts = []

    def spy_row_changes(before, after, columns):
        row_counts.append((before.count(), after.count()))
        return original_row_changes(before, after, columns)

    monkeypatch.setattr(feature_table, "row_changes", spy_row_changes)
    assert cycle(2, (9, 1), game_date=None) == [(1, 1, 2.0)]
    expected_changes = [
        (-1, 1, 2.0),
        (-1, 2, 2.0),
        (1, 1, 6.0),
        (1, 2, 7.0),
        (1, 22, 2.0),
    ]
    assert sorted(cycle(3, (4, 22))) == expected_changes
    assert row_counts == [(0, 1), (2, 3)]
