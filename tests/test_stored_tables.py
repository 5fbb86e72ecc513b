"""Tests for table replacement, appends and compaction, including recovery from writer crashes."""

from __future__ import annotations

from functools import partial
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from panelcast.models.boosted_model import BoostedModel
from panelcast.session import SMALL_LOAD_BYTES
from panelcast.sources.batch_log import BatchLog, UpsertLog
from panelcast.sources.game_table import GameTable
from panelcast.sources.schemas import GAME_LOGS
from panelcast.sources.storage import (
    Location,
    Workspace,
    materialize,
    get_shared_folder,
)
from panelcast.sources.tables import read_table, replace_table, create_local_dataframe
from tests.building import make_game, append_parquet, table
from tests.comparing import assert_same_rows
from tests.crashing import crash_before_move_to, completes_before_crash
from tests.measuring import measured_reading

TWO_SEASON_GAMES = [
    make_game(1, 1, 2, season="20232024"),
    make_game(1, 2, 3),
    make_game(2, 2, 0, game_id=None),
]


def with_failing_column(df):
    return df.withColumn(
        "shots", when(col("shots") > 0, 1).otherwise(raise_error("boom"))
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    assert all(
        str(tmp_path) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_table_can_overwrite_its_own_source(spark, tmp_path):
    path = str(tmp_path / "numbers")
    original_df = replace_table(spark.range(3), path)
    replace_table(original_df.select((col("id") * 2).alias("twice")), path)
    assert_same_rows(spark.read.parquet(path).select("twice"), [(0,), (2,), (4,)])


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    df = table(spark, GAME_LOGS, TWO_SEASON_GAMES)
    path = str(tmp_path / "games")
    written_df = replace_table(df, path)
    with pytest.raises(Exception, match="boom"):
        replace_table(with_failing_column(written_df), path)
    assert_same_rows(spark.read.parquet(path), df)


def test_failed_append_adds_no_rows(spark, tmp_path):
    games = GameTable(spark, str(tmp_path / "games"))
    with pytest.raises(Exception, match="boom"):
        games.append(
            with_failing_column(
                materialize(table(spark, GAME_LOGS, TWO_SEASON_GAMES), "test")
            )
        )
    assert games.read().isEmpty()


def test_append_is_atomic_and_idempotent_after_crash_between_partitions(
    spark, tmp_path
):
    games = GameTable(spark, str(tmp_path / "games"))
    df = table(spark, GAME_LOGS, TWO_SEASON_GAMES)
    with crash_before_move_to("season=20242025/load=night"):
        games.append(df, "night")
    assert_same_rows(games.read(), df)
    assert_same_rows(games.read_parts(games.parts()), df)

    games.append(df, "night")
    assert_same_rows(games.read(), df)


def test_compaction_sorts_each_file_and_preserves_all_rows(spark, tmp_path):
    edge_cases = [
        make_game(3, 1, 1, season=""),
        make_game(3, 2, 1, season="007"),
        make_game(1, 0, 1, game_date=None),
    ]
    df = table(
        spark, GAME_LOGS, [make_game(n % 5, 40 - n, n) for n in range(40)] + edge_cases
    )
    games = GameTable(spark, str(tmp_path / "games"))
    games.append(df)
    games.append(df)

    for _ in range(2):
        games.compact()
        assert_same_rows(games.read(), df.union(df))

    assert len(games.parts()) == 3
    sort_keys = [
        (column, "ascending") for column in ("player_id", "game_date", "game_id")
    ]
    for file in (tmp_path / "games").rglob("*.parquet"):
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table.equals(arrow_table.sort_by(sort_keys))


def test_crash_during_compaction_swap_loses_no_rows(spark, tmp_path):
    games = GameTable(spark, str(tmp_path / "games"))
    df = table(spark, GAME_LOGS, TWO_SEASON_GAMES)
    games.append(df)
    with crash_before_move_to("/games"):
        games.compact()
    assert_same_rows(games.read(), df)

    games.append(df)
    assert_same_rows(games.read(), df.union(df))


def test_compaction_migrates_table_with_different_layout(spark, tmp_path):
    games = GameTable(
        spark, append_parquet(spark, tmp_path / "games", GAME_LOGS, TWO_SEASON_GAMES)
    )
    new_df = table(spark, GAME_LOGS, [make_game(9, 9, 9)])
    with pytest.raises(ValueError, match="compact it"):
        games.append(new_df)

    games.compact()
    games.append(new_df)
    assert games.read().count() == 4


def test_scattered_key_lookup_skips_files_that_cannot_match(spark, tmp_path, configure):
    configure(SMALL_LOAD_BYTES, 0)
    games = GameTable(spark, str(tmp_path / "the games"))
    for load in range(5):
        rows = [
            make_game(p, n, 1, season="a/b %20")
            for n in range(load, 300, 6)
            for p in (n, n + 1)
        ]
        games.append(table(spark, GAME_LOGS, rows).coalesce(1), f"load%2F{load}")

    new_rows = [make_game(n, n, 1) for n in range(5, 300, 6)] + [
        make_game(n + 9, n, 1) for n in range(0, 300, 6)
    ]
    assert games.near(table(spark, GAME_LOGS, new_rows)).inputFiles() == []

    incoming_df = table(spark, GAME_LOGS, [*new_rows, make_game(123, 123, 9)])
    (scanned_file,) = games.near(incoming_df).inputFiles()
    assert scanned_file in games.read_loads(["load%2F3"]).inputFiles()
    assert_same_rows(
        games.unseen(incoming_df, ["shots"]), table(spark, GAME_LOGS, new_rows)
    )

    for rewrite in (games.merge_small_loads, games.compact):
        rewrite()
        assert len(games.parts()) == 1 and games.read_loads(["load%2F3"]).count() == 100
        assert games.near(table(spark, GAME_LOGS, new_rows)).inputFiles() == []
        assert_same_rows(
            games.unseen(incoming_df, ["shots"]), table(spark, GAME_LOGS, new_rows)
        )


def test_scattered_batch_with_few_duplicates_reads_few_parquet_pages(spark, tmp_path):
    games = GameTable(spark, str(tmp_path / "games"))
    empty_df = table(spark, GAME_LOGS, [])
    even_games_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id AS player_id", "'s' AS season", "id div 40 * 2 AS game_id"
    )
    games.append(even_games_df.unionByName(empty_df, allowMissingColumns=True))
    new_rows = [
        make_game(player, player // 40 * 2 + 1, 1) for player in range(0, 400_000, 400)
    ]
    duplicates = [
        make_game(player, player // 40 * 2, 1) for player in (7, 200_007, 399_007)
    ]

    with measured_reading(spark) as metrics:
        assert (
            games.unseen(
                table(spark, GAME_LOGS, new_rows + duplicates), ["shots"]
            ).count()
            == 1000
        )
    assert 0 < metrics.rows < 40_000


def test_summary_is_skipped_when_batch_size_is_close_to_small_table_size(
    spark, tmp_path, configure
):
    configure(SMALL_LOAD_BYTES, 0)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    games = GameTable(spark, str(tmp_path / "games"))
    games.append(
        table(spark, GAME_LOGS, [make_game(n, n, 1) for n in range(1000)]).coalesce(1)
    )

    def count_summary_rows_read(first: int) -> int:
        incoming_df = table(
            spark, GAME_LOGS, [make_game(n, n, 2) for n in range(first, 1002)]
        )
        with measured_reading(spark) as metrics:
            assert_same_rows(
                games.unseen(incoming_df, ["shots"]).select("game_id"),
                [(1000,), (1001,)],
            )
        return metrics.rows_of("/_summary/")

    assert count_summary_rows_read(first=500) == 0 < count_summary_rows_read(first=998)


def test_merge_small_loads_skips_large_loads(spark, tmp_path, configure):
    configure(SMALL_LOAD_BYTES, 10_000)
    games = GameTable(spark, str(tmp_path / "games"))
    for load_id, n_rows in (("large", 20_000), ("a", 1), ("b", 2)):
        rows = [make_game(n, n, 1) for n in range(n_rows)]
        games.append(table(spark, GAME_LOGS, rows).coalesce(1), load_id)

    games.merge_small_loads(at_least=3)
    assert len(games.read().inputFiles()) == 3
    games.merge_small_loads()
    assert (
        len(games.read().inputFiles()) == 2
        and "season=20242025/load=large" in games.parts()
    )
    assert games.loads() == ["a", "b", "large"] and games.has_load("a")


def test_partition_sizes_are_cached_across_batches(spark, tmp_path, monkeypatch):
    games = GameTable(spark, str(tmp_path / "games"))
    size_calls = []
    original_size = Location.size
    monkeypatch.setattr(
        Location,
        "size",
        lambda location: size_calls.append(location.name) or original_size(location),
    )
    for n, load_id in enumerate("abc", 1):
        incoming_df = table(spark, GAME_LOGS, [make_game(1, 1, 1), make_game(n, n, 2)])
        games.append(games.unseen(incoming_df, ["shots"]), load_id)
        games.merge_small_loads(at_least=4)

    table_size_calls = [
        name for name in size_calls if name == "games" or name.startswith("load=")
    ]
    assert table_size_calls == ["load=a", "load=b", "load=c"]
    games.merge_small_loads()
    assert len(games.parts()) == 1 and games.read().count() == 3


def test_load_merge_preserves_rows_after_crash_at_any_rename(spark, tmp_path):
    df = table(spark, GAME_LOGS, TWO_SEASON_GAMES).coalesce(1)
    for n_renames in count(1):
        games = GameTable(spark, str(tmp_path / f"games-{n_renames}"))
        games.append(df, "first")
        games.append(df.limit(1), "second")
        completed = completes_before_crash(
            partial(games.merge, ["first", "second"]), n_renames
        )
        assert_same_rows(games.read(), df.union(df.limit(1)))
        assert_same_rows(games.read_loads(["first"]), df)
        games.open_for_writing()
        assert spark.read.parquet(games.location.path).count() == 4
        if completed:
            break


def test_upsert_log_keeps_latest_row_across_merges_and_retries(spark, tmp_path):
    schema = "key bigint, value bigint"
    log = UpsertLog(Location(spark, str(tmp_path / "log")), schema, ["key"], fan_in=2)

    def commit(batch_id: int, *rows: tuple) -> bool:
        return log.commit(batch_id, lambda: create_local_dataframe(spark, rows, schema))

    assert commit(0, (1, 10), (2, 20)) and commit(1, (1, None)) and commit(2, (3, 30))
    assert not commit(1, (1, 99))
    assert commit(3, (2, 21)) and commit(4, (3, 31))

    assert_same_rows(log.read(), [(1, None), (2, 21), (3, 31)])
    assert [folder.name for folder in log.location.children("batch=")] == [
        "batch=3",
        "batch=4",
    ]


def test_batch_log_merge_keeps_rows_exactly_once_after_crash_at_any_rename(
    spark, tmp_path
):
    for n_renames in count():
        location = Location(spark, str(tmp_path / f"log-{n_renames}"))
        log = BatchLog(location, "id bigint", ["id"], fan_in=2)
        commits = [
            partial(log.commit, n, partial(spark.range, n, n + 1, 1, 1))
            for n in range(3)
        ]
        assert commits[0]() and commits[1]()
        completed = completes_before_crash(commits[2], n_renames)
        assert_same_rows(log.read(), spark.range(2 + completed))
        commits[2]()
        assert_same_rows(
            spark.read.parquet(log.location.path).select("id"), spark.range(3)
        )
        if completed:
            break


def test_table_and_model_overwrites_are_atomic_after_crash_at_any_rename(
    spark, tmp_path
):
    def make_model(mean: float) -> BoostedModel:
        return BoostedModel(("x",), [[]], mean)

    for n_renames in range(5):
        table_path = str(tmp_path / f"table-{n_renames}")
        model_path = str(tmp_path / f"model-{n_renames}")
        replace_table(spark.range(1), table_path)
        completes_before_crash(
            partial(replace_table, spark.range(2), table_path), n_renames
        )
        assert_same_rows(
            read_table(spark, table_path, "id bigint"),
            spark.range(2 if n_renames else 1),
        )

        make_model(1.0).save(spark, model_path)
        completes_before_crash(
            partial(make_model(2.0).save, spark, model_path), n_renames
        )
        assert BoostedModel.load(spark, model_path).mean == (
            2.0 if n_renames > 1 else 1.0
        )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark, "test") as workspace:
        temp_df = workspace.save(spark.range(3), "passing")
        materialized_df = materialize(temp_df, "lasting")
    assert not Location(spark, temp_df.inputFiles()[0]).exists()
    assert materialized_df.count() == 3


def test_append_sorts_by_quarter_without_date_arithmetic_in_sort_key(spark, tmp_path):
    postponed_game = make_game(1, 200, 1, game_id=1)
    sorted_rows = [
        make_game(1, 9, 1, game_date=None),
        make_game(1, 2, 1),
        make_game(2, 2, 1),
        make_game(1, 3, 1),
    ]
    sorted_rows += [postponed_game, make_game(1, 190, 1)]
    df = table(spark, GAME_LOGS, reversed(sorted_rows)).coalesce(1)
    with measured_reading(spark) as metrics:
        GameTable(spark, str(tmp_path / "games")).append(df)

    (file,) = (tmp_path / "games").rglob("*.parquet")
    keys = [
        (row["game_id"], row["player_id"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert keys == [(row["game_id"], row["player_id"]) for row in sorted_rows]
    (sort,) = metrics.sorts
    assert "trunc(" not in sort
