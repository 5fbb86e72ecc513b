"""Tests that streaming output is unaffected by micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pytest

from panelcast.models.linear import LinearModel
from panelcast.operators.joins import LookupTable
from panelcast.operators.keys import deduplicate_new_rows, deduplicate_by_key
from panelcast.plans.features import player_rolling_shots
from panelcast.plans.form import compute_current_form, aggregate_shots_against
from panelcast.session import SMALL_LOAD_BYTES, STREAM_BATCH_BYTES
from panelcast.sources import schemas
from panelcast.sources.game_table import GameTable
from panelcast.sources.tables import create_local_dataframe
from panelcast.streaming.form import (
    CurrentFormJob,
    OpponentAverageJob,
    RollingFeaturesJob,
)
from panelcast.streaming.loading import (
    ArrivalDeduplicationJob,
    GameLogIngestJob,
    LoadMonitorJob,
)
from panelcast.streaming.serving import PredictionServingJob
from tests.building import (
    NOON,
    make_arrival,
    make_game,
    make_response,
    make_request,
    append_parquet,
    table,
)
from tests.comparing import assert_same_rows, rows_of
from tests.crashing import crash_before_move_to
from tests.measuring import measured_reading

STORED_GAMES = [make_game(player, n, n % 4) for player in (1, 2) for n in range(20, 32)]


def make_edge_case_arrivals() -> list[dict]:
    """Generate arrivals with duplicates, corrections, already stored keys, late games and nulls."""
    rng = random.Random(0)
    rows = []
    for n in range(120):
        row = make_arrival(n, rng.randint(1, 3), rng.randrange(40), rng.randrange(6))
        row["received_at"] = NOON - timedelta(days=rng.randrange(900))
        null_column = rng.choice(
            ["game_id", "game_date", "shots", "opponent_abbrev", *["pim"] * 12]
        )
        row[null_column] = None
        rows.append(row)
    return rows


def run_until_caught_up(job, input_dir) -> None:
    job.start(str(input_dir), until_caught_up=True).awaitTermination()


def crash_after_first_batch(job, input_dir) -> None:
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("died before Spark recorded the batch")

    job.process = process_then_crash
    with pytest.raises(Exception, match="died before"):
        run_until_caught_up(job, input_dir)


@pytest.mark.parametrize(
    "kind",
    [
        ArrivalDeduplicationJob,
        CurrentFormJob,
        OpponentAverageJob,
        RollingFeaturesJob,
        LoadMonitorJob,
    ],
)
def test_output_is_unchanged_by_crashes_and_replayed_batches(spark, tmp_path, kind):
    def make_job(name: str):
        needs_history = kind in (CurrentFormJob, OpponentAverageJob)
        extra_args = (
            [table(spark, schemas.GAME_LOGS, STORED_GAMES)] if needs_history else []
        )
        return kind(spark, str(tmp_path / name), *extra_args)

    rows = make_edge_case_arrivals()
    input_dir = tmp_path / "inbox"
    append_parquet(spark, input_dir, schemas.ARRIVALS, rows[:70])
    with crash_before_move_to("kept/batch=0"):
        run_until_caught_up(make_job("kept"), input_dir)

    crash_after_first_batch(make_job("kept"), input_dir)

    append_parquet(spark, input_dir, schemas.ARRIVALS, rows[70:])
    restarted_job = make_job("kept")
    baseline_job = make_job("at-once")
    run_until_caught_up(restarted_job, input_dir)
    run_until_caught_up(baseline_job, input_dir)

    assert not restarted_job.table.batch(1).isEmpty()
    assert_same_rows(
        restarted_job.table.read().drop("recent"),
        baseline_job.table.read().drop("recent"),
    )


def test_current_form_state_survives_crashes_in_later_batches(spark, tmp_path):
    games_df = table(spark, schemas.GAME_LOGS, [*STORED_GAMES, *STORED_GAMES[-3:]])
    extreme_rows = [
        make_arrival(200 + n, -(2**63), 0, 2**62, game_id=2**63 - 1 - n)
        for n in range(3)
    ]
    rows = [*make_edge_case_arrivals(), *extreme_rows]
    input_dir = tmp_path / "inbox"

    def make_job() -> CurrentFormJob:
        return CurrentFormJob(spark, str(tmp_path / "form"), games_df)

    append_parquet(spark, input_dir, schemas.ARRIVALS, rows[:70])
    with crash_before_move_to("form/batch=1"):
        run_until_caught_up(make_job(), input_dir)
    crash_after_first_batch(make_job(), input_dir)
    run_until_caught_up(
        make_job(), append_parquet(spark, input_dir, schemas.ARRIVALS, rows[70:])
    )

    new_df = deduplicate_new_rows(
        spark.read.parquet(str(input_dir)), games_df, schemas.GAME_KEY, ["arrival_id"]
    )
    expected_df = compute_current_form(games_df.union(new_df.select(games_df.columns)))
    assert_same_rows(make_job().table.read().drop("recent"), expected_df)
    assert any((tmp_path / "form.work" / "checkpoint" / "state").rglob("*.changelog"))


def test_opponent_aggregates_survive_crashes_in_later_batches(spark, tmp_path):
    games_df = table(
        spark,
        schemas.GAME_LOGS,
        [*STORED_GAMES, make_game(3, 7, 1, opponent_abbrev=None)],
    )
    null_opponent_first = [
        make_arrival(-1, 9, 1, 4, opponent_abbrev=None),
        *make_edge_case_arrivals(),
    ]
    rows = [
        *null_opponent_first,
        make_arrival(200, 9, 1, 4),
        make_arrival(201, 3, 7, 4),
    ]
    input_dir = tmp_path / "inbox"

    def make_job() -> OpponentAverageJob:
        return OpponentAverageJob(spark, str(tmp_path / "means"), games_df)

    append_parquet(spark, input_dir, schemas.ARRIVALS, rows[:70])
    with crash_before_move_to("means/batch=1"):
        run_until_caught_up(make_job(), input_dir)
    crash_after_first_batch(make_job(), input_dir)
    run_until_caught_up(
        make_job(), append_parquet(spark, input_dir, schemas.ARRIVALS, rows[70:])
    )

    new_df = deduplicate_new_rows(
        spark.read.parquet(str(input_dir)), games_df, schemas.GAME_KEY, ["arrival_id"]
    )
    expected_df = aggregate_shots_against(
        games_df.union(new_df.select(games_df.columns))
    )
    assert_same_rows(make_job().table.read().drop("avg_shots"), expected_df)


def test_rolling_features_match_batch_when_history_exceeds_state_limit(spark, tmp_path):
    short_history = [make_arrival(200 + n, 4, n, n) for n in range(8)]
    arrivals_df = table(
        spark, schemas.ARRIVALS, [*make_edge_case_arrivals(), *short_history]
    )
    job = RollingFeaturesJob(spark, str(tmp_path / "rolling"), longest_history=14)
    deduplicated_df = deduplicate_by_key(
        arrivals_df.dropna(subset="game_id"), schemas.GAME_KEY, ["arrival_id"]
    )
    expected_df = player_rolling_shots(deduplicated_df).drop("game_no")
    assert_same_rows(
        job.replay(arrivals_df, "arrival_id", least_batches=4), expected_df
    )


def test_late_game_updates_only_rows_whose_window_includes_it(spark, tmp_path):
    job = RollingFeaturesJob(spark, str(tmp_path / "rolling"))
    input_dir = tmp_path / "inbox"
    game_keys = [
        (player, n) for player in (1, 2) for n in range(1, 30) if (player, n) != (1, 5)
    ]
    for batch in (
        [make_arrival(i, *key, 1) for i, key in enumerate(game_keys)],
        [make_arrival(99, 1, 5, 6)],
    ):
        append_parquet(spark, input_dir, schemas.ARRIVALS, batch)
        run_until_caught_up(job, input_dir)

    updated_df = job.table.batch(1).select("player_id", "game_id")
    assert_same_rows(updated_df, [(1, n) for n in range(5, 16)])
    assert (
        job.table.read().filter("player_id = 1 AND game_id = 6").first().shots_rolling_5
        == 2.0
    )


def make_ingest_job(spark, games_path, quarantine_path) -> GameLogIngestJob:
    roster_df = create_local_dataframe(
        spark, [("s", 1)], "season string, player_id bigint"
    )
    return GameLogIngestJob(
        spark,
        str(games_path),
        str(quarantine_path),
        LookupTable(roster_df, *roster_df.columns),
    )


@pytest.mark.parametrize(
    ("kind", "figures"),
    [
        (CurrentFormJob, ("n_games", "shots_rolling_5")),
        (OpponentAverageJob, ("n_rows", "avg_shots")),
    ],
)
def test_game_loaded_between_runs_is_counted(spark, tmp_path, kind, figures):
    games = GameTable(spark, str(tmp_path / "games"))
    games.append(table(spark, schemas.GAME_LOGS, [make_game(1, 1, 2)]))
    with crash_before_move_to("form/batch=-1"):
        kind(spark, str(tmp_path / "form"), games.read())

    games.append(table(spark, schemas.GAME_LOGS, [make_game(1, 2, 8)]))
    arrivals = [make_arrival(1, 1, 1, 99), make_arrival(2, 1, 2, 8)]
    restarted_job = kind(spark, str(tmp_path / "form"), games.read())
    run_until_caught_up(
        restarted_job,
        append_parquet(spark, tmp_path / "inbox", schemas.ARRIVALS, arrivals),
    )
    assert_same_rows(restarted_job.table.read().select(*figures), [(2, 5.0)])


def test_streams_cannot_share_quarantine_table(spark, tmp_path):
    make_ingest_job(spark, tmp_path / "games", tmp_path / "quarantine")
    with pytest.raises(ValueError, match="another stream"):
        make_ingest_job(spark, tmp_path / "other-games", tmp_path / "quarantine")


def test_backlog_is_processed_in_bounded_batches_and_partitions_are_merged(
    spark, tmp_path, configure
):
    configure(STREAM_BATCH_BYTES, 1)
    job = ArrivalDeduplicationJob(spark, str(tmp_path / "first"))
    for n in range(10):
        append_parquet(
            spark, tmp_path / "inbox", schemas.ARRIVALS, [make_arrival(n, 1, n % 9, n)]
        )
    run_until_caught_up(job, tmp_path / "inbox")
    partitions = [partition.name for partition in job.table.location.children("batch=")]
    assert partitions == ["batch=7", "batch=8", "batch=9"]
    assert_same_rows(job.table.read().select("arrival_id"), spark.range(9))


def test_rows_read_per_batch_grow_sublinearly_with_history(spark, tmp_path):
    def count_rows_read(n_stored: int) -> int:
        history_df = spark.range(n_stored).selectExpr(
            "id div 800 * 20 + id % 20 AS player_id",
            "id div 20 AS game_id",
            "date '2024-01-01' AS game_date",
            "'BBB' AS opponent_abbrev",
            "1L AS shots",
        )
        job = OpponentAverageJob(spark, str(tmp_path / f"form-{n_stored}"), history_df)
        input_dir = append_parquet(
            spark, tmp_path / f"inbox-{n_stored}", schemas.ARRIVALS, []
        )
        run_until_caught_up(job, input_dir)
        duplicate = make_arrival(1, 3, 5, 2)
        late = make_arrival(2, 900, 7, 2)
        new = make_arrival(3, 3, 50_000, 2)
        append_parquet(spark, input_dir, schemas.ARRIVALS, [duplicate, late, new])
        with measured_reading(spark) as metrics:
            run_until_caught_up(job, input_dir)
        assert_same_rows(job.table.read().select("n_rows"), [(n_stored + 2,)])
        return metrics.rows

    assert 0 < count_rows_read(800_000) < min(2 * count_rows_read(40_000), 16_000)


@pytest.mark.parametrize(
    "kind",
    [
        CurrentFormJob,
        RollingFeaturesJob,
        GameLogIngestJob,
        ArrivalDeduplicationJob,
        OpponentAverageJob,
    ],
)
def test_rows_read_for_scattered_batch_do_not_grow_with_player_count(
    spark, tmp_path, configure, kind
):
    configure(SMALL_LOAD_BYTES, 0)

    def count_rows_read(n_players: int) -> int:
        """Count rows read when odd game IDs arrive between the even IDs stored per 20-player team."""
        output_dir, input_dir = (
            str(tmp_path / f"{name}-{n_players}") for name in ("kept", "inbox")
        )
        history_df = spark.range(4 * n_players).selectExpr(
            "id AS arrival_id",
            "id div 4 AS player_id",
            "'s' AS season",
            "id div 80 * 8 + id % 4 * 2 AS game_id",
            "1L AS shots",
        )
        history_df = history_df.unionByName(
            table(spark, schemas.ARRIVALS, []), allowMissingColumns=True
        )
        late_game_ids = {
            p: p // 20 * 8 + 3 for p in range(0, n_players, n_players // 1000)
        }
        batch = [
            make_arrival(10**6 + p, p, n, 5, game_date=None)
            for p, n in late_game_ids.items()
        ]
        if kind is GameLogIngestJob:
            GameTable(spark, output_dir).append(history_df)
            roster_df = history_df.select("season", "player_id").distinct()
            job = GameLogIngestJob(
                spark,
                output_dir,
                f"{output_dir}-bad",
                LookupTable(roster_df, *roster_df.columns),
            )
            bodies = {
                p: json.dumps({"gameLog": [{"gameId": n}]})
                for p, n in late_game_ids.items()
            }
            batch = [
                make_response(p, b, player_id=p, season="s", game_type=2)
                for p, b in bodies.items()
            ]
        elif kind in (CurrentFormJob, OpponentAverageJob):
            job = kind(spark, output_dir, history_df)
            run_until_caught_up(
                job, append_parquet(spark, input_dir, schemas.ARRIVALS, [])
            )
        else:
            job = kind(spark, output_dir)
            history_df.write.parquet(input_dir)
            run_until_caught_up(job, input_dir)

        append_parquet(spark, input_dir, job.input_schema, batch)
        with measured_reading(spark) as metrics:
            run_until_caught_up(job, input_dir)
        added_count_expr = {
            CurrentFormJob: "count_if(n_games = 5)",
            OpponentAverageJob: "sum(n_rows)",
            GameLogIngestJob: "count(*)",
        }.get(kind, "count_if(shots = 5)")
        assert job.table.read().selectExpr(added_count_expr).first()[0] == 1000
        return (
            metrics.rows_of(f"{output_dir}/")
            if kind is GameLogIngestJob
            else metrics.rows
        )

    configure("spark.sql.maxMetadataStringLength", 10_000)
    rows_read_large = count_rows_read(40_000)
    rows_read_small = count_rows_read(2_000)
    assert rows_read_large <= rows_read_small <= 20_000
    assert rows_read_large == 0 or kind is not GameLogIngestJob


def test_ingest_job_merges_small_load_partitions(spark, tmp_path):
    job = make_ingest_job(spark, tmp_path / "games", tmp_path / "quarantine")
    for n in range(7):
        job.games.append(
            table(spark, schemas.GAME_LOGS, [make_game(1, n, 1, season="s")])
        )
    doc = make_response(
        1,
        json.dumps({"gameLog": [{"gameId": 7}]}),
        player_id=1,
        season="s",
        game_type=2,
    )
    run_until_caught_up(
        job, append_parquet(spark, tmp_path / "inbox", schemas.GAME_LOG_DOCS, [doc])
    )
    assert len(job.games.parts()) == 1
    assert_same_rows(job.games.read().select("game_id"), spark.range(8))


def test_ingest_job_appends_games_exactly_once_after_crash(spark, tmp_path):
    def make_job() -> GameLogIngestJob:
        return make_ingest_job(spark, tmp_path / "games", tmp_path / "quarantine")

    def write_response(doc_id: int, *game_ids: int | None, **overrides) -> None:
        body = json.dumps(
            {"gameLog": [{"gameId": n, "shots": doc_id} for n in game_ids]}
        )
        doc = make_response(
            doc_id, body, player_id=1, season="s", game_type=2, **overrides
        )
        append_parquet(spark, tmp_path / "inbox", schemas.GAME_LOG_DOCS, [doc])

    write_response(1, 10, None)
    write_response(2, 11, http_status=500)
    with crash_before_move_to(f"load={make_job().stream_id}-0"):
        run_until_caught_up(make_job(), tmp_path / "inbox")
    write_response(3, 10, 11)
    restarted_job = make_job()
    run_until_caught_up(restarted_job, tmp_path / "inbox")

    games_df = restarted_job.games.read()
    assert_same_rows(games_df.select("game_id", "shots"), [(10, 1), (None, 1), (11, 3)])
    assert rows_of(restarted_job.quarantine.read().select("doc_id", "reason")) == [
        (2, "bad_status")
    ]


def test_serving_job_answers_requests_exactly_once_after_crashes(spark, tmp_path):
    def make_job() -> PredictionServingJob:
        games_df = table(
            spark, schemas.GAME_LOGS, [make_game(1, 1, 2), make_game(2, 1, 5)]
        )
        model = LinearModel(0.0, {"shots_rolling_5": 1.0})
        return PredictionServingJob(spark, str(tmp_path / "replies"), games_df, model)

    input_dir = append_parquet(
        spark,
        tmp_path / "inbox",
        schemas.REQUESTS,
        [make_request(1, "1"), make_request(2, "x")],
    )
    with crash_before_move_to("replies/batch=0"):
        run_until_caught_up(make_job(), input_dir)
    crash_after_first_batch(make_job(), input_dir)
    restarted_job = make_job()
    run_until_caught_up(
        restarted_job,
        append_parquet(spark, input_dir, schemas.REQUESTS, [make_request(3, "2")]),
    )

    predictions_df = restarted_job.table.read().select("request_id", "predicted_shots")
    assert_same_rows(predictions_df, [(1, 2.0), (2, None), (3, 5.0)])
