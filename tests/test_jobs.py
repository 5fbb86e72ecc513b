"""End-to-end tests for the jobs and the CLI. Models use few trees to keep the tests fast."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from panelcast import cli
from panelcast.jobs.training import train_and_compare
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.boosting import BoostingParams
from panelcast.queries import serving_sql
from panelcast.queries.common import write_feature_table
from panelcast.sources.schemas import REQUESTS
from tests.building import make_request, append_parquet
from tests.comparing import assert_matches_sql
from tests.local_spark import run_with_default_spark_config

SMALL_BOOSTING_PARAMS = BoostingParams(n_trees=4, max_depth=2)


@pytest.fixture(scope="module")
def features(spark, small_data) -> str:
    return write_feature_table(spark, small_data)


def test_saved_model_is_overwritten_only_when_training_completes(
    spark, features, tmp_path
):
    model_path = str(tmp_path / "model")

    def train_and_count_trees(params: BoostingParams, **options) -> tuple[int, int]:
        run = train_and_compare(spark, features, model_path, params=params, **options)
        return run.trees_fitted, len(BoostedModel.load(spark, model_path).trees)

    assert train_and_count_trees(replace(SMALL_BOOSTING_PARAMS, n_trees=1)) == (1, 1)
    assert train_and_count_trees(SMALL_BOOSTING_PARAMS, stop_after=3) == (3, 1)
    assert train_and_count_trees(SMALL_BOOSTING_PARAMS) == (1, 4)
    assert train_and_count_trees(SMALL_BOOSTING_PARAMS) == (4, 4)


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "usage: panelcast" in capsys.readouterr().out


def test_cli_builds_features_trains_and_predicts(spark, small_data, tmp_path):
    games_path, totals_path = (
        f"{small_data}/{name}.parquet" for name in ("game_logs", "skaters_season")
    )
    features_path, model_path, responses_path = (
        str(tmp_path / name) for name in ("features", "model", "replies")
    )
    requests_path = append_parquet(
        spark, tmp_path / "inbox", REQUESTS, [make_request(1, "1000001")]
    )
    season_map = json.dumps({"20232024": 2022, "20242025": 2023})

    cli.main(
        [
            "build-features",
            games_path,
            totals_path,
            features_path,
            "--season-map",
            season_map,
        ]
    )
    cli.main(
        [
            "train-and-compare",
            features_path,
            model_path,
            "--holdout",
            "20242025",
            "--n-trees",
            "2",
        ]
    )
    cli.main(
        [
            "stream-predictions",
            requests_path,
            games_path,
            model_path,
            responses_path,
            "--until-caught-up",
        ]
    )

    assert spark.read.parquet(features_path).filter("prev_season = 2024").isEmpty()
    assert len(BoostedModel.load(spark, model_path).trees) == 2
    assert spark.read.parquet(responses_path).first().predicted_shots > 0


def test_long_training_run_succeeds_with_default_spark_config(
    spark, features, tmp_path
):
    model_path = str(tmp_path / "model")
    cli_args = ["--n-trees", "45", "--max-depth", "1"]
    run_with_default_spark_config(
        tmp_path,
        "-m",
        "panelcast",
        "train-and-compare",
        features,
        model_path,
        *cli_args,
    )
    assert len(BoostedModel.load(spark, model_path).trees) == 45


def test_cli_writes_search_and_query_results(spark, small_data, tmp_path):
    matches_path = str(tmp_path / "found")
    teams_path = str(tmp_path / "teams")
    cli.main(
        [
            "search-players",
            f"{small_data}/search_queries.parquet",
            small_data,
            matches_path,
        ]
    )
    cli.main(["query", "team_directory", small_data, "--target", teams_path])

    assert_matches_sql(
        spark.read.parquet(matches_path), serving_sql.SEARCH_MATCHES, small_data
    )
    assert_matches_sql(
        spark.read.parquet(teams_path), serving_sql.TEAM_DIRECTORY, small_data
    )
