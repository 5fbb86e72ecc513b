"""Entry points for the streaming jobs.

Each job monitors INBOX for Parquet files and returns the running query. With ``until_caught_up``
the query stops once all available files have been processed, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.jobs.answers import serving_model
from panelcast.league import SEASONS
from panelcast.plans.crawl import roster_lookup
from panelcast.sources import feeds
from panelcast.sources.game_table import GameTable
from panelcast.sources.landing import read_feed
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


def stream_game_logs(
    spark: SparkSession,
    inbox: str,
    source: str,
    target: str,
    quarantine: str,
    seasons: Sequence[str] = SEASONS,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Ingest game-log responses from INBOX into the game table TARGET, for rosters in SOURCE."""
    standings, rosters = (
        read_feed(spark, source, f) for f in (feeds.STANDINGS, feeds.ROSTERS)
    )
    job = GameLogIngestJob(
        spark, target, quarantine, roster_lookup(standings, rosters, seasons)
    )
    return job.start(inbox, until_caught_up)


def stream_first_arrivals(
    spark: SparkSession, inbox: str, target: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Deduplicate player-game records from INBOX and append them to the table TARGET."""
    return ArrivalDeduplicationJob(spark, target).start(inbox, until_caught_up)


def stream_current_form(
    spark: SparkSession,
    inbox: str,
    games: str,
    target: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Maintain each player's form in TARGET, bootstrapped from GAMES and updated from INBOX."""
    return CurrentFormJob(spark, target, GameTable(spark, games).read()).start(
        inbox, until_caught_up
    )


def stream_opponent_average(
    spark: SparkSession,
    inbox: str,
    games: str,
    target: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Maintain each opponent's mean in TARGET, bootstrapped from GAMES and updated from INBOX."""
    job = OpponentAverageJob(spark, target, GameTable(spark, games).read())
    return job.start(inbox, until_caught_up)


def stream_rolling_features(
    spark: SparkSession, inbox: str, target: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Maintain rolling shot features in the table TARGET for the records arriving in INBOX."""
    return RollingFeaturesJob(spark, target).start(inbox, until_caught_up)


def stream_load_monitor(
    spark: SparkSession, inbox: str, target: str, until_caught_up: bool = False
) -> StreamingQuery:
    """Maintain daily load metrics in the table TARGET for the records arriving in INBOX."""
    return LoadMonitorJob(spark, target).start(inbox, until_caught_up)


def stream_predictions(
    spark: SparkSession,
    inbox: str,
    games: str,
    model_dir: str,
    target: str,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Score the requests in INBOX using GAMES and the saved model, appending to TARGET."""
    games_df = GameTable(spark, games).read()
    job = PredictionServingJob(
        spark, target, games_df, serving_model(spark, model_dir, games_df)
    )
    return job.start(inbox, until_caught_up)
