"""Substring search on player names in the goal leaders feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from panelcast.functions.scalars import array_mean, full_name, name_matches
from panelcast.league import REGULAR_SEASON, MAX_SEARCH_RESULTS, SEARCH_SEASON
from panelcast.operators.joins import LookupTable
from panelcast.plans.form import get_recent_games
from panelcast.sources.feeds import LEADERS

PLAYER_PROFILE_COLUMNS = ("player_id", "name", "team", "position", "headshot")

# The longest n-gram in the search index. It affects the index size but never the results.
_MAX_NGRAM_LENGTH = 6


def flatten_leaders(leaders_docs: DataFrame) -> DataFrame:
    """Flatten valid responses to one row per player; ``item_no`` is the position in the feed."""
    item = col("item")
    return LEADERS.items(leaders_docs).select(
        "doc_id",
        "item_no",
        "season",
        "game_type",
        item["id"].alias("player_id"),
        full_name(item["firstName"]["default"], item["lastName"]["default"]).alias(
            "name"
        ),
        item["teamAbbrev"].alias("team"),
        item["position"].alias("position"),
        item["headshot"].alias("headshot"),
    )


def get_current_leaders(
    leaders_docs: DataFrame, season: str = SEARCH_SEASON
) -> DataFrame:
    """Return the players in the latest valid response for a regular season."""
    season_filter = (col("season") == season) & (col("game_type") == REGULAR_SEASON)
    latest = LEADERS.latest(leaders_docs.filter(season_filter))
    return flatten_leaders(latest).select("item_no", *PLAYER_PROFILE_COLUMNS)


def search_players(
    queries: DataFrame, leaders: DataFrame, hits: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """Return each query's first ``hits`` leaders, in feed order, whose name contains its text.

    To avoid a cross join, each query is equi-joined on its prefix to an n-gram index of the names,
    and only those candidates are matched against the full query text. All columns of ``leaders``
    except ``item_no`` are returned.
    """
    prefix = substring(lower("query_text"), 1, _MAX_NGRAM_LENGTH)
    probes = queries.select("query_id", "query_text", prefix.alias("piece"))
    with_candidates = LookupTable(_build_ngram_index(leaders, hits), "piece").join_to(
        probes, "query_id", "inner"
    )

    matches = F.filter(
        "candidates",
        lambda candidate: name_matches(candidate["name"], col("query_text")),
    )
    results = with_candidates.select(
        "query_id", posexplode(F.slice(matches, 1, hits)).alias("i", "card")
    )
    return results.select("query_id", (col("i") + 1).alias("match_no"), "card.*").drop(
        "item_no"
    )


def search_with_form(
    queries: DataFrame, leaders: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Return each query's top hit with the player's team name and recent shots, newest first.

    The small leaders table is enriched first, so the large queries table needs only one join.
    """
    recent_games = get_recent_games(games.join(leaders, "player_id", "left_semi"))
    sorted_games = sort_array(collect_list(struct("recency", "shots")))
    shot_lists = recent_games.groupBy("player_id").agg(
        sorted_games["shots"].alias("recent_shots")
    )
    team_names = teams.select(
        col("abbrev").alias("team"), col("name").alias("team_name")
    )

    enriched_leaders = leaders.join(team_names, "team", "left").join(
        shot_lists, "player_id", "left"
    )
    profiles = enriched_leaders.select(
        "item_no",
        "player_id",
        "name",
        "team_name",
        coalesce("recent_shots", array()).alias("recent_shots"),
        array_mean(col("recent_shots")).alias("shots_rolling_10"),
    )
    return search_players(queries, profiles, hits=1).drop("match_no")


def _build_ngram_index(leaders: DataFrame, hits: int) -> DataFrame:
    """Build an inverted index from lowercase name n-grams to one response's leaders, in feed order.

    An n-gram shorter than the maximum length only joins to a query that equals it. All its leaders
    match that query, so only the first ``hits`` need to be stored.
    """
    name = lower("name")
    ngrams = transform(
        sequence(lit(1), length(name)),
        lambda start: array(
            *(substring(name, start, n + 1) for n in range(_MAX_NGRAM_LENGTH))
        ),
    )
    entries = leaders.filter(col("name") != "").select(
        explode(array_distinct(flatten(ngrams))).alias("piece"),
        struct("item_no", *leaders.drop("item_no").columns).alias("card"),
    )
    profiles = sort_array(collect_list("card"))
    candidates = when(
        length("piece") < _MAX_NGRAM_LENGTH, F.slice(profiles, 1, hits)
    ).otherwise(profiles)
    return entries.groupBy("piece").agg(candidates.alias("candidates"))
