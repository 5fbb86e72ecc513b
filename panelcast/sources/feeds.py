"""Definitions of the four JSON feeds and validation of their raw responses.

A response table has one row per fetch: ``doc_id``, the request parameters, ``fetched_at``,
``http_status`` and the raw ``body``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    desc,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from panelcast.functions.documents import evaluate_once, parse_arrays

HTTP_OK = 200


@dataclass(frozen=True)
class Feed:
    """A JSON feed: its landing path, its required arrays and the schema of their items.

    ``name`` is the name of its response table. In the landing zone, its files are stored under
    ``folder`` with one partition level per entry of ``parameters``, which maps each partition key
    to its column name.
    """

    name: str
    folder: str
    parameters: Mapping[str, str]
    arrays: tuple[str, ...]
    item_schema: str

    @cached_property
    def outline(self) -> Column:
        """The body's required arrays parsed with an empty item schema, which is cheaper."""
        return parse_arrays(col("body"), self.arrays, "struct<>")

    @cached_property
    def rejection(self) -> Column:
        """The rejection reason, or null if valid. Malformed items do not reject a response."""

        def get_body_error(document: Column) -> Column:
            is_missing_array = self._all_items(document).isNull()
            return when(document.isNull(), "bad_json").when(
                is_missing_array, "missing_array"
            )

        is_http_ok = col("http_status") == HTTP_OK
        return when(is_http_ok, evaluate_once(self.outline, get_body_error)).otherwise(
            "bad_status"
        )

    @cached_property
    def n_items(self) -> Column:
        """The number of rows ``items`` returns for a response, without parsing item fields."""
        items = evaluate_once(self.outline, self._all_items)
        return zeroifnull(when(col("http_status") == HTTP_OK, array_size(items)))

    def rejected(self, responses_df: DataFrame) -> DataFrame:
        """Return the invalid responses with ``feed`` and ``reason`` columns added."""
        checked_df = responses_df.select(
            lit(self.name).alias("feed"), "*", self.rejection.alias("reason")
        )
        return checked_df.filter(col("reason").isNotNull())

    def latest(self, responses_df: DataFrame) -> DataFrame:
        """Return the most recently fetched valid response, if any."""
        valid_df = responses_df.filter(self.rejection.isNull())
        return valid_df.orderBy(desc("fetched_at"), desc("doc_id")).limit(1)

    def items(self, responses_df: DataFrame) -> DataFrame:
        """Explode valid responses into one row per ``item``, with a 1-based ``item_no``."""
        exploded_df = responses_df.select(
            "*", posexplode(self._usable_items).alias("item_no", "item")
        )
        return exploded_df.drop("body").withColumn("item_no", col("item_no") + 1)

    @cached_property
    def _usable_items(self) -> Column:
        """The parsed items, or null if rejected, so validation and extraction share one parse."""
        document = parse_arrays(col("body"), self.arrays, self.item_schema)
        return when(
            col("http_status") == HTTP_OK, evaluate_once(document, self._all_items)
        )

    def _all_items(self, document: Column) -> Column:
        """Concatenate the required arrays. The result is null if any of them is missing."""
        return concat(*(document[name] for name in self.arrays))


# The fields read from each feed. Any others, such as a roster's goalies, are ignored.
STANDINGS = Feed(
    name="standings_docs",
    folder="standings",
    parameters={},
    arrays=("standings",),
    item_schema="struct<teamAbbrev: struct<default: string>>",
)
ROSTERS = Feed(
    name="roster_docs",
    folder="rosters",
    parameters={"season": "season", "team": "team_abbrev"},
    arrays=("forwards", "defensemen"),
    item_schema="struct<id: bigint>",
)
GAME_LOGS = Feed(
    name="game_log_docs",
    folder="game_logs",
    parameters={"season": "season", "game_type": "game_type", "player_id": "player_id"},
    arrays=("gameLog",),
    item_schema="struct<gameId: bigint, gameDate: string, teamAbbrev: string, "
    "opponentAbbrev: string, homeRoadFlag: string, goals: bigint, assists: bigint, "
    "shots: bigint, toi: string, pim: bigint>",
)
LEADERS = Feed(
    name="leaders_docs",
    folder="leaders",
    parameters={"season": "season", "game_type": "game_type"},
    arrays=("goals",),
    item_schema="struct<id: bigint, firstName: struct<default: string>, "
    "lastName: struct<default: string>, teamAbbrev: string, position: string, headshot: string>",
)
ALL_FEEDS = (STANDINGS, ROSTERS, GAME_LOGS, LEADERS)
