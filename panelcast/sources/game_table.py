"""The append-only game table, stored as plain Parquet in ``season=.../load=...`` partitions.

A load is fully staged next to the table and committed with one atomic rename, after which its
season partitions are moved into the table. Readers always see all of a committed load, even midway
through the moves, and the next writer finishes any interrupted moves. Assumes a single writer.

Loads can be merged. Merged rows keep their original load ID, so incremental consumers that track
loads, such as the feature table, see no change.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, nvl, trunc

from panelcast.operators.joins import prefilter_by_keys
from panelcast.operators.keys import deduplicate_new_rows
from panelcast.operators.layout import union_by_name
from panelcast.session import get_small_load_bytes
from panelcast.sources.key_summaries import (
    collect_file_paths,
    find_candidate_matches,
    write_key_summary,
)
from panelcast.sources.schemas import GAME_COLUMNS, GAME_KEY, GAME_LOGS
from panelcast.sources.storage import Location, generate_unique_name
from panelcast.sources.tables import (
    resolve_current_version,
    new_staging_location,
    complete_pending_commit,
    read_partitions,
    archive_version,
    create_local_dataframe,
    swap_in,
    get_work_folder,
)

_ROWS_PER_PAGE = 4096

# Exclude a load from a merge if it exceeds this multiple of all smaller loads' combined size.
_MERGE_RATIO = 4

# A key summary lookup takes several Spark jobs. A full key scan is faster when the table is within
# both of these limits: total bytes, and bytes per incoming row.
_SMALL_TABLE_BYTES = 32 << 20
_BYTES_PER_OFFER = 256

_MERGED = "_merged.json"
_SUMMARY = "_summary/keys"
_QUARTER = "_quarter"


class GameTable:
    """A table with one row per player and game. The first row written for a key is never updated."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._pending = get_work_folder(self.location) / "pending"
        self._receipts = get_work_folder(self.location) / "loaded"
        self._layout_checked = False
        self._part_sizes: dict[str, int] = {}

    def read(self) -> DataFrame:
        """Read all rows. Supports any Parquet directory layout."""
        if self._pending.children():
            return self.read_parts(self.parts())
        return _scan(resolve_current_version(self.location)).select(*GAME_COLUMNS)

    def parts(self) -> list[str]:
        """List the table's ``season=.../load=...`` partitions, each of which is immutable."""
        return sorted(
            part for _, paths_by_part in self._parts_by_root() for part in paths_by_part
        )

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the rows in the given partitions."""
        return self._scan_parts(parts).select(*GAME_COLUMNS)

    def loads(self) -> list[str]:
        """List the IDs of the loads that added rows. They are stable across merges and compaction."""
        physical_ids = set(map(_parse_load_id, self.parts()))
        return sorted(
            original_id
            for load in physical_ids
            for original_id in self._first_loads(load)
        )

    def read_loads(self, load_ids: Collection[str]) -> DataFrame:
        """Read the rows added by the given loads, even if they have since been merged."""
        requested_ids = set(load_ids)
        parts = [
            part
            for part in self.parts()
            if requested_ids & {*self._first_loads(_parse_load_id(part))}
        ]
        unescaped_ids = [unquote(load_id, "latin-1") for load_id in requested_ids]
        df = self._scan_parts(parts).filter(col("first_load").isin(unescaped_ids))
        return df.select(*GAME_COLUMNS)

    def rows_in_load(self, load_id: str) -> int:
        """Count the rows added by a completed load. Only valid until the load is merged."""
        parts = [
            f"{season.name}/load={load_id}"
            for season in self.location.children("season=")
        ]
        parts = [part for part in parts if (self.location / part).exists()]
        return _scan(self.location, parts).count() if parts else 0

    def open_for_writing(self) -> None:
        """Create the table if it does not exist and finish any interrupted commits."""
        complete_pending_commit(self.location)
        if not self._layout_checked:
            self._require_load_folders()
        self.location.make_folder()
        self._publish_pending()

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return self._receipt(load_id).exists()

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match a key in ``keys_df``.

        For loads with a key summary, only files that may contain a matching key are opened, and
        only the pages covering the matching games are read. Small loads are scanned in full.
        """
        self.open_for_writing()
        parts = self.parts()
        summaries = {
            load: self._receipts / load / _SUMMARY
            for load in map(_parse_load_id, parts)
        }
        summaries = {
            load: summary for load, summary in summaries.items() if summary.exists()
        }
        df = self.read_parts(
            [part for part in parts if _parse_load_id(part) not in summaries]
        )
        if not summaries:
            return df
        matches_df = find_candidate_matches(list(summaries.values()), keys_df).persist()
        try:
            if file_paths := collect_file_paths(matches_df):
                candidates_df = _scan(self.location, file_paths).select(*GAME_COLUMNS)
                df = df.union(
                    prefilter_by_keys(
                        candidates_df, matches_df, ["game_id"], is_sorted=True
                    )
                )
        finally:
            matches_df.unpersist()
        return df

    def unseen(self, incoming_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the incoming rows that would be inserted; see ``deduplicate_new_rows``."""
        self.open_for_writing()
        use_full_scan = self._is_small_beside(incoming_df)
        existing_df = (
            self.read_parts(self.parts()) if use_full_scan else self.near(incoming_df)
        )
        return deduplicate_new_rows(incoming_df, existing_df, GAME_KEY, order_by)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` without deduplicating it. Idempotent for a given ``load_id``."""
        self.open_for_writing()
        load_id = load_id or generate_unique_name("load")
        if not self.has_load(load_id):
            staging_dir = self._write(
                df.select(*GAME_COLUMNS), _load_sort_order(), load_id
            )
            staging_dir.move_to(self._pending / load_id)
            self._publish_pending()

    def merge(self, load_ids: Collection[str]) -> None:
        """Compact the given loads into a single load with few files, leaving the data unchanged."""
        self.open_for_writing()
        parts = [part for part in self.parts() if _parse_load_id(part) in load_ids]
        if parts:
            merged_id = generate_unique_name("merged")
            staging_dir = self._rewrite(parts, _load_sort_order(), merged_id)
            staging_dir.move_to(self._pending / merged_id)
            self._publish_pending()

    def merge_small_loads(self, at_least: int = 2) -> None:
        """Merge the smaller loads if there are ``at_least`` that many.

        A large load is included only if the others add a significant fraction of its size, which
        keeps write amplification logarithmic in the table size.
        """
        self.open_for_writing()
        sizes = self._load_sizes()
        for load, size in sizes.most_common():
            if size <= max(
                get_small_load_bytes(self.spark), _MERGE_RATIO * (sizes.total() - size)
            ):
                break
            del sizes[load]
        if len(sizes) >= at_least:
            self.merge(sizes)

    def compact(self) -> None:
        """Rewrite the table as one load whose files are sorted by player, date and game.

        Files cover narrow ranges of players, so a scan for a few players skips most of them. The
        old table stays in place until the new one is complete.
        """
        complete_pending_commit(self.location)
        self._publish_pending()
        order_by = list(map(asc_nulls_last, ("player_id", "game_date", "game_id")))
        load_id = generate_unique_name("compacted")
        compacted_dir = new_staging_location(self.location)
        staging_dir = self._rewrite(self.parts(), order_by, load_id)
        compacted_dir.make_folder()
        _move_season_partitions(staging_dir, compacted_dir, load_id)
        staging_dir.move_to(self._receipts / load_id)
        swap_in(compacted_dir, self.location)

    def _load_sizes(self) -> Counter[str]:
        """Return bytes per load. Partition sizes are cached, as each needs a full file listing."""
        cached_sizes, self._part_sizes, sizes = self._part_sizes, {}, Counter()
        for part in self.parts():
            self._part_sizes[part] = (
                cached_sizes.get(part) or (self.location / part).size()
            )
            sizes[_parse_load_id(part)] += self._part_sizes[part]
        return sizes

    def _is_small_beside(self, incoming_df: DataFrame) -> bool:
        table_bytes = self._load_sizes().total()
        if table_bytes <= get_small_load_bytes(self.spark):
            return True
        return (
            table_bytes <= _SMALL_TABLE_BYTES
            and table_bytes <= _BYTES_PER_OFFER * incoming_df.count()
        )

    def _rewrite(
        self, parts: Sequence[str], order_by: Sequence[Column | str], load_id: str
    ) -> Location:
        """Stage ``parts``, or a whole table in another layout, as range-partitioned files.

        The row index in the source file acts as a salt, so even identical rows can be split across
        ranges.
        """
        df = _scan(self.location, parts).withColumn(
            "row_in_file", col("_metadata.row_index")
        )
        repartitioned_df = _with_quarter(df).repartitionByRange(
            "season", *order_by, "row_in_file"
        )
        output_df = repartitioned_df.drop("row_in_file", _QUARTER)
        staging_dir = self._write(
            output_df.fillna({"first_load": load_id}), order_by, load_id
        )
        replaced_ids = sorted(set(map(_parse_load_id, parts)))
        original_ids = [
            original_id
            for load in replaced_ids
            for original_id in self._first_loads(load)
        ]
        (staging_dir / _MERGED).write_json(
            {"parts": list(parts), "first_loads": original_ids or [load_id]}
        )
        return staging_dir

    def _write(
        self, df: DataFrame, order_by: Sequence[Column | str], load_id: str
    ) -> Location:
        """Stage a load. Small loads get no key summary, since scanning them is just as fast."""
        staging_dir = new_staging_location(self.location)
        writer = _sort_by_season(df, order_by).write.partitionBy("season")
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            staging_dir.path
        )
        if staging_dir.size() > get_small_load_bytes(self.spark):
            write_key_summary(staging_dir, load_id, staging_dir / _SUMMARY)
        return staging_dir

    def _receipt(self, load_id: str) -> Location:
        """Return the load's directory, which remains as a commit marker after publishing."""
        pending_dir = self._pending / load_id
        return pending_dir if pending_dir.exists() else self._receipts / load_id

    def _first_loads(self, load_id: str) -> list[str]:
        manifest = self._receipt(load_id) / _MERGED
        return manifest.read_json()["first_loads"] if manifest.exists() else [load_id]

    def _scan_parts(self, parts: Sequence[str]) -> DataFrame:
        dfs = [
            _scan(root, paths).fillna({"first_load": unquote(root.name, "latin-1")})
            for root, paths_by_part in self._parts_by_root()
            if (
                paths := [
                    paths_by_part[part] for part in parts if part in paths_by_part
                ]
            )
        ]
        return union_by_name(
            dfs
            or [
                create_local_dataframe(
                    self.spark, [], f"{GAME_LOGS}, first_load string"
                )
            ]
        )

    def _parts_by_root(self) -> list[tuple[Location, dict[str, str]]]:
        """Return ``(root, {partition: relative path})`` for the table and each pending load."""
        table_dir = resolve_current_version(self.location)
        pending_loads = self._pending.children()
        published_parts = {
            f"{season.name}/{load.name}"
            for season in table_dir.children("season=")
            for load in season.children("load=")
        }.difference(*map(_get_replaced_parts, pending_loads))
        return [(table_dir, dict(zip(published_parts, published_parts)))] + [
            (
                load,
                {
                    f"{s.name}/load={load.name}": s.name
                    for s in load.children("season=")
                },
            )
            for load in pending_loads
        ]

    def _publish_pending(self) -> None:
        """Move pending loads into the table and archive the partitions they replace."""
        for load in self._pending.children():
            for part in _get_replaced_parts(load):
                archive_version(self.location / part, self.location)
            _move_season_partitions(load, self.location, load.name)
            load.move_to(self._receipts / load.name)

    def _require_load_folders(self) -> None:
        """Reject other layouts, because Spark ignores files next to partition directories."""
        entries = self.location.children()
        for season in self.location.children("season="):
            entries += season.children()
        if any(
            not entry.name.startswith(("season=", "load=", "_", "."))
            for entry in entries
        ):
            raise ValueError(
                f"{self.location.path} has another layout; compact it before loading"
            )
        self._layout_checked = True


def _scan(root: Location, paths: Sequence[str] = ()) -> DataFrame:
    """Read the game columns and ``first_load``, which is null outside ``load=`` partitions.

    ``season`` is never null, but Spark reads an empty-string partition value back as null.
    """
    df = read_partitions(root, paths, f"{GAME_LOGS}, first_load string, load string")
    filled_columns = {
        "season": coalesce("season", lit("")),
        "first_load": nvl("first_load", "load"),
    }
    return df.withColumns(filled_columns).drop("load")


def _load_sort_order() -> list[Column | str]:
    """Return a sort order that enables Parquet page skipping by both quarter and game."""
    return [_QUARTER, "game_id", "player_id"]


def _with_quarter(df: DataFrame) -> DataFrame:
    """Add the quarter as a column so that sorts do not re-evaluate it for every comparison."""
    return df.withColumn(_QUARTER, trunc("game_date", "quarter"))


def _sort_by_season(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return _with_quarter(df).sortWithinPartitions("season", *order_by).drop(_QUARTER)


def _parse_load_id(part: str) -> str:
    return part.partition("/load=")[2]


def _get_replaced_parts(load: Location) -> list[str]:
    return (load / _MERGED).read_json()["parts"] if (load / _MERGED).exists() else []


def _move_season_partitions(
    source_dir: Location, table_dir: Location, load_id: str
) -> None:
    for season in source_dir.children("season="):
        season.move_to(table_dir / season.name / f"load={load_id}")
