"""A copy of the sample tables with hot keys, heaps of identical rows and damaged values.

Every row and every broken document added here is made up for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.schemas import INPUT_TABLES

HOT_PLAYER_ID = 1000001
Rows = list[dict]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write an edge-case copy of each input table, split across several Parquet files."""
    for name in INPUT_TABLES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source_table.to_pylist()
        rng = random.Random(name)
        _CORRUPTERS_BY_TABLE.get(name, lambda rows, chance: None)(rows, rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], source_table.schema)
            pq.write_table(table, table_dir / f"part-{part}.parquet")


def _inject_nulls(rows: Rows, chance: random.Random, columns: list[str]) -> None:
    for column in columns:
        for row in chance.sample(rows, len(rows) // 25):
            row[column] = None


def _skew_games(rows: Rows, chance: random.Random) -> None:
    for row in chance.sample(rows, len(rows) // 3):
        row["player_id"] = HOT_PLAYER_ID
    for row in chance.sample(rows, len(rows) // 3):
        row["opponent_abbrev"] = "VRM"
    for row in chance.sample(rows, 30):
        row["shots"] = chance.choice([-1, 0, 40])
        row["toi"] = chance.choice(
            ["-3:+07", "9" * 19 + ":00", "1:2:x", "\t5 : 6\n", "٣:00"]
        )
    chance.choice(rows).update(season="odd/season=1%")
    chance.choice(rows).update(game_date=date(1999, 12, 31))
    _inject_nulls(
        rows, chance, ["game_id", "game_date", "opponent_abbrev", "shots", "toi"]
    )


def _games(rows: Rows, chance: random.Random) -> None:
    duplicate_row = dict(
        next(row for row in rows if row["season"] == "20242025"), shots=3
    )
    _skew_games(rows, chance)
    rows += [dict(row) for row in chance.sample(rows, 200)]
    rows += [dict(duplicate_row) for _ in range(len(rows) // 2)]


def _corrupt_arrivals(rows: Rows, chance: random.Random) -> None:
    duplicate_row = dict(rows[-1])
    _skew_games(rows, chance)
    rows += [
        dict(duplicate_row, arrival_id=10**17 + n, shots=n % 3)
        for n in range(len(rows) // 2)
    ]


def _totals(rows: Rows, chance: random.Random) -> None:
    duplicate_row = dict(
        next(
            row
            for row in reversed(rows)
            if row["playerid"] not in (None, HOT_PLAYER_ID)
        )
    )
    for row in chance.sample(rows, 10):
        row[chance.choice(["i_f_shotsongoal", "i_f_xgoals", "icetime"])] = float("nan")
    _inject_nulls(rows, chance, ["playerid", "season", "position", "games_played"])
    rows += [dict(duplicate_row) for _ in range(len(rows) // 2)]


def _corrupt_requests(rows: Rows, chance: random.Random) -> None:
    for row in chance.sample(rows, len(rows) // 3):
        row.update(
            player_id=chance.choice([f"{HOT_PLAYER_ID}", f" +00{HOT_PLAYER_ID}\t"]),
            opponent_abbrev="VRM",
        )
    for raw_id in (str(2**63), str(-(2**63)), "1e6", "1_000", "１２"):
        chance.choice(rows)["player_id"] = raw_id
    _inject_nulls(rows, chance, ["player_id", "opponent_abbrev", "home_road_flag"])


def _corrupt_game_log_docs(rows: Rows, chance: random.Random) -> None:
    items = [
        {
            "gameId": 1,
            "gameDate": "2026-2-7",
            "shots": "3",
            "goals": 1.0,
            "toi": "10:00",
        },
        {"gameId": 2**63, "gameDate": "2026-02-07T00:00", "shots": True, "pim": [2]},
        {"gameid": 3, "shots": {"all": 2}},
        '{"gameId": 5}',
        7,
        None,
        [],
    ]
    valid_json = json.dumps({"gameLog": items})
    bodies = [
        valid_json,
        valid_json + " and more",
        valid_json + valid_json,
        f"[{valid_json}]",
        '{"gameLog": {}}',
        "null",
    ]
    for template in rows[:12]:
        for body in bodies:
            rows.append(
                dict(template, doc_id=10**6 + len(rows), http_status=200, body=body)
            )
    rows += [dict(rows[0], doc_id=10**7 + n) for n in range(len(rows) // 2)]


def _corrupt_roster_docs(rows: Rows, chance: random.Random) -> None:
    bodies = [
        '{"forwards": [{"id": "5"}, {"id": 6.5}, 7, {"id": 8}], "defensemen": []}',
        '{"Forwards": [], "defensemen": []}',
        '{"forwards": "none", "defensemen": [{"id": 9}]}',
        " \n ",
    ]
    for template in rows[:4]:
        for body in bodies:
            rows.append(
                dict(template, doc_id=10**6 + len(rows), http_status=200, body=body)
            )
    for n, team_abbrev in enumerate(["", "a/b=c", "50% +É", "_x", ".."], start=1):
        rows.append(dict(rows[0], doc_id=-n, team_abbrev=team_abbrev, season="007"))


def _corrupt_csv_lines(rows: Rows, chance: random.Random) -> None:
    lines = [
        'SITUATION,"note, quoted",PLAYERID,season,games_played,i_f_shotsongoal,a.b',
        f'5on5,"say ""hi"", twice",{HOT_PLAYER_ID},2023,10,1e1,x,surplus',
        '"5on5","",12.0,2023, 7 ,inf',
        "",
        " ",
        "all",
    ]
    for line_no, text in enumerate(lines, start=1):
        rows.append({"file_name": "by hand.csv", "line_no": line_no, "line_text": text})


def _corrupt_searches(rows: Rows, chance: random.Random) -> None:
    searched_at = datetime(2026, 1, 1)
    for text in ["a"] * 100 + ["\\", "[a-z]", "  ", "x" * 3000]:
        rows.append(
            {
                "query_id": 10**6 + len(rows),
                "searched_at": searched_at,
                "query_text": text,
            }
        )


_CORRUPTERS_BY_TABLE = {
    "game_logs": _games,
    "game_log_arrivals": _corrupt_arrivals,
    "skaters_season": _totals,
    "prediction_requests": _corrupt_requests,
    "game_log_docs": _corrupt_game_log_docs,
    "roster_docs": _corrupt_roster_docs,
    "season_csv_lines": _corrupt_csv_lines,
    "search_queries": _corrupt_searches,
}
