"""Name-dependent operators against plain-Python versions on the real tables."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bracketry.plans import queries

# Unicode white space (the White_Space property), as trimmed from references.
WHITE_SPACE = "".join(
    map(chr, [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def first_names(folder: str) -> dict[int, str]:
    table = pq.read_table(Path(folder) / "teams.parquet").to_pydict()
    names: dict[int, str] = {}
    for team_id, name in zip(table["TeamID"], table["TeamName"]):
        names.setdefault(team_id, name)
    return names


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_first_listing_names(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {row.TeamID: row.TeamName for row in queries.dedupe_teams(spark, folder).collect()}
    assert got == first_names(folder)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resolution_matches_plain_python(spark, which, request):
    folder = request.getfixturevalue(which)
    teams = pq.read_table(Path(folder) / "teams.parquet").to_pydict()
    ids = set(teams["TeamID"])
    by_name: dict[str, int] = {}
    for team_id, name in zip(teams["TeamID"], teams["TeamName"]):
        key = name.casefold()
        by_name[key] = max(by_name.get(key, team_id), team_id)
    requests = pq.read_table(Path(folder) / "pair_requests.parquet").to_pydict()
    expected = {}
    for request_id, a, b in zip(requests["RequestID"], requests["TeamA"], requests["TeamB"]):
        for side, reference in (("A", a), ("B", b)):
            if reference is None:
                expected[(request_id, side)] = (None, "missing")
                continue
            text = reference.strip(WHITE_SPACE)
            if text and re.fullmatch(r"[0-9]+", text):
                value = int(text)
                expected[(request_id, side)] = (value, "id") if value in ids else (None, "unknown_id")
            elif text and text.casefold() in by_name:
                expected[(request_id, side)] = (by_name[text.casefold()], "name")
            else:
                expected[(request_id, side)] = (None, "unknown_name")
    got = {(row.RequestID, row.Side): (row.TeamID, row.Status) for row in queries.resolve_teams(spark, folder).collect()}
    assert got == expected
