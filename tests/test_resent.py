"""Merging re-sent games against a pairwise search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from bracketry.operators.features import team_season_features
from bracketry.operators.resent import GAME_COLUMNS, GAME_KEYS, split_reports
from bracketry.plans import jobs
from bracketry.sources import read_table
from compare import assert_same_rows
from fixtures import game, games, seeds
from plan_rows import shuffled_rows


def expected(rows, most=3):
    by_game = defaultdict(list)
    keys = [GAME_COLUMNS.index(k) for k in GAME_KEYS]
    for row in rows:
        by_game[tuple(row[k] for k in keys)].append(row)
    found = Counter()
    for reports in by_game.values():
        groups = []
        for k, row in enumerate(reports):
            near = [g for g in groups if any(sum(a != b for a, b in zip(row, reports[i])) <= most for i in g)]
            groups = [g for g in groups if g not in near] + [sorted([k, *(i for g in near for i in g)])]
        for g in groups:
            found[(*reports[g[-1]], len(g))] += 1
    return found


def changed(draw, row):
    row = list(row)
    for k in draw.sample(range(6, len(row)), draw.randrange(1, 5)):
        row[k] = draw.choice([None, 1, 2]) if k != 6 else draw.choice([None, "H"])
    return tuple(row)


def test_random_corrections(spark, scratch):
    draw = random.Random(5)
    rows = []
    for k in range(40):
        rows.append(game(2025, k % 5, k % 3, 70, 5, 60))
        for _ in range(draw.randrange(4)):
            rows.append(changed(draw, draw.choice(rows)))
    rows += [rows[0]] * 50
    source = f"{scratch}/in"
    games(spark, rows).coalesce(1).write.parquet(f"{source}/regular_games.parquet")
    seeds(spark, [(2025, "W01", 1)]).write.parquet(f"{source}/tourney_seeds.parquet")
    merged = jobs.merge_resent_games(spark, source, *[f"{scratch}/{n}" for n in ("merged", "old", "features")])
    assert Counter(map(tuple, merged.collect())) == expected([tuple(r) for r in read_table(spark, source, "regular_games").collect()])
    superseded = spark.read.parquet(f"{scratch}/old").selectExpr("sum(Reports)").first()[0]
    assert superseded + merged.count() == len(rows)
    assert_same_rows(jobs.read_features(spark, f"{scratch}/features").toPandas(), team_season_features(merged, seeds(spark, [(2025, "W01", 1)])).toPandas())


@pytest.mark.parametrize("which", ["odd"])
def test_stored_games(spark, scratch, which, request):
    folder = request.getfixturevalue(which)
    merged = jobs.merge_resent_games(spark, folder, *[f"{scratch}/{n}" for n in ("merged", "old", "features")])
    assert Counter(map(tuple, merged.collect())) == expected([tuple(r) for r in read_table(spark, folder, "regular_games").collect()])


def test_games_with_one_report_are_not_shuffled(spark):
    reports = games(spark, [game(2025, k % 100, k, 70, 5, 60) for k in range(500)] + [game(2025, 7, 7, 71, 5, 60)])
    single, several = split_reports(reports, lambda df: df.checkpoint())
    assert shuffled_rows(single) == 0
    assert (single.count(), several.count()) == (499, 2)
