import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marten import session
from marten.plans import library
from marten.sources.tables import save_tables
from marten.streaming.periods import set_aside


def test_wide_purchases_from_a_namespace(spark, tmp_path):
    day = datetime(2024, 1, 2)
    players = spark.createDataFrame([(1, "B", day), (2, None, day), (3, "A", None), (4, "A", day)],
                                    "player_id long, country string, created timestamp_ntz")
    games = spark.createDataFrame([(10, "G", "y", "g"), (11, "NULL", "x", "g"), (12, None, "x", "g"), (13, "H", None, None),
                                   (14, "I", "a", "g")],
                                  "game_id long, title string, developers string, genres string")
    bought = spark.createDataFrame([(p, g) for p in (1, 2, 3, 5) for g in (10, 10, 11, 12, 13, 14)] + [(4, 10), (4, 99)],
                                   "player_id long, game_id long")
    for folder in ("old", "new"):  # the second time replaces the tables
        tables = {"players": players, "games": games, "purchased_games": bought.limit(1) if folder == "old" else bought}
        save_tables(tables, "wide_test", str(tmp_path / folder))
    rows = [(r.player_id, r.game_id) for r in library.owned_games_wide(spark, "wide_test").collect()]
    assert rows == [(4, 10), (1, 14), (1, 10), (1, 13), (2, 14), (2, 10), (2, 13)]


@pytest.mark.parametrize("seed", [1, 2])
def test_reviews_follow_their_log_in_any_order(spark, tmp_path, seed):
    chance = random.Random(8)
    day = datetime(2024, 1, 1)
    log = [(chance.choice([None, *range(40)]), chance.choice([None, 1, 2]), chance.choice([None, 1.0, 5.0]),
            chance.choice([None, *(day + timedelta(days=d) for d in range(6))]), chance.random() < 0.3) for _ in range(400)]
    last = {}
    for review, game, helpful, at, deleted in log:
        if review is not None and at is not None:
            rank = (at, deleted, game or 0, helpful or 0.0)
            last[review] = max(last.get(review, (rank,)), (rank, game, helpful))
    expected = {(r, game, helpful, rank[0]) for r, (rank, game, helpful) in last.items() if not rank[1]}

    order = random.Random(seed)
    arriving = order.sample(log, len(log)) + order.sample(log, 100)  # some changes come twice
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    schema = "review_id long, game_id long, helpful double, changed_at timestamp_ntz, deleted boolean"
    for wave in (arriving[:150], arriving[150:]):
        spark.createDataFrame(wave, schema).repartition(2).write.mode("append").parquet(landing)
        got = library.sync_reviews(spark, landing, store, parts=3, files_at_once=seed)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    aside = {tuple(r) for r in set_aside(spark, store).collect()}
    assert aside == {r for r in log if r[0] is None or r[3] is None}


def test_stored_tables_can_be_read_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    (tmp_path / "input").write_text("1")
    table = session.stored_table(spark, "numbers", [str(tmp_path)], lambda: spark.range(0, 1050, 1, 1))
    per_file = table.groupBy(F.input_file_name()).count().agg(F.count("*"), F.max("count"), F.sum("count")).first()
    assert tuple(per_file) == (11, 100, 1050)
