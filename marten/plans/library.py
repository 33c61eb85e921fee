"""Game library: key checks, owned games, review changes, type widening,
yearly history storage, reviews kept in step with a log and the player activity mart.

Inputs follow the library schema: ``players(player_id, country)``,
``games(game_id, title, genres)``, ``purchased_games(player_id, game_id)``,
``reviews(review_id, player_id, game_id, review, helpful, funny, awards,
posted)``, ``achievements(achievement_id, game_id)`` and
``history(player_id, achievement_id, date_acquired)``.
Constraints that a database would enforce at write time are reported as
checks; row changes are copy-on-write to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from marten.operators.quality import fk_violations, pk_violations
from marten.sources.layouts import read_year, write_by_year
from marten.sources.tables import delete_where, update_where
from marten.streaming.periods import correct_periods

NO_COUNTRY = "Не указана"

MART_SCHEMA = StructType([
    StructField("player_id", LongType()),
    StructField("country", StringType()),
    StructField("game_id", LongType()),
    StructField("game_title", StringType()),
    StructField("achievement_id", StringType()),
    StructField("date_acquired", TimestampNTZType()),
    StructField("review_id", LongType()),
    StructField("review", StringType()),
    StructField("helpful_reviews_count", IntegerType()),
    StructField("funny_reviews_count", IntegerType()),
    StructField("awards_reviews_count", IntegerType()),
])


def key_checks(players: DataFrame, games: DataFrame, purchased: DataFrame, reviews: DataFrame) -> DataFrame:
    """Primary-key and foreign-key violations, one row per (check, key value)."""
    parts = [
        pk_violations(players, "player_id", "players_pk"),
        pk_violations(games, "game_id", "games_pk"),
        pk_violations(reviews, "review_id", "reviews_pk"),
        fk_violations(purchased, players, "player_id", check="purchased_games_player_fk"),
        fk_violations(purchased, games, "game_id", check="purchased_games_game_fk"),
        fk_violations(reviews, games, "game_id", check="reviews_game_fk"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("check").alias("check_name"), F.col("key_value").cast("long").alias("key_value"), "rows")


def title_awards(reviews: DataFrame, games: DataFrame, title: str | F.Column) -> DataFrame:
    """Mean review awards for the games whose title equals ``title`` exactly."""
    t = title if isinstance(title, F.Column) else F.lit(title)
    g = games.filter(F.col("title") == t).select("game_id")
    return reviews.join(g, "game_id").agg(F.avg("awards").alias("avg_awards"))


def owned_games(players: DataFrame, purchased: DataFrame, games: DataFrame) -> DataFrame:
    """Player, game title and genres for every purchase with a known player and game."""
    return players.select("player_id").join(purchased.select("player_id", "game_id"), "player_id") \
        .join(games.select("game_id", "title", "genres"), "game_id") \
        .select("player_id", F.col("title").alias("game_title"), "genres")


def owned_games_wide(spark: SparkSession, namespace: str) -> DataFrame:
    """Every purchase with all columns of its player and game, sorted by country and developer, NULL last.

    Reads the tables ``players``, ``purchased_games`` and ``games`` of ``namespace``.
    Players need a creation date and games a title; the text ``NULL``, as exports
    write it, is none.
    """
    players, purchased, games = (spark.table(f"{namespace}.{t}") for t in ("players", "purchased_games", "games"))
    titled = games.filter(F.col("title") != "NULL")  # leaves out NULL too
    return players.filter(F.col("created").isNotNull()) \
        .join(purchased.select("player_id", "game_id").distinct(), "player_id").join(titled, "game_id") \
        .select("player_id", "country", "created", "game_id", "title", "developers", "genres") \
        .orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("developers"))


def change_reviews(reviews: DataFrame, new_review: DataFrame, new_text: str) -> DataFrame:
    """Delete the review with the smallest id, append ``new_review`` and rewrite the
    text of the review with the second smallest id.

    The ids are found by one aggregate broadcast as a single row, so no value
    passes through the driver.
    """
    ids = reviews.agg(F.min("review_id").alias("__first"))
    second = reviews.join(ids, F.col("review_id") > F.col("__first")).agg(F.min("review_id").alias("__second"))
    keyed = reviews.crossJoin(F.broadcast(ids)).crossJoin(F.broadcast(second))
    kept = delete_where(keyed, F.col("review_id") == F.col("__first"))
    appended = kept.unionByName(new_review.crossJoin(F.broadcast(ids)).crossJoin(F.broadcast(second)))
    changed = update_where(appended, F.col("review_id") == F.col("__second"), {"review": new_text})
    return changed.drop("__first", "__second")


def latest_reviews(changes: DataFrame) -> DataFrame:
    """The reviews that a log of changes leaves: each with the values of its last change, unless that deletes it.

    Among changes at the same moment a deletion wins, then the larger ``game_id``, then
    the larger ``helpful``.  Neither the order of the changes nor repeats matter.
    """
    last = F.max(F.struct("changed_at", "deleted", "game_id", "helpful")).alias("last")
    return changes.groupBy("review_id").agg(last).where("NOT last.deleted") \
        .select("review_id", "last.game_id", "last.helpful", "last.changed_at")


def sync_reviews(spark: SparkSession, landing: str, store: str, parts: int = 64,
                 files_at_once: int | None = None) -> DataFrame:
    """Apply the changes that have arrived in ``landing`` to the reviews kept in ``store`` and return all reviews.

    A change has ``review_id``, ``game_id``, ``helpful``, ``changed_at`` and ``deleted``.
    The reviews lie in ``parts`` by a hash of their id, and only those with new
    changes are written again.  Changes are kept, deletions too, so an older one that arrives
    late brings nothing back.  Those without an id or a time are set aside
    (:func:`marten.streaming.periods.set_aside`).
    """
    columns = ["review_id", "game_id", "helpful", "changed_at", "deleted"]
    part = F.pmod(F.xxhash64("review_id"), F.lit(parts)).cast("int")
    usable = F.col("review_id").isNotNull() & F.col("changed_at").isNotNull()
    return correct_periods(spark, landing, store, columns, columns, F.when(usable, part), latest_reviews, part, files_at_once)


def widen_stored(spark: SparkSession, path: str, col: str) -> DataFrame:
    """Re-read a stored table with ``col`` widened to a 64-bit integer; no rewrite needed."""
    stored = spark.read.parquet(path).schema
    wide = StructType([StructField(f.name, LongType(), f.nullable) if f.name == col else f for f in stored])
    return spark.read.schema(wide).parquet(path)


def history_by_year(spark: SparkSession, history: DataFrame, path: str, years, year: int) -> DataFrame:
    """Store history in yearly ranges of ``date_acquired`` (failing on dates outside them) and read one year."""
    write_by_year(history, "date_acquired", list(years), path)
    return read_year(spark, path, year).drop("year")


def activity_mart(players: DataFrame, purchased: DataFrame, games: DataFrame, achievements: DataFrame,
                  history: DataFrame, reviews: DataFrame, start: str, end: str,
                  min_purchases: int = 3) -> DataFrame:
    """One row per achievement earned between ``start`` and ``end`` (inclusive, as written) with the
    game, its purchase and the player's review, for players with more than ``min_purchases`` purchase rows.

    A missing country becomes a label and missing review counters become 0.
    The filter on ``date_acquired`` is applied to the history before any join.
    """
    active = purchased.groupBy("player_id").agg(F.count("game_id").alias("__n")) \
        .filter(F.col("__n") > min_purchases).select("player_id")
    h = history.filter(F.col("date_acquired").between(F.lit(start).cast("timestamp_ntz"),
                                                      F.lit(end).cast("timestamp_ntz")))
    # the history of the period names each player's games; only then do purchases come in
    earned = h.select("player_id", "achievement_id", "date_acquired").join(
        achievements.select("achievement_id", "game_id"), "achievement_id")
    j = (earned.join(active, "player_id", "left_semi")
         .join(players.select("player_id", "country"), "player_id")
         .join(purchased.select("player_id", "game_id"), ["player_id", "game_id"])
         .join(games.select("game_id", F.col("title").alias("game_title")), "game_id")
         .join(reviews.select("player_id", "game_id", "review_id", "review", "helpful", "funny", "awards"),
               ["player_id", "game_id"], "left"))
    return j.select(
        "player_id",
        F.coalesce(F.col("country"), F.lit(NO_COUNTRY)).alias("country"),
        "game_id", "game_title", "achievement_id", "date_acquired", "review_id", "review",
        F.coalesce(F.col("helpful"), F.lit(0)).alias("helpful_reviews_count"),
        F.coalesce(F.col("funny"), F.lit(0)).alias("funny_reviews_count"),
        F.coalesce(F.col("awards"), F.lit(0)).alias("awards_reviews_count"),
    ).to(MART_SCHEMA)
