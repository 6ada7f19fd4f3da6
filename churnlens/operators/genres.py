"""Genre recommendations from genres that are liked together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.plans.joins import join_small
from churnlens.sources.tables import materialize

PER_SUBSCRIBER = 3
_BLANKS = " \t\n\x0b\f\r"


def subscriber_genres(subscribers: DataFrame) -> DataFrame:
    """``user_id, genres``: each subscriber's distinct genres, sorted, over all their rows."""
    part = F.explode(F.split("favorite_genres", "[;,]", -1))
    return (subscribers.where("user_id IS NOT NULL").select("user_id", part.alias("genre"))
            .select("user_id", F.btrim("genre", F.lit(_BLANKS)).alias("genre")).where("genre != ''")
            .distinct()
            .groupBy("user_id").agg(F.array_sort(F.collect_list("genre")).alias("genres")))


def genre_recommendations(subscribers: DataFrame, out_dir: str, per_subscriber: int = PER_SUBSCRIBER) -> DataFrame:
    """``user_id, rank, genre, score``: the best genres a subscriber doesn't list.

    A genre scores, for each genre the subscriber lists, the number of
    subscribers who list both.  Ties go to the genre that sorts first.

    Subscribers with the same genres get the same answer, so all scoring runs
    on the distinct combinations; only the last join touches every subscriber.
    The genres per subscriber are written below ``out_dir`` for both uses.
    """
    users = materialize(subscriber_genres(subscribers), f"{out_dir}/subscriber_genres")
    combos = users.groupBy("genres").agg(F.count(F.lit(1)).alias("users"))
    listed = combos.select("genres", "users", F.explode("genres").alias("has"))
    together = (listed.select("has", "users", F.explode("genres").alias("genre")).where("has != genre")
                .groupBy("has", "genre").agg(F.sum("users").alias("both")))
    scores = (join_small(listed.select("genres", "has"), together, "has")
              .where(~F.array_contains("genres", F.col("genre")))
              .groupBy("genres", "genre").agg(F.sum("both").alias("score")))
    best = Window.partitionBy("genres").orderBy(F.desc("score"), "genre")
    chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_subscriber)
    return join_small(users, chosen, "genres").select("user_id", "rank", "genre", "score")
