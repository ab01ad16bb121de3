"""Track recommendations: taste learnt by matrix factorisation, and the best unplayed tracks of every user."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.session import checkpoint_dir

# Users and tracks whose scores one task computes at a time.
USERS_PER_BLOCK = 4_096
TRACKS_PER_BLOCK = 16_384


def listening_taste(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays per user and catalog track, skipped ones included: what the model learns from."""
    played = plays.where("user_id is not null").groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("streams"))
    return played.join(tracks.select("track_id"), "track_id").select("user_id", "track_id", "streams")


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column, numbered from 0 without gaps.

    Values are dealt over range partitions and numbered within each; the
    partitions' sizes, one row each, tell where each one starts.
    """
    checkpoint_dir(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.select(column).distinct().repartitionByRange(parts, column)
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
              .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return (dealt.join(F.broadcast(starts), "_part")
            .select(column, (F.col("_start") + place).cast("int").alias(number)))


def _best_of_block(count: int):
    def best(users: pd.DataFrame, tracks: pd.DataFrame) -> pd.DataFrame:
        if users.empty or tracks.empty:
            return pd.DataFrame({"user": [], "track": [], "score": []})
        tracks = tracks.sort_values("track")  # so that played tracks are found by bisection
        ids = tracks["track"].to_numpy()
        factors = np.stack(tracks["features"].to_numpy()).astype(np.float32)
        found = []
        for start in range(0, len(users), 256):
            some = users.iloc[start:start + 256]
            scores = np.stack(some["features"].to_numpy()).astype(np.float32) @ factors.T
            for row, played in enumerate(some["played"]):
                if played is not None:
                    scores[row, np.searchsorted(ids, played)] = -np.inf
            top = np.argpartition(-scores, min(count, len(ids)) - 1, axis=1)[:, :count]
            found.append(pd.DataFrame({"user": np.repeat(some["user"].to_numpy(), top.shape[1]), "track": ids[top].ravel(),
                                       "score": np.take_along_axis(scores, top, 1).ravel().astype(float)}))
        result = pd.concat(found)
        return result[np.isfinite(result["score"])]

    return best


def recommend_tracks(taste: DataFrame, count: int = 10, rank: int = 32, iterations: int = 10, seed: int = 42) -> DataFrame:
    """The ``count`` tracks with the highest scores that each user has not played, best first.

    ``taste`` holds one row per user and track played. Taste is learnt from
    it by implicit-feedback factorisation with ``rank`` factors. All tracks
    are scored for all users, one block of users and one of tracks at a time,
    so a task needs memory for its two blocks only, and only the best of each
    pair of blocks is passed on. A user with fewer unplayed tracks gets all of
    them. Equal scores are ordered by track id.
    """
    users, tracks = (numbered(taste, column, number).checkpoint() for column, number in (("user_id", "user"), ("track_id", "track")))
    ratings = taste.join(users, "user_id").join(tracks, "track_id").select(
        "user", "track", F.log1p("streams").cast("float").alias("weight")).checkpoint()
    if ratings.isEmpty():
        return taste.sparkSession.createDataFrame([], "user_id bigint, position int, track_id string, score double")
    model = ALS(rank=rank, maxIter=iterations, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed,
                userCol="user", itemCol="track", ratingCol="weight").fit(ratings)
    user_blocks, track_blocks = (math.ceil(df.count() / size) for df, size in ((users, USERS_PER_BLOCK), (tracks, TRACKS_PER_BLOCK)))

    def block(column: str, blocks: int):
        return F.pmod(F.col(column), F.lit(blocks))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    played = (ratings.groupBy("user", block("track", track_blocks).alias("track_block"))
              .agg(F.collect_list("track").alias("played")))
    wanting = (model.userFactors.select(F.col("id").alias("user"), "features", every(track_blocks).alias("track_block"))
               .join(played, ["user", "track_block"], "left").withColumn("user_block", block("user", user_blocks)))
    offered = (model.itemFactors.select(F.col("id").alias("track"), "features", every(user_blocks).alias("user_block"))
               .withColumn("track_block", block("track", track_blocks)))
    best = (wanting.groupBy("user_block", "track_block").cogroup(offered.groupBy("user_block", "track_block"))
            .applyInPandas(_best_of_block(count), "user int, track int, score double"))
    position = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "track"))
    return (best.withColumn("position", position).where(F.col("position") <= count)
            .join(users, "user").join(tracks, "track").select("user_id", "position", "track_id", "score"))
