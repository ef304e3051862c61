"""Mistyped coin ids: the known id that was probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(texts: Column) -> Column:
    """The given texts and all that lack one more character."""
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.concat(F.array(t), F.transform(
        F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))))


def suggest_ids(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """Nearest known id of every distinct ``coin_id`` of ``unknown``, by single characters to insert, delete or replace.

    Returns ``coin_id``, ``suggested_id`` (the smallest of the nearest), ``distance`` and
    ``n_candidates``; without a known id within ``max_distance``, NULL, NULL and 0.
    White space around an unknown id and its case don't count.  Two ids within the
    distance share a text that either leaves after dropping as many characters, so they
    meet in a join on those texts instead of one of all pairs.
    """
    def keyed(ids: DataFrame, text: Column) -> DataFrame:
        texts = F.array(text)
        for _ in range(max_distance):
            texts = _shortened(texts)
        return ids.select("*", F.explode(texts).alias("key"))

    plain = F.lower(F.regexp_replace("coin_id", r"(?U)^\s+|\s+\z", "")).alias("plain")
    asked = unknown.select("coin_id").distinct().select("coin_id", plain)
    ids = known.select(F.col("coin_id").alias("known_id")).distinct()
    pairs = (keyed(asked, F.col("plain")).join(keyed(ids, F.col("known_id")), "key").select("coin_id", "plain", "known_id").distinct()
             .withColumn("distance", F.levenshtein("plain", "known_id")).where(F.col("distance") <= max_distance))
    nearest = (pairs.groupBy("coin_id", "distance").agg(F.min("known_id").alias("suggested_id"), F.count("*").alias("n_candidates"))
               .groupBy("coin_id").agg(F.min(F.struct("distance", "suggested_id", "n_candidates")).alias("best")))
    return asked.join(nearest, "coin_id", "left").select(
        "coin_id", "best.suggested_id", "best.distance", F.coalesce("best.n_candidates", F.lit(0)).cast("long").alias("n_candidates"))


def unknown_coin_ids(requests: DataFrame, landing: DataFrame, stored: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every id of requests and landings that neither the daily table nor a successful landing has, with a suggestion."""
    known = stored.select("coin_id").union(landing.where("status = 200").select("coin_id")).where("coin_id is not null").distinct()
    counts = (requests.select("coin_id", F.lit(1).alias("request"), F.lit(0).alias("landed"))
              .union(landing.select("coin_id", F.lit(0), F.lit(1))).where("coin_id != ''").groupBy("coin_id")
              .agg(F.sum("request").alias("n_requests"), F.sum("landed").alias("n_landings")).join(known, "coin_id", "left_anti"))
    return counts.join(suggest_ids(counts, known, max_distance), "coin_id").select(
        "coin_id", "n_requests", "n_landings", "suggested_id", "distance", "n_candidates")
