"""The nearest points on the globe, without comparing every place with every point.

Places look into the square bins around them, small ones first. A place is settled once its k-th
nearest candidate is nearer than anything outside these bins can be; the others go on to larger
bins. After a few rounds the bins cover everything. Positions must not reach across the 180th
meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityzones.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_000.0
FIRST_BIN_DEG = 0.01
GROWTH = 4


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance in metres on a sphere (haversine formula)."""
    a = F.sin(F.radians(lat2 - lat1) / 2) ** 2 \
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def nearest_points(places: DataFrame, points: DataFrame, kind: list[str], k: int, first_bin: float = FIRST_BIN_DEG) -> DataFrame:
    """For each place the ``k`` nearest points of every kind, ties going to the smaller point_id.

    ``places`` has place_id, lon and lat; ``points`` has point_id, lon, lat and the columns of
    ``kind``, all filled. Returns place_id, kind, point_id, distance_m and rank (from 1)."""
    ensure_checkpoint_dir(places.sparkSession)
    # Of points in one position, only the k with the smallest ids can ever be among the nearest.
    same = Window.partitionBy(*kind, "lon", "lat").orderBy("point_id")
    points = points.select(*kind, "point_id", "lon", "lat").withColumn("n", F.row_number().over(same)) \
        .where(F.col("n") <= k).drop("n").checkpoint()
    # A single row lists the kinds, as many as a place has rows in the result.
    kinds = points.agg(F.collect_set(F.struct(*kind)).alias("kinds"))
    left = places.select("place_id", F.col("lon").alias("at_lon"), F.col("lat").alias("at_lat")).join(kinds) \
        .select("place_id", "at_lon", "at_lat", F.inline("kinds")).checkpoint()
    extent = points.select("lon", "lat").union(places.select("lon", "lat")) \
        .agg(F.greatest(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))).first()[0] or 0.0
    place = ["place_id", *kind]
    found, size = None, first_bin
    while True:
        last = size > extent
        near = [F.explode(F.sequence(F.floor(F.col(c) / size) - 1, F.floor(F.col(c) / size) + 1)).alias(b)
                for c, b in (("at_lon", "bin_x"), ("at_lat", "bin_y"))]
        binned = points.select("*", F.floor(F.col("lon") / size).alias("bin_x"), F.floor(F.col("lat") / size).alias("bin_y"))
        candidates = left.select("*", near[0]).select("*", near[1]).join(binned, [*kind, "bin_x", "bin_y"]) \
            .withColumn("distance_m", great_circle_m(F.col("at_lon"), F.col("at_lat"), F.col("lon"), F.col("lat")))
        order = Window.partitionBy(*place).orderBy("distance_m", "point_id")
        ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # What lies outside is at least one bin away: at worst along the place's parallel.
        outside = EARTH_RADIUS_M * F.asin(F.cos(F.radians("at_lat")) * math.sin(math.radians(min(size, 90.0))))
        settled = F.lit(True) if last else \
            F.max(F.when((F.col("rank") == k) & (F.col("distance_m") < outside), True)).over(Window.partitionBy(*place)).isNotNull()
        done = ranked.withColumn("settled", settled).where("settled").select(*place, "point_id", "distance_m", "rank").checkpoint()
        found = done if found is None else found.union(done)
        if last:
            return found
        left = left.join(done.select(*place).distinct(), place, "left_anti").checkpoint()
        size *= GROWTH


def weighted_levels(nearest: DataFrame, kind: list[str]) -> DataFrame:
    """Mean ``level`` of the nearest points weighted by 1 / distance squared, per place and kind.

    A point exactly in the place gives its own level, that of the smallest id if there are several."""
    weight = 1 / F.nullif(F.col("distance_m"), F.lit(0.0)) ** 2
    first = F.col("rank") == 1
    return nearest.groupBy("place_id", *kind).agg(
        F.coalesce(F.max(F.when(first & (F.col("distance_m") == 0), F.col("level"))),
                   F.sum(F.col("level") * weight) / F.sum(weight)).alias("value"),
        F.count("*").cast("int").alias("n_points"), F.max(F.when(first, F.col("point_id"))).alias("nearest_id"),
        F.min("distance_m").alias("nearest_m"))
