"""Outlines of districts: the sides that their cells do not share, traced into closed rings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Position = tuple[float, float]


def outer_sides(cells: DataFrame) -> DataFrame:
    """Sides that no other cell of their district has, with the district on their left.

    ``cells`` has district_id, district_size and four corners. A repeated cell counts once."""
    corners = [F.struct(F.col(f"lon{i}").alias("lon"), F.col(f"lat{i}").alias("lat")) for i in (1, 2, 3, 4)]
    # The cross product of the diagonals is positive where the corners run counter-clockwise.
    turn = (F.col("lon3") - F.col("lon1")) * (F.col("lat4") - F.col("lat2")) \
        - (F.col("lat3") - F.col("lat1")) * (F.col("lon4") - F.col("lon2"))
    sides = [F.struct(F.when(turn > 0, a).otherwise(b).alias("start"), F.when(turn > 0, b).otherwise(a).alias("stop"))
             for a, b in zip(corners, corners[1:] + corners[:1])]
    return cells.distinct().select("district_id", "district_size", F.explode(F.array(*sides)).alias("side")) \
        .where("side.start != side.stop") \
        .groupBy("district_id", F.least("side.start", "side.stop").alias("a"), F.greatest("side.start", "side.stop").alias("b")) \
        .agg(F.count("*").alias("n"), F.first("side").alias("side"), F.first("district_size").alias("district_size")) \
        .where("n = 1") \
        .select("district_id", "district_size", F.col("side.start.lon").alias("lon"), F.col("side.start.lat").alias("lat"),
                F.col("side.stop.lon").alias("next_lon"), F.col("side.stop.lat").alias("next_lat"))


def closed_rings(sides: list[tuple[Position, Position]]) -> list[list[Position]]:
    """Rings of directed sides, none of which passes a position twice.

    A walk that comes back to a position it has passed closes a ring there and goes on without it."""
    onward: dict[Position, list[Position]] = {}
    for start, stop in sides:
        onward.setdefault(start, []).append(stop)
        onward.setdefault(stop, [])
    rings = []
    for first in onward:
        while onward[first]:
            path, place = [first], {first: 0}
            while onward[path[-1]]:
                here = onward[path[-1]].pop()
                if here in place:
                    ring = path[place[here]:]
                    rings.append(ring)
                    for passed in ring[1:]:
                        del place[passed]
                    path = path[:place[here] + 1]
                else:
                    place[here] = len(path)
                    path.append(here)
    return rings


def signed_area(ring: list[Position]) -> float:
    """Area of a ring, negative where it runs clockwise."""
    x, y = ring[0]
    return sum((a - x) * (d - y) - (c - x) * (b - y) for (a, b), (c, d) in zip(ring, ring[1:] + ring[:1])) / 2


def _outline(sides: pd.DataFrame) -> pd.DataFrame:
    rings = closed_rings(list(zip(zip(sides["lon"], sides["lat"]), zip(sides["next_lon"], sides["next_lat"]))))
    placed = []
    for ring in rings:
        start = ring.index(min(ring))
        placed.append((signed_area(ring) < 0, [list(p) for p in ring[start:] + ring[:start + 1]]))
    placed.sort()
    return pd.DataFrame({"district_id": sides["district_id"][:1], "district_size": sides["district_size"][:1],
                         "n_holes": len(rings) - 1, "rings": [[ring for _, ring in placed]]})


def district_outlines(cells: DataFrame) -> DataFrame:
    """One polygon per district: the outer ring counter-clockwise, then its holes clockwise.

    Each ring starts and ends with its smallest position, and holes follow the order of their
    starts. Only the sides of the outline, which are the row that comes out, meet in one task."""
    return outer_sides(cells).groupBy("district_id").applyInPandas(
        _outline, "district_id long, district_size long, n_holes int, rings array<array<array<double>>>")
