"""The city grid: cell corners, membership in zones, points in cells, neighbours and districts.

Points are placed in cell boxes by a binned equi-join: each box is expanded over the square bins
it touches, each point has exactly one bin, and the exact test runs after the join. The join has
an equality key, so Spark shuffles (or, when adaptive execution measures a small side, broadcasts)
instead of comparing every point with every box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.session import ensure_checkpoint_dir

CORNER_COLUMNS = ("lon1", "lat1", "lon2", "lat2", "lon3", "lat3", "lon4", "lat4")


def grid_corners(features: DataFrame) -> DataFrame:
    """One row per GeoJSON feature: cell key, feature id, four corners, outer-ring length.

    The key is ``properties.cellId`` as a whole number. Corners are the first four positions of
    the outer ring (NW, NE, SE, SW); a position's first number is lon, its second lat. A feature
    without a key or coordinates, or with an outer ring under four positions, fails the job."""
    ring = F.col("geometry.coordinates")[0]
    n_pos = F.size(F.col("geometry.coordinates")[0])
    key = F.col("properties.cellId")
    bad_key = key.isNull() | (key != F.floor(key))
    bad_ring = F.col("geometry.coordinates").isNull() | ring.isNull() | (n_pos < 4)
    checked = F.when(bad_key, F.raise_error(F.concat(
        F.lit("grid feature without a whole cellId, feature id "), F.col("id").cast("string")))) \
        .when(bad_ring, F.raise_error(F.concat(
            F.lit("grid feature with an outer ring under four positions, feature id "),
            F.col("id").cast("string")))) \
        .otherwise(key.cast("bigint"))
    corners = []
    for i in range(4):
        pos = F.get(ring, i)
        corners += [F.get(pos, 0).alias(f"lon{i + 1}"), F.get(pos, 1).alias(f"lat{i + 1}")]
    return features.select(checked.alias("cell_id"), F.col("id").alias("feature_id"), *corners,
                           n_pos.cast("int").alias("n_positions"))


def zone_cells(classes: DataFrame, corners: DataFrame) -> DataFrame:
    """Corners of every classified cell that has a grid feature, labelled with its zone."""
    return corners.join(classes.select("cell_id", "zone"), "cell_id") \
        .select("zone", F.col("cell_id").alias("id"), *CORNER_COLUMNS)


def cells_in_zone(corners: DataFrame, classes: DataFrame, zone: str) -> DataFrame:
    """Grid cells of one class: a semi join on the class table. Only 'work', 'relax' and
    'other' are classes; a cell with no share belongs to none."""
    if zone not in settings.ZONES:
        raise ValueError(f"unknown zone class {zone!r}; expected one of {settings.ZONES}")
    members = classes.where(F.col("zone") == zone).select("cell_id")
    return corners.join(members, "cell_id", "left_semi")


def _bin(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size))


def _bins(lo: Column, hi: Column, size: float) -> Column:
    return F.when(lo <= hi, F.sequence(_bin(lo, size), _bin(hi, size))) \
        .otherwise(F.array().cast("array<bigint>"))


def box_contains(lon: Column, lat: Column, strict: bool = True,
                 reference_bounds: bool = False) -> Column:
    """Containment of a point in a cell box (lon1..lon3, lat3..lat1).

    ``reference_bounds`` applies the historical north test, which compares the point's longitude
    with the box's north latitude."""
    lon1, lon3, lat1, lat3 = F.col("lon1"), F.col("lon3"), F.col("lat1"), F.col("lat3")
    north = lon if reference_bounds else lat
    if strict:
        return (lon > lon1) & (lon < lon3) & (lat > lat3) & (north < lat1)
    return (lon >= lon1) & (lon <= lon3) & (lat >= lat3) & (north <= lat1)


def locate_points(points: DataFrame, boxes: DataFrame, strict: bool = True,
                  reference_bounds: bool = False, bin_deg: float = settings.BIN_DEG) -> DataFrame:
    """Inner join of points (``longitude``, ``latitude``) to the boxes that contain them.

    Boxes carry ``lon1, lat1, lon3, lat3`` and any other columns. With ``reference_bounds`` a box
    has no north edge, so binning is by longitude alone and the latitude test runs after the join.
    A point has exactly one bin, so a (point, box) pair appears once."""
    exploded = boxes.withColumn("_bx", F.explode(_bins(F.col("lon1"), F.col("lon3"), bin_deg)))
    point_keys = [_bin(F.col("longitude"), bin_deg).alias("_px")]
    cond = [F.col("_px") == F.col("_bx")]
    if not reference_bounds:
        exploded = exploded.withColumn("_by", F.explode(_bins(F.col("lat3"), F.col("lat1"), bin_deg)))
        point_keys.append(_bin(F.col("latitude"), bin_deg).alias("_py"))
        cond.append(F.col("_py") == F.col("_by"))
    binned = points.select("*", *point_keys)
    inside = box_contains(F.col("longitude"), F.col("latitude"), strict, reference_bounds)
    joined = binned.join(exploded, cond).where(inside)
    return joined.drop("_px", "_py", "_bx", "_by")


def assign_points(points: DataFrame, boxes: DataFrame, point_key: list[str],
                  bin_deg: float = settings.BIN_DEG) -> DataFrame:
    """For every distinct point key: the smallest cell strictly containing it (null when none)
    and whether some box contains it only with its edges included.

    ``boxes`` carry ``cell_id`` and the corner columns; ``points`` carry ``point_key`` columns,
    among them ``longitude`` and ``latitude``."""
    keys = list(point_key)
    distinct_points = points.select(*keys).distinct()
    closed = locate_points(distinct_points, boxes.select("cell_id", *CORNER_COLUMNS),
                           strict=False, bin_deg=bin_deg)
    strict = box_contains(F.col("longitude"), F.col("latitude"), strict=True)
    found = closed.groupBy(*keys).agg(
        F.min(F.when(strict, F.col("cell_id"))).alias("cell_id"),
        F.lit(True).alias("_closed"))
    return distinct_points.join(found, keys, "left") \
        .withColumn("on_edge", F.col("cell_id").isNull() & F.coalesce(F.col("_closed"), F.lit(False))) \
        .drop("_closed")


def grid_adjacency(corners: DataFrame) -> DataFrame:
    """Pairs of cells that share an edge: two corners of one equal two corners of the other.

    Corners are exploded to points and self-joined on exact equality; a corner point is shared
    by at most four cells, so the join stays linear in the grid."""
    pts = corners.select("cell_id", F.posexplode(F.array(*[
        F.struct(F.col(f"lon{i}").alias("lon"), F.col(f"lat{i}").alias("lat"))
        for i in range(1, 5)])).alias("corner", "p")) \
        .select("cell_id", "corner", "p.lon", "p.lat")
    a = pts.select(F.col("cell_id").alias("cell_a"), F.col("corner").alias("corner_a"), "lon", "lat")
    b = pts.select(F.col("cell_id").alias("cell_b"), "lon", "lat")
    shared = a.join(b, ["lon", "lat"]).where(F.col("cell_a") < F.col("cell_b"))
    pairs = shared.groupBy("cell_a", "cell_b").agg(
        F.array_sort(F.collect_set("corner_a")).alias("corners"))
    side = F.when(F.col("corners") == F.array(F.lit(0), F.lit(1)), "north") \
        .when(F.col("corners") == F.array(F.lit(1), F.lit(2)), "east") \
        .when(F.col("corners") == F.array(F.lit(2), F.lit(3)), "south") \
        .when(F.col("corners") == F.array(F.lit(0), F.lit(3)), "west")
    return pairs.where(F.size("corners") >= 2).select("cell_a", "cell_b", side.alias("side")) \
        .where(F.col("side").isNotNull())


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"),
                                                         F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    sym = _undirected(edges)
    low = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return sym.join(low, "src").where(F.col("dst") > F.col("src")) \
        .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .where(F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    j = oriented.join(low, "src")
    members = j.select(F.col("dst").alias("src"), "m").union(j.select("src", "m"))
    return members.where(F.col("src") != F.col("m")) \
        .select("src", F.col("m").alias("dst")).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """True when two distinct edge sets are equal (one full outer join, one job)."""
    left = a.select("src", "dst", F.lit(True).alias("_a"))
    right = b.select("src", "dst", F.lit(True).alias("_b"))
    return left.join(right, ["src", "dst"], "full_outer") \
        .where(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest member id of every vertex's connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds. Each round is
    checkpointed to the session's checkpoint folder so the lineage stays short, and compared
    with the previous round in one join. ``vertices`` has ``id``; ``edges`` has ``src`` and
    ``dst``. The result is checkpointed too, so callers can use it more than once."""
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        if _same_edges(nxt, current):
            break
        current = nxt
    parent = current.groupBy("src").agg(F.min("dst").alias("component"))
    return vertices.join(parent, vertices["id"] == parent["src"], "left") \
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")).checkpoint()
