"""Spatial join, adjacency and districts against brute-force versions."""

import random

from cityzones.operators import grid

CORNER_SCHEMA = "cell_id bigint, " + ", ".join(f"{c} double" for c in grid.CORNER_COLUMNS)


def grid_cells(n_cols, n_rows, w=0.0031, h=0.00215, lon0=9.0, lat0=45.3):
    """A regular grid, numbered row by row from the south."""
    cells = []
    for r in range(n_rows):
        for c in range(n_cols):
            west, east = round(lon0 + c * w, 7), round(lon0 + (c + 1) * w, 7)
            south, north = round(lat0 + r * h, 7), round(lat0 + (r + 1) * h, 7)
            cells.append((r * n_cols + c + 1, west, north, east, north, east, south, west, south))
    return cells


def brute_contains(cells, lon, lat, strict=True, reference=False):
    out = []
    for cid, lon1, lat1, _, _, lon3, lat3, _, _ in cells:
        north = lon if reference else lat
        if strict and lon1 < lon < lon3 and lat3 < lat and north < lat1:
            out.append(cid)
        if not strict and lon1 <= lon <= lon3 and lat3 <= lat and north <= lat1:
            out.append(cid)
    return out


def test_binned_join_equals_nested_loop(spark):
    rnd = random.Random(3)
    cells = grid_cells(12, 9)
    points = [(i, 9.0 + rnd.random() * 0.04, 45.3 + rnd.random() * 0.02) for i in range(400)]
    # Points exactly on corners and edges.
    points += [(1000 + i, c[1], c[2]) for i, c in enumerate(cells[:20])]
    points += [(2000 + i, c[1], (c[2] + c[6]) / 2) for i, c in enumerate(cells[:20])]
    pdf = spark.createDataFrame(points, "pid bigint, longitude double, latitude double")
    boxes = spark.createDataFrame(cells, CORNER_SCHEMA)
    for strict, reference in ((True, False), (False, False), (True, True)):
        got = sorted((r["pid"], r["cell_id"]) for r in
                     grid.locate_points(pdf, boxes, strict=strict, reference_bounds=reference,
                                        bin_deg=0.004).collect())
        want = sorted((pid, cid) for pid, lon, lat in points
                      for cid in brute_contains(cells, lon, lat, strict, reference))
        assert got == want, (strict, reference)


def test_assignment_and_edges(spark):
    cells = grid_cells(3, 1)
    boxes = spark.createDataFrame(cells, CORNER_SCHEMA)
    pts = spark.createDataFrame([(1, cells[1][1], 45.301), (2, 9.0045, 45.301), (3, 8.0, 45.0)],
                                "sensor_id bigint, longitude double, latitude double")
    got = {r["sensor_id"]: (r["cell_id"], r["on_edge"]) for r in
           grid.assign_points(pts, boxes, ["sensor_id", "longitude", "latitude"]).collect()}
    assert got == {1: (None, True), 2: (2, False), 3: (None, False)}


def test_adjacency_of_a_grid(spark):
    cells = grid_cells(4, 3)
    got = {(r["cell_a"], r["cell_b"]): r["side"] for r in
           grid.grid_adjacency(spark.createDataFrame(cells, CORNER_SCHEMA)).collect()}
    want = {}
    for r in range(3):
        for c in range(4):
            cid = r * 4 + c + 1
            if c < 3:
                want[(cid, cid + 1)] = "east"
            if r < 2:
                want[(cid, cid + 4)] = "north"
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    n = 300
    edges = {(rnd.randrange(n), rnd.randrange(n)) for _ in range(260)}
    # A long chain, which label propagation alone would need many rounds for.
    edges |= {(1000 + i, 1001 + i) for i in range(60)}
    nodes = set(range(n)) | {1000 + i for i in range(61)}
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in nodes}
    vdf = spark.createDataFrame([(v,) for v in nodes], "id bigint")
    edf = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in grid.connected_components(vdf, edf).collect()}
    assert got == want


def test_bad_features_fail(spark):
    import pytest
    from cityzones.sources.tables import GRID_FEATURES_SCHEMA
    short = [(0, "Feature", ("Polygon", [[[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]]]), (1.0,))]
    with pytest.raises(Exception, match="under four positions"):
        grid.grid_corners(spark.createDataFrame(short, GRID_FEATURES_SCHEMA)).collect()
    keyless = [(0, "Feature", ("Polygon", [[[1.0, 1.0], [2.0, 2.0], [3.0, 3.0], [4.0, 4.0]]]), (None,))]
    with pytest.raises(Exception, match="cellId"):
        grid.grid_corners(spark.createDataFrame(keyless, GRID_FEATURES_SCHEMA)).collect()


def test_components_without_edges(spark):
    vdf = spark.createDataFrame([(3,), (1,), (2,)], "id bigint")
    edf = spark.createDataFrame([], "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in grid.connected_components(vdf, edf).collect()}
    assert got == {1: 1, 2: 2, 3: 3}
