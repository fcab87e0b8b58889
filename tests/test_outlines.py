"""District outlines on small grids, worked out by hand and against the area of the cells."""

import glob
import json
import os

import pytest

from cityzones.operators.grid import CORNER_COLUMNS
from cityzones.operators.outlines import district_outlines, signed_area
from cityzones.plans import grid as grid_plans

from .conftest import data_dir

COLUMNS = "district_id long, district_size long, " + ", ".join(f"{c} double" for c in CORNER_COLUMNS)


def drawn(spark, cells, clockwise=True):
    """The outline of one district of unit squares, named by their lower left corners."""
    rows = []
    for x, y in cells:
        corners = [(x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)]
        rows.append((7, len(cells), *(float(v) for p in (corners if clockwise else corners[::-1]) for v in p)))
    return district_outlines(spark.createDataFrame(rows, COLUMNS)).first()


@pytest.mark.parametrize("clockwise", [True, False])
def test_one_cell(spark, clockwise):
    row = drawn(spark, [(0, 0), (0, 0)], clockwise)
    assert row["n_holes"] == 0 and row["rings"] == [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]


def test_hole_runs_clockwise_and_straight_corners_stay(spark):
    row = drawn(spark, [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)])
    assert row["n_holes"] == 1 and len(row["rings"][0]) == 13
    assert row["rings"][1] == [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]


@pytest.mark.parametrize("gaps", [{(1, 1), (2, 2)}, {(1, 1), (3, 3), (2, 2)}, {(1, 1), (0, 0)}, {(1, 2), (2, 1), (0, 1)}])
def test_rings_that_touch_at_a_corner_stay_apart(spark, gaps):
    cells = [(x, y) for x in range(5) for y in range(5) if (x, y) not in gaps]
    row = drawn(spark, cells)
    rings = [[tuple(p) for p in ring] for ring in row["rings"]]
    assert row["n_holes"] == len([g for g in gaps if 0 < min(g)])
    assert all(len(set(ring)) == len(ring) - 1 and ring[0] == ring[-1] == min(ring) for ring in rings)
    areas = [signed_area(ring[:-1]) for ring in rings]
    assert areas[0] > 0 and all(a == -1 for a in areas[1:]) and sum(areas) == len(cells)
    assert rings[1:] == sorted(rings[1:])


def test_outlines_of_the_tables_as_one_document(spark, scratch):
    for _ in range(2):  # the second run replaces the files of the first
        rows = {r["district_id"]: r for r in grid_plans.district_outlines(spark, data_dir("sf0.01"), scratch).collect()}
    parts = sorted(glob.glob(os.path.join(scratch, "district-outlines", "part-*")))
    document = json.loads("".join(open(part).read() for part in parts))
    assert document["type"] == "FeatureCollection" and rows
    assert {f["properties"]["district_id"]: f["geometry"]["coordinates"] for f in document["features"]} \
        == {k: r["rings"] for k, r in rows.items()}
    sizes = {r["district_id"]: r["district_size"] for r in grid_plans.work_districts(spark, data_dir("sf0.01")).collect()}
    assert sizes == {k: r["district_size"] for k, r in rows.items()}
