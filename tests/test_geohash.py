import math
from random import Random

import pytest
from pyspark.sql import functions as F

from innclime.functions.geohash import (
    NO_CELL,
    geohash_to_cell,
    point_to_cell,
    cell_to_geohash,
    parent_cell,
)
from innclime.operators.cells import explode_neighbours
from tests.building import geohash


def encode_geohashes(spark, points, length=4):
    points_df = spark.createDataFrame(points, "lat double, lng double")
    cells = points_df.withColumn("cell", point_to_cell("lat", "lng", length))
    return [text for (text,) in cells.select(cell_to_geohash("cell", length)).collect()]


def test_known_points(spark):
    points = [
        (57.64911, 10.40744),
        (0.0, 0.0),
        (-0.0, -0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
    ]
    assert encode_geohashes(spark, points) == ["u4pr", "s000", "s000", "zzzz", "0000"]


def test_invalid_coordinates_return_null(spark):
    out_of_range_lat = math.nextafter(90, 91)
    points = [
        (None, 0.0),
        (0.0, math.nan),
        (out_of_range_lat, 0.0),
        (0.0, -math.inf),
        (1e300, 0.0),
    ]
    assert encode_geohashes(spark, points) == [None] * 5


@pytest.mark.parametrize("length", [1, 3, 4, 5, 12])
def test_cell_boundaries_and_adjacent_doubles_match_bisection(spark, length):
    points = [
        (
            math.nextafter(lat, lat + direction),
            math.nextafter(-2 * lat, -2 * lat + direction),
        )
        for lat in (step * 45 / 256 for step in range(-511, 512))
        for direction in (-1, 0, 1)
    ]
    assert encode_geohashes(spark, points, length) == [
        geohash(*point, length) for point in points
    ]


def test_all_cells_round_trip_through_geohash(spark):
    cells = spark.range(1 << 20).withColumn("text", cell_to_geohash("id"))
    round_trip_df = cells.select("id", geohash_to_cell("text").alias("again"))
    assert round_trip_df.agg(F.bool_and(F.col("id") == F.col("again"))).first()[0]


def test_invalid_geohashes_map_to_no_cell(spark):
    texts = [
        (text,)
        for text in (None, "", "G263", "g263 ", "g263\n", "g26", "g2631", "g26a")
    ]
    cells = spark.createDataFrame(texts, "text string").select(geohash_to_cell("text"))
    assert {cell for (cell,) in cells.collect()} == {NO_CELL}


@pytest.mark.parametrize("length", [3, 4, 5])
def test_parent_cell_matches_geohash_prefix(spark, length):
    rng = Random(0)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    parents = (
        spark.createDataFrame(points, "lat double, lng double")
        .withColumn("cell", point_to_cell("lat", "lng", 5))
        .withColumn("parent", parent_cell("cell", 5, length))
        .select(cell_to_geohash("parent", length))
    )
    assert [text for (text,) in parents.collect()] == [
        geohash(*p, length) for p in points
    ]


def test_neighbours_cross_the_date_line_but_not_the_pole(spark):
    corner = spark.sql("select 'zzzz' as text").select(
        geohash_to_cell("text").alias("cell_id")
    )
    neighbours = (
        explode_neighbours(corner)
        .filter("steps = 1")
        .select(cell_to_geohash("near_id"))
    )
    assert {text for (text,) in neighbours.collect()} == {
        "zzzx",
        "zzzw",
        "zzzy",
        "bpbp",
        "bpbn",
    }
