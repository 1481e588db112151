"""Distance joins between places (``latitude``, ``longitude``) and points (``lat``, ``lng``).

Both sides are indexed on a 3D grid of cubes, which turns a distance join into an equi-join and
needs no special cases for the poles or the antimeridian. The chord between two points is never
longer than their great-circle distance, so the grid search misses no matches.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innclime.functions.sphere import distance_km, to_cartesian_km
from innclime.operators.joins import (
    fan_out_join,
    flag_bloom_matches,
    apply_bloom_filter,
    salted_fan_out_join,
)
from innclime.session import POINTS_PER_CUBE
from innclime.sources.folders import materialize

PLACE_COLUMNS = ("latitude", "longitude")
POINT_COLUMNS = ("lat", "lng")

_PLACE_AXES = ("place_x", "place_y", "place_z")
_POINT_AXES = ("point_x", "point_y", "point_z")
# Each level of the nearest-point search divides the side of a cube by 4, down to centimetres.
_REFINEMENT_FACTOR = 4
_FINEST_LEVEL = 10
# Covers rounding errors, and distances that tie once rounded to six decimals.
_TOLERANCE_KM = 1e-5


def prefilter_nearby_points(
    points: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Drop most ``points`` that are far from every place, using a Bloom filter and no shuffle."""
    indexed_points = _with_cartesian_coordinates(
        points, POINT_COLUMNS, _POINT_AXES
    ).withColumn("cube", _point_cube_id(radius_km))
    search_cubes = _explode_search_cubes(places, radius_km, side_km=radius_km)
    return apply_bloom_filter(indexed_points, search_cubes, ["cube"]).select(
        points.columns
    )


def join_within_radius(
    places: DataFrame, points: DataFrame, radius_km: float, n_tasks: int | None = None
) -> DataFrame:
    """Join each place to all ``points`` within the radius (inclusive), adding ``distance_km``.

    Each place is indexed in a single cube and the points are replicated. All matches for a place
    are therefore produced in one task, which can pre-aggregate them before any shuffle.
    """
    side_km = 2 * radius_km
    indexed_places = _with_cartesian_coordinates(
        places, PLACE_COLUMNS, _PLACE_AXES
    ).withColumn("cube", _cube_id(_PLACE_AXES, side_km))
    replicated_points = _explode_search_cubes(
        points, radius_km, side_km, POINT_COLUMNS, _POINT_AXES
    )
    candidate_points = apply_bloom_filter(replicated_points, indexed_places, ["cube"])
    matches = _filter_within_radius(
        salted_fan_out_join(
            indexed_places,
            candidate_points,
            ["cube"],
            PLACE_COLUMNS,
            POINT_COLUMNS,
            n_tasks,
        ),
        radius_km,
    )
    return matches.select(*places.columns, *points.columns, "distance_km")


def find_nearest_points(
    places: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """For each distinct place, return the nearest distinct point within the radius, if any.

    Distances are compared rounded to six decimals; ties go to the lowest ``lat``, then ``lng``.
    A place is compared with all points in a sparse cube. Dense cubes are repeatedly subdivided,
    pruning subcubes that cannot contain the place's nearest point. This keeps the number of
    candidates per place small, however many points lie within the radius.
    """
    side_km = 2 * radius_km
    max_points = POINTS_PER_CUBE.of(points.sparkSession)
    points = _with_cartesian_coordinates(
        points.select(*POINT_COLUMNS), POINT_COLUMNS, _POINT_AXES
    )
    places = places.select(*PLACE_COLUMNS, F.lit(float(radius_km)).alias("at_most"))
    search_cubes = _explode_search_cubes(places, radius_km, side_km)
    candidates = []
    for level in count():
        points = materialize(points.withColumn("cube", _point_cube_id(side_km)))
        dense_cubes = points.groupBy("cube").count().filter(F.col("count") > max_points)
        search_cubes = materialize(
            flag_bloom_matches(search_cubes, dense_cubes, ["cube"], "crowded")
        )
        cubes_to_refine = search_cubes.filter("crowded")
        if level == _FINEST_LEVEL or cubes_to_refine.isEmpty():
            candidates.append(
                fan_out_join(
                    search_cubes, points, ["cube"], PLACE_COLUMNS, POINT_COLUMNS
                )
            )
            break
        candidates.append(
            fan_out_join(
                search_cubes.filter("not crowded"), points, ["cube"], PLACE_COLUMNS
            )
        )
        points = apply_bloom_filter(points, cubes_to_refine, ["cube"])
        side_km = side_km / _REFINEMENT_FACTOR
        search_cubes = _refine_search_cubes(cubes_to_refine, points, side_km)

    matches = _filter_within_radius(
        reduce(DataFrame.unionByName, candidates), radius_km
    )
    rank = F.rint(F.col("distance_km") * 1e6).alias("rank")
    nearest = matches.groupBy(*PLACE_COLUMNS).agg(
        F.min(F.struct(rank, *POINT_COLUMNS, "distance_km")).alias("best")
    )
    return nearest.select(*PLACE_COLUMNS, "best.*").drop("rank")


def _with_cartesian_coordinates(
    df: DataFrame, coordinates: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    return df.withColumns(dict(zip(axes, to_cartesian_km(*coordinates))))


def _point_cube_id(side_km: float) -> Column:
    return _cube_id(_POINT_AXES, side_km)


def _cube_id(axes: Sequence[str], side_km: float) -> Column:
    return F.xxhash64(*(F.floor(F.col(axis) / side_km) for axis in axes))


def _explode_search_cubes(
    places: DataFrame,
    radius_km: float,
    side_km: float,
    coordinates: Sequence[str] = PLACE_COLUMNS,
    axes: Sequence[str] = _PLACE_AXES,
) -> DataFrame:
    """Return one row per place and ``cube`` intersecting the bounding box of its search radius."""
    df = _with_cartesian_coordinates(places, coordinates, axes)
    columns = df.columns
    extent_km = radius_km + _TOLERANCE_KM
    for axis in axes:
        first, last = (
            F.floor((F.col(axis) + offset) / side_km)
            for offset in (-extent_km, extent_km)
        )
        df = df.withColumn(f"{axis}_step", F.explode(F.sequence(first, last)))
    cube_id = F.xxhash64(*(f"{axis}_step" for axis in axes))
    return df.select(*columns, cube_id.alias("cube"))


def _filter_within_radius(candidates: DataFrame, radius_km: float) -> DataFrame:
    """Filter by distance, testing the chord first to drop most candidates without trigonometry."""
    deltas = [
        F.col(place) - F.col(point) for place, point in zip(_PLACE_AXES, _POINT_AXES)
    ]
    return (
        candidates.filter(_euclidean_norm(deltas) <= radius_km + _TOLERANCE_KM)
        .withColumn("distance_km", distance_km(*PLACE_COLUMNS, *POINT_COLUMNS))
        .filter(F.col("distance_km") <= radius_km)
    )


def _refine_search_cubes(
    search_cubes: DataFrame, points: DataFrame, subcube_side_km: float
) -> DataFrame:
    """Replace each search cube with the subcubes that may contain the place's nearest point.

    ``at_most`` is an upper bound on the distance to that point, tightened as subcubes are examined.
    """
    subcubes = points.groupBy(
        "cube", _point_cube_id(subcube_side_km).alias("part")
    ).agg(
        *(F.min(axis).alias(f"{axis}_low") for axis in _POINT_AXES),
        *(F.max(axis).alias(f"{axis}_high") for axis in _POINT_AXES),
    )
    # Per axis, how far the bounding box of a subcube's points lies above and below the place.
    offsets = [
        (F.col(f"{point}_low") - F.col(place), F.col(place) - F.col(f"{point}_high"))
        for place, point in zip(_PLACE_AXES, _POINT_AXES)
    ]
    min_distance = _euclidean_norm([F.greatest(*pair, F.lit(0.0)) for pair in offsets])
    max_distance = _euclidean_norm([F.least(*pair) for pair in offsets])
    with_bounds = fan_out_join(search_cubes, subcubes, ["cube"], PLACE_COLUMNS).select(
        *PLACE_COLUMNS,
        *_PLACE_AXES,
        F.col("part").alias("cube"),
        min_distance.alias("at_least"),
        F.least("at_most", max_distance).alias("at_most"),
    )
    may_contain_nearest = F.col("at_least") <= F.col("at_most") + _TOLERANCE_KM
    return (
        with_bounds.filter(may_contain_nearest)
        .withColumn(
            "at_most", F.min("at_most").over(Window.partitionBy(*PLACE_COLUMNS))
        )
        .filter(may_contain_nearest)
        .drop("at_least")
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
