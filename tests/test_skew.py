"""Check that skew-aware operators match their naive equivalents and balance their partitions."""

import math
from collections import Counter
from itertools import accumulate, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from innclime.operators.arrival import WINDOW_US
from innclime.operators.components import with_component
from innclime.operators.joins import fan_out_join, lookup_join, cross_join_periods
from innclime.operators.ordered import running_totals, split_hot_groups, with_previous
from innclime.operators.proximity import find_nearest_points, join_within_radius
from innclime.operators.window_totals import compute_match_totals

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def eight_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows, id_col):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(num_rows).selectExpr(
        f"id as {id_col}", "if(id % 2 = 0, 0, id % 20) as key"
    )


def test_fan_out_join_balances_key_skewed_on_both_sides(spark, eight_tasks):
    left_df = make_skewed_df(spark, 120, "a")
    right_df = make_skewed_df(spark, 90, "b")
    joined_df = fan_out_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert largest_partition_share(joined_df) < 0.25


def test_left_lookup_join_keeps_unmatched_rows_and_is_null_safe(spark):
    df = spark.createDataFrame(
        [(i, [None, 1, 2][i % 3]) for i in range(60)], "id int, key int"
    )
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key int, value string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"], "left").select(
        "id", "value"
    )
    assert sorted(joined_df.collect()) == [
        (i, ["none", "one", None][i % 3]) for i in range(60)
    ]


def test_cross_join_pairs_every_row_with_every_period(spark, eight_tasks):
    joined_df = cross_join_periods(spark.range(200), spark.range(7).toDF("day"), ["id"])
    assert sorted(joined_df.collect()) == [
        (i, day) for i in range(200) for day in range(7)
    ]
    assert largest_partition_share(joined_df) < 0.3


def test_running_totals_and_lag_are_unchanged_by_splitting_groups(spark, eight_tasks):
    rng = Random(0)
    keys = ["hot"] * 5 + [None] * 3 + list("abc")
    amounts = [None, 1, 5, -3]
    rows = [
        (rng.choice(keys), i % 3, 2**62 - i, rng.choice(amounts)) for i in range(600)
    ]
    order_cols = ["time", "id"]
    df = spark.createDataFrame(rows, "key string, time int, id bigint, amount int")
    split_df = split_hot_groups(df, ["key"], order_cols)
    assert split_df.groupBy("key", "_piece").count().agg(F.max("count")).first()[0] < 80

    totals_df = running_totals(split_df, ["key"], order_cols, {"total": "amount"})
    result = with_previous(totals_df, ["key"], order_cols, ["id"]).fillna({"total": 0})
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1:3])), lambda r: r[0]
    ):
        ids, values = zip(*((row[2], row[3] or 0) for row in group_rows))
        expected += zip(ids, accumulate(values), (None, *ids))
    assert sorted(result.select("id", "total", "previous.id").collect()) == sorted(
        expected
    )


def test_window_totals_match_brute_force(spark):
    rng = Random(0)

    def make_arrival_times(count):
        """Generate arrival times near window boundaries (multiples of the window length)."""
        offsets = [0, 1, -1, *(rng.randrange(-(10**10), 10**10) for _ in range(30))]
        return [
            rng.randrange(-2, 3) * WINDOW_US + rng.choice(offsets) for _ in range(count)
        ]

    hotel_times = make_arrival_times(12)
    day_times = make_arrival_times(4)
    reading_times = make_arrival_times(400)
    expected = Counter()
    for (hotel_id, hotel_us), day_us, (celsius, reading_us) in product(
        enumerate(hotel_times), day_times, enumerate(reading_times, 1)
    ):
        if (
            abs(hotel_us - day_us) <= WINDOW_US
            and abs(reading_us - max(hotel_us, day_us)) <= WINDOW_US
        ):
            expected[hotel_id] += celsius

    def make_input_df(prefix, times, *columns):
        df = spark.createDataFrame(
            list(enumerate(times)), f"{prefix}_msg_id long, {prefix}_us long"
        )
        return df.selectExpr("*", *columns)

    cell_expr = "7L as cell_id"
    date_expr = "string(null) as wthr_date"
    temperature_exprs = "weather_msg_id + 1D as avg_tmpr_c", "0D as avg_tmpr_f"
    totals_df = compute_match_totals(
        make_input_df("hotel", hotel_times, "hotel_msg_id as hotel_id", cell_expr),
        make_input_df("day", day_times, date_expr),
        make_input_df(
            "weather", reading_times, cell_expr, date_expr, *temperature_exprs
        ),
    )
    assert dict(totals_df.groupBy("hotel_id").sum("sum_c").collect()) == expected


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = Random(0).sample(range(-(2**61), 2**61), 260)
    chain = nodes[:200]
    star = nodes[200:255]
    isolated = nodes[255:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (isolated[0], isolated[0]),
    ]
    labelled_df = with_component(
        spark.createDataFrame([(node,) for node in nodes], "id bigint"),
        "id",
        spark.createDataFrame(edges, "one bigint, other bigint"),
    )
    components = labelled_df.groupBy("component").agg(F.collect_list("id")).collect()
    expected = [chain, star, *([node] for node in isolated)]
    assert sorted(sorted(ids) for _, ids in components) == sorted(
        sorted(ids) for ids in expected
    )


def haversine_km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, a), map(math.radians, b)
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


@pytest.fixture
def scattered():
    """Return places and points near the North Pole, near the antimeridian and in a dense cluster."""
    rng = Random(0)

    def sample_positions(count, stddev):
        return [
            position
            for _ in range(count)
            for position in (
                (90 - rng.random(), rng.uniform(-180, 180)),
                (rng.uniform(-1, 1), rng.uniform(-1, 1) % 360 - 180),
                (rng.gauss(40, stddev), rng.gauss(10, stddev)),
            )
        ]

    return sample_positions(40, 0.3), sample_positions(100, 0.02)


def make_spatial_dfs(spark, places, points):
    return (
        spark.createDataFrame(places, "latitude double, longitude double"),
        spark.createDataFrame(points, "lat double, lng double"),
    )


def test_nearest_points_match_brute_force(spark, scattered):
    places, points = scattered
    nearest = {
        place: min(points, key=lambda point: haversine_km(place, point))
        for place in places
    }
    result = find_nearest_points(*make_spatial_dfs(spark, places, points), 50).drop(
        "distance_km"
    )
    expected = [a + b for a, b in nearest.items() if haversine_km(a, b) <= 50]
    assert sorted(result.collect()) == sorted(expected)


def test_radius_join_matches_brute_force(spark, scattered):
    places, points = scattered
    result = join_within_radius(*make_spatial_dfs(spark, places, points), 20).drop(
        "distance_km"
    )
    expected = [a + b for a in places for b in points if haversine_km(a, b) <= 20]
    assert sorted(result.collect()) == sorted(expected)
