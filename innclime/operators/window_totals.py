"""Aggregate the readings in each hotel-day pair's arrival window without materializing matches.

Joining a hot cell would produce pairs times readings rows. Most pairs match all readings for their
cell and date, and reuse that group's totals. The rest are handled by a sweep over pairs and
readings in time order. Either way, the cost grows only with pairs plus readings.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.functions.dates import to_micros, period_start
from innclime.operators.arrival import PAIR_COLUMNS, WINDOW_US, filter_within_window
from innclime.operators.cells import (
    CELL_DAY_KEYS,
    TOTALS_COLUMNS,
    sum_columns,
    with_initial_totals,
)
from innclime.operators.joins import fan_out_join, flag_bloom_matches, join_null_safe
from innclime.operators.ordered import running_totals, split_hot_groups
from innclime.operators.sizes import is_small
from innclime.sources.folders import materialize

_HOUR_US = to_micros(timedelta(hours=1))
_WINDOW_START_SQL = f"(paired_us - {WINDOW_US})"
_WINDOW_END_SQL = f"(paired_us + {WINDOW_US})"


def compute_match_totals(
    hotels: DataFrame,
    days: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = CELL_DAY_KEYS,
    condition: str = "true",
) -> DataFrame:
    """Return partial aggregates that sum to the totals over all matches.

    The output has ``hotel_id``, ``wthr_date``, ``PAIR_COLUMNS`` and ``TOTALS_COLUMNS``.
    ``readings`` must contain only measured readings. ``keys`` may add reading columns to cell and
    date, and the SQL ``condition`` may use those to restrict which pairs match which readings.
    """
    partial_totals = materialize(
        _preaggregate_by_hour(with_initial_totals(readings), hotels, days, keys)
    )
    group_totals = partial_totals.groupBy(*keys).agg(
        F.expr("min(weather_us) as first_us"),
        F.expr("max(weather_us) as last_us"),
        *sum_columns(),
    )
    groups_with_days = join_null_safe(group_totals, days, ["wthr_date"])
    candidates = filter_within_window(
        fan_out_join(hotels, groups_with_days, ["cell_id"], ["hotel_msg_id"])
    ).filter(
        f"({condition}) and last_us >= {_WINDOW_START_SQL} and first_us <= {_WINDOW_END_SQL}"
    )
    covers_group = F.expr(
        f"first_us >= {_WINDOW_START_SQL} and last_us <= {_WINDOW_END_SQL}"
    )

    events = _build_sweep_events(candidates.filter(~covers_group), partial_totals, keys)
    sweep_keys = [*keys, "period", "forwards"]
    order_by = ["at", "is_probe", "tie_break"]
    if not (is_small(hotels) and is_small(partial_totals)):
        events = split_hot_groups(materialize(events), sweep_keys, order_by)
    cumulative = running_totals(
        events, sweep_keys, order_by, {c: c for c in TOTALS_COLUMNS}
    )

    columns = ["hotel_id", "wthr_date", *PAIR_COLUMNS, *TOTALS_COLUMNS]
    probe_totals = cumulative.filter("is_probe = 1 and n > 0").select(columns)
    return candidates.filter(covers_group).select(columns).union(probe_totals)


def _preaggregate_by_hour(
    readings: DataFrame, hotels: DataFrame, days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum readings per arrival hour, except in hours that may contain a window boundary.

    Any other hour lies entirely inside or entirely outside every window.
    """
    hourly = readings.withColumn("hour", period_start(F.col("weather_us"), _HOUR_US))
    for records, prefix, key in (
        (hotels, "hotel", "cell_id"),
        (days, "day", "wthr_date"),
    ):
        bounds = (
            period_start(F.col(f"{prefix}_us") + offset, _HOUR_US)
            for offset in (-WINDOW_US, WINDOW_US)
        )
        boundary_hours = records.select(key, F.explode(F.array(*bounds)).alias("hour"))
        hourly = flag_bloom_matches(
            hourly, boundary_hours, [key, "hour"], f"{prefix}_edge"
        )
    time_bucket = F.expr("if(hotel_edge or day_edge, weather_us, hour) as weather_us")
    first_id = F.min("weather_msg_id").alias("weather_msg_id")
    return hourly.groupBy(*keys, time_bucket).agg(first_id, *sum_columns())


def _build_sweep_events(
    probes: DataFrame, partial_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the reading and probe events whose running totals give the window sums.

    Time is divided into window-length periods, so every window is a suffix of one period plus a
    prefix of the next. Forward running totals within a period give its prefix sums, and backward
    ones its suffix sums. Each pair emits a probe at both window boundaries to read those sums.
    Nothing is subtracted, so an extreme value outside the window cannot reduce precision.
    """
    period_us = 2 * WINDOW_US + 1

    def period_start_sql(timestamp: str) -> str:
        return f"{timestamp} - pmod({timestamp}, {period_us})"

    def explode_directions_sql(
        prefix_period: str, prefix_end: str, suffix_start: str
    ) -> str:
        forward = f"({prefix_period} as period, true as forwards, {prefix_end} as at)"
        backward = f"({period_start_sql(suffix_start)} as period, false as forwards, -{suffix_start} as at)"
        return f"inline(array({forward}, {backward}))"

    reading_events = partial_totals.selectExpr(
        *keys,
        *TOTALS_COLUMNS,
        "0 as is_probe",
        "weather_msg_id as tie_break",
        explode_directions_sql(
            period_start_sql("weather_us"), "weather_us", "weather_us"
        ),
    )
    probe_events = probes.selectExpr(
        *keys,
        "hotel_id",
        *PAIR_COLUMNS,
        "1 as is_probe",
        "xxhash64(hotel_msg_id, day_msg_id) as tie_break",
        explode_directions_sql(
            f"{period_start_sql(_WINDOW_START_SQL)} + {period_us}",
            _WINDOW_END_SQL,
            _WINDOW_START_SQL,
        ),
    )
    return reading_events.unionByName(probe_events, allowMissingColumns=True)
