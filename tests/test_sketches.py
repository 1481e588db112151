"""Check that approximate aggregates are within their error bounds of the exact values."""

import pytest

from innclime.plans import sketches
from tests.comparing import query


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_points_and_cells_per_day(spark, data_dir):
    exact_counts = query(
        data_dir,
        """
        SELECT if(grouping(wthr_date) = 1, 'all', 'date'), wthr_date,
               count(*), count(DISTINCT (lat, lng)), count(DISTINCT cell)
        FROM archive WHERE cell IS NOT NULL GROUP BY ROLLUP (wthr_date)
        """,
    )
    result = sketches.approx_points_per_day(spark, data_dir).collect()
    assert len(result) == len(exact_counts)
    expected = {
        row[:2]: (row[2], approx_count(row[3]), approx_count(row[4]))
        for row in exact_counts
    }
    assert {row[:2]: row[2:] for row in result} == expected


def test_cell_quantiles(spark, data_dir):
    sql = "SELECT cell, list(c) FROM archive WHERE cell IS NOT NULL AND c IS NOT NULL GROUP BY ALL"
    readings = dict(query(data_dir, sql))
    result = sketches.approx_cell_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (c, len(v)) for c, v in readings.items()
    )
    for cell, n, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in readings[cell]
            assert sum(c < quantile for c in readings[cell]) <= (probability + 0.01) * n
            assert (
                sum(c <= quantile for c in readings[cell]) >= (probability - 0.01) * n
            )


def test_hot_cells(spark, data_dir):
    sql = "SELECT cell, count(*) FROM archive WHERE cell IS NOT NULL GROUP BY ALL"
    counts_by_cell = dict(query(data_dir, sql))
    total = sum(counts_by_cell.values())
    expected = [
        (cell, n, total) for cell, n in counts_by_cell.items() if 100 * n >= total
    ]
    assert sorted(sketches.approx_hot_cells(spark, data_dir).collect()) == sorted(
        expected
    )


def test_published_keys(spark, data_dir):
    keys_by_date = {}
    for (key,) in query(
        data_dir, "SELECT msg_key FROM published WHERE msg_value IS NOT NULL"
    ):
        keys_by_date.setdefault(
            key.partition("/")[2] if "/" in key else None, []
        ).append(key)
    result = sketches.approx_published_keys(spark, data_dir).collect()
    expected = {
        date_text: (len(keys), approx_count(len(set(keys))))
        for date_text, keys in keys_by_date.items()
    }
    assert {
        row.date_text: (row.n_records, row.approx_keys) for row in result
    } == expected
    assert all(
        0 <= row.approx_surplus == row.n_records - row.approx_keys for row in result
    )
