"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from stowline.plans import flights, streams
from tests.support import assert_hot_keys, read_table_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_approx_distinct_aircraft_count_is_within_five_percent(spark, data_dir):
    tailnums_by_origin = group_by_key(
        read_table_rows(data_dir, "flights", "origin", "tailnum")
    )
    tailnums_by_origin.pop(None, None)
    estimates = flights.origin_distinct_aircraft_approx(spark, data_dir).collect()
    assert Counter(row.origin for row in estimates) == Counter(
        tailnums_by_origin.keys()
    )
    for origin, count, estimate in estimates:
        distinct_aircraft = set(tailnums_by_origin[origin]) - {None, ""}
        assert count == len(tailnums_by_origin[origin])
        assert estimate == pytest.approx(len(distinct_aircraft), rel=0.05)


def test_delay_percentile_rank_error_is_within_one_percent(spark, data_dir):
    arrivals = read_table_rows(data_dir, "flights", "carrier", "arrdelay")
    delays_by_carrier = group_by_key(pair for pair in arrivals if pair[1] is not None)
    estimates = flights.carrier_delay_percentiles_approx(spark, data_dir).collect()
    assert Counter(row.carrier for row in estimates) == Counter(
        delays_by_carrier.keys()
    )
    for carrier, count, *percentiles in estimates:
        delays = delays_by_carrier[carrier]
        assert count == len(delays) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.95), percentiles, strict=True):
            assert estimate in delays
            assert (
                sum(delay <= estimate for delay in delays) >= (quantile - 0.01) * count
            )
            assert (
                sum(delay < estimate for delay in delays) <= (quantile + 0.01) * count
            )


def test_detects_hot_keys_and_their_frequencies(spark, data_dir):
    keys = [
        key for (key,) in read_table_rows(data_dir, "stream_records", "partition_key")
    ]
    assert_hot_keys(streams.stream_hot_keys_approx(spark, data_dir), keys)
