"""Tests that as-of and overlap joins match a brute-force search of all versions, regardless of index depth."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support import to_multiset, make_df
from tillwatch.operators.periods import PAGE_SIZE_SETTING, PeriodIndex

LENGTHS = {"long": 40, "one page": 4, "just over": 5, "single": 1}
STARTS = {
    key: sorted(Random(length).sample(range(5, 95), length))
    for key, length in LENGTHS.items()
}
PROBES = [(key, hour) for key in [*STARTS, "unknown", None] for hour in range(100)]


def timestamp_at_hour(hours: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hours)


@pytest.fixture(
    scope="module", params=[(64, 1), (4, 3)], ids=["one level", "three levels"]
)
def periods(request, session_with) -> PeriodIndex:
    page_size, expected_levels = request.param
    versions = [
        (key, timestamp_at_hour(hour), value)
        for key in STARTS
        for hour in STARTS[key]
        for value in (hour, hour + 1000)
    ]
    spark = session_with({PAGE_SIZE_SETTING: page_size})
    versions = make_df(
        spark, versions, "key string, effective_from timestamp_ntz, v int"
    )
    period_index = PeriodIndex.of(versions, "key", ["v"], ties=["v"])
    assert len(period_index.levels) == expected_levels
    return period_index


def make_probes_df(period_index: PeriodIndex):
    rows = [
        (key, hour, timestamp_at_hour(hour), timestamp_at_hour(hour + 7))
        for key, hour in PROBES
    ]
    return make_df(
        period_index.levels[0].sparkSession,
        rows,
        "key string, hour int, start timestamp_ntz, stop timestamp_ntz",
    )


def expected_period_start(key, hour: int) -> int | None:
    return max((start for start in STARTS.get(key, []) if start <= hour), default=None)


def test_as_of_join_returns_effective_version(periods):
    result_df = periods.at(make_probes_df(periods), "start").select("key", "hour", "v")
    assert to_multiset(result_df) == to_multiset(
        (key, hour, expected_period_start(key, hour)) for key, hour in PROBES
    )


def test_long_history_is_not_replicated_per_referencing_key(periods):
    references = [(number, timestamp_at_hour(0), "long") for number in range(20)]
    references = make_df(
        periods.levels[0].sparkSession,
        references,
        "number int, effective_from timestamp_ntz, key string",
    )
    assert PeriodIndex.of(references, "number", ["key"]).followed_into(periods) is None


def test_overlap_join_returns_all_versions_in_interval(periods):
    expected = [
        (key, hour, value)
        for key, hour in PROBES
        for value in {
            expected_period_start(key, probe_hour)
            for probe_hour in range(hour, hour + 7)
        }
        - {None}
        or [None]
    ]
    assert to_multiset(
        periods.overlapping(make_probes_df(periods), "start", "stop").select(
            "key", "hour", "v"
        )
    ) == to_multiset(expected)
