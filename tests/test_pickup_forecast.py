"""Pickup forecasts over a few made-up trips."""

import datetime as dt

import pytest

from fareline.plans.pickup_forecast import forecast_pickups
from tests.rows import zones

START = dt.datetime(2021, 12, 6)


def forecast(spark, pickups, **options):
    trips = spark.createDataFrame(pickups, "pickup_location_id bigint, pickup_datetime timestamp_ntz")
    found = forecast_pickups(trips, zones(spark), START, **options).collect()
    return {(row.pickup_location_id, row.hour): row.expected_trips for row in found}


def weekly(zone, hour, weeks, times=1):
    return [(zone, START + dt.timedelta(hours=hour, weeks=-week)) for week in range(1, weeks + 1)] * times


def test_every_zone_and_hour_has_a_forecast(spark):
    found = forecast(spark, weekly(1, 0, 4) + weekly(2, 167, 4, times=3) + [(99, dt.datetime(2021, 12, 1))])
    assert len(found) == 4 * 168
    assert min(found) == (1, START) and max(found) == (4, START + dt.timedelta(hours=167))
    totals = {zone: sum(n for (z, _), n in found.items() if z == zone) for zone in range(1, 5)}
    assert totals == pytest.approx({1: 1, 2: 3, 3: 0, 4: 0})


def test_own_pattern_prevails_with_many_trips(spark):
    found = forecast(spark, weekly(1, 8, 10, times=50) + weekly(2, 20, 10), pattern_trips=1)
    assert found[1, START + dt.timedelta(hours=8)] == pytest.approx(50, rel=0.01)


def test_recent_weeks_weigh_more(spark):
    pickups = weekly(1, 8, 1, times=3) + weekly(2, 8, 2)
    found = forecast(spark, pickups, half_life_weeks=1)
    assert sum(n for (zone, _), n in found.items() if zone == 1) == pytest.approx(2)


def test_trips_from_the_start_on_have_no_influence(spark):
    past = weekly(1, 5, 3)
    future = [(1, START), (2, START + dt.timedelta(days=2)), (3, dt.datetime(2088, 1, 1))]
    assert forecast(spark, past + future) == pytest.approx(forecast(spark, past))


def test_without_history_nothing_is_expected(spark):
    assert set(forecast(spark, []).values()) == {0.0}


def test_start_must_be_a_full_hour(spark):
    with pytest.raises(ValueError, match="full hour"):
        forecast_pickups(spark.range(0), zones(spark), START.replace(minute=30))
