"""The physical plans have the shape the library is designed for."""

from fareline.ml import jobs as ml_jobs
from fareline.plans import analytics, checks, loading, staging


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_broadcasts_zones_and_shuffles_only_for_dedup(spark, sf01):
    fact = staging.trip_fact(staging.run_stg_green_trips(spark, sf01),
                             staging.run_stg_yellow_trips(spark, sf01),
                             staging.zone_dimension(
                                 spark.read.parquet(f"{sf01}/taxi_zones.parquet")))
    text = fact._jdf.queryExecution().sparkPlan().toString()
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_year_filter_reaches_the_scan(spark, sf01):
    df = analytics.run_trips_in_year(spark, sf01)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_projection_reads_only_needed_columns(spark, sf01):
    text = plan(analytics.run_pickups_per_zone(spark, sf01))
    assert "ReadSchema: struct<PULocationID:bigint>" in text


def test_no_python_evaluation_in_any_job(spark, sf01):
    jobs = [analytics.run_describe_trips, analytics.run_enrich_trips_with_zones,
            staging.run_stg_green_trips, checks.run_quality_report, loading.run_row_fingerprint,
            loading.run_fingerprint_conflicts, ml_jobs.run_predict_tips,
            ml_jobs.run_score_tip_requests]
    for job in jobs:
        text = plan(job(spark, sf01))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__
