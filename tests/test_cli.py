import os

from fareline.cli import jobs, main


def test_every_library_job_is_listed():
    names = jobs()
    assert {"fact_trips", "describe_trips", "pending_months", "train_tip_model",
            "monthly_zone_revenue", "write_trips_partitioned"} <= set(names)


def test_runs_a_job_and_writes_its_result(spark, sf001, scratch, capsys):
    main(["zero_fare_trips", sf001], spark=spark)
    assert "trips" in capsys.readouterr().out
    out = os.path.join(scratch, "out")
    main(["trip_counts_by_day", sf001, "--output", out], spark=spark)
    assert spark.read.parquet(out).columns == ["service", "pickup_day", "trips"]
