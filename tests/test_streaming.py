"""Streaming jobs stopped and restarted from their checkpoint end equal to the batch results."""

from pyspark.sql import functions as F

from hirelens.operators.prepare import prepare, prepared_view
from hirelens.plans import kpis
from hirelens.sources.tables import read_input
from hirelens.streaming import rentals as streams


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def land(rentals, landing, part, i):
    rentals.where(part == i).write.mode("append").parquet(landing)


def run_twice(spark, sf0001, scratch, start):
    rentals = read_input(spark, sf0001, "rental_transactions")
    part = F.pmod(F.xxhash64(*rentals.columns), F.lit(2))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(rentals, landing, part, 0)
    start(spark, landing, out, ckpt).awaitTermination()
    land(rentals, landing, part, 1)
    start(spark, landing, out, ckpt).awaitTermination()
    return rentals, out


def test_ingest_survives_restart(spark, sf0001, scratch):
    rentals, out = run_twice(spark, sf0001, scratch, streams.start_rentals_ingest)
    assert rows(streams.read_prepared_table(spark, out)) == rows(prepared_view(prepare(rentals)))


def test_daily_stream_counts_late_rows(spark, sf0001, scratch):
    rentals, out = run_twice(spark, sf0001, scratch, streams.start_daily_metrics)
    assert rows(streams.read_result(spark, out)) == rows(kpis.daily_metrics(prepare(rentals)))


def test_location_stream(spark, sf0001, scratch):
    rentals, out = run_twice(spark, sf0001, scratch, streams.start_location_revenue)
    expected = (prepare(rentals).groupBy("pickup_location")
                .agg(F.sum(F.col("total_amount").try_cast("decimal(38,6)")).cast("double").alias("total_revenue"),
                     F.count("rental_id").alias("total_transactions")))
    assert rows(streams.read_result(spark, out)) == rows(expected)


def test_ingest_reads_csv_landings(spark, scratch):
    import os
    landing, out, ckpt = f"{scratch}/csv-landing", f"{scratch}/csv-out", f"{scratch}/csv-ckpt"
    os.makedirs(landing)
    header = "rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,pickup_location,dropoff_location,total_amount\n"
    # Made-up rental rows for the test; the second file arrives after a restart.
    with open(f"{landing}/a.csv", "w") as fh:
        fh.write(header + "r1,u1,v1,2024-01-01 08:00:00,2024-01-01 12:00:00,1,2,100.00\n")
    streams.start_rentals_ingest(spark, landing, out, ckpt, fmt="csv").awaitTermination()
    with open(f"{landing}/b.csv", "w") as fh:
        fh.write(header + "r2,u2,v1,2024-01-01T10:00:00,2024-01-01 14:00:00,x,1,50.00\n")
    streams.start_rentals_ingest(spark, landing, out, ckpt, fmt="csv").awaitTermination()
    got = {r.rental_id: r for r in streams.read_prepared_table(spark, out).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].rental_duration_hours == 4.0 and got["r1"].rental_date == "2024-01-01"
    assert got["r2"].rental_start_time is None and got["r2"].pickup_location is None
