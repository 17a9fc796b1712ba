"""Readers and writers: positional CSV binding, Parquet replacement, partitioned layouts, catalog."""

import os

import pytest
from pyspark.errors import AnalysisException

from hirelens.operators.prepare import prepare
from hirelens.plans import kpis, layouts
from hirelens.sources import catalog
from hirelens.sources.schemas import RENTAL_TRANSACTIONS
from hirelens.sources.sinks import export_csv, read_csv_export, read_table, write_table
from hirelens.sources.tables import ingest_csv_folder, read_csv_typed

from .fixtures import tables


def test_typed_csv_binds_by_position_and_nulls_bad_cells(spark, scratch):
    path = os.path.join(scratch, "rentals.csv")
    with open(path, "w") as fh:
        # Header names differ from the schema on purpose; binding is by position.
        fh.write("id,customer,car,start,end,pickup,dropoff,amount\n")
        fh.write('r1,u1,v1,2024-01-01 08:00:00,2024-01-01 12:00:00,1,2,100.00\n')
        fh.write('r6,"u2, jr",,not-a-time,2024-01-02 12:00:00,x,1,abc\n')
    rows = sorted(read_csv_typed(spark, path, RENTAL_TRANSACTIONS).collect(), key=lambda r: r.rental_id)
    assert rows[0].rental_id == "r1" and rows[0].pickup_location == 1 and rows[0].total_amount == 100.0
    assert rows[1].user_id == "u2, jr" and rows[1].pickup_location is None and rows[1].total_amount is None
    assert rows[1].rental_start_time == "not-a-time"


def test_folder_ingest_reads_every_csv_and_tags_file(spark, scratch):
    for sub in ("a", "b/c"):
        os.makedirs(os.path.join(scratch, sub))
        with open(os.path.join(scratch, sub, "rentals.csv"), "w") as fh:
            fh.write("rental_id,user_id,vehicle_id,s,e,p,d,a\n")
            fh.write(f"r-{sub},u,v,,,1,1,1.5\n")
        with open(os.path.join(scratch, sub, "readme.txt"), "w") as fh:
            fh.write("not data\n")
    rows = ingest_csv_folder(spark, scratch, RENTAL_TRANSACTIONS).collect()
    assert sorted(r.rental_id for r in rows) == ["r-a", "r-b/c"]
    assert all(r.source_file.endswith("/rentals.csv") for r in rows)


def test_parquet_write_replaces_and_missing_read_fails(spark, scratch):
    t = tables(spark)
    path = os.path.join(scratch, "nested", "deeper", "location_performance")
    small = kpis.location_performance(prepare(t["rental_transactions"].limit(1)), t["locations"])
    full = kpis.location_performance(prepare(t["rental_transactions"]), t["locations"])
    write_table(small, path)
    write_table(full, path)
    assert sorted(map(tuple, read_table(spark, path).collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    with pytest.raises(AnalysisException):
        read_table(spark, os.path.join(scratch, "missing")).collect()


def test_rentals_by_day_round_trip_and_pruning(spark, sf0001, scratch):
    from hirelens.sources.tables import read_input
    prepared = prepare(read_input(spark, sf0001, "rental_transactions"))
    path = os.path.join(scratch, "by_day")
    counts = {r.rental_date: r.row_count for r in layouts.rentals_by_day(spark, prepared, path).collect()}
    expected = {r.rental_date: r["count"] for r in prepared.groupBy("rental_date").count().collect()}
    assert counts == expected and None in counts
    schema = layouts.prepared_view(prepared).schema
    one_day = layouts.read_rentals_by_day(spark, path, schema, "2024-03-01", "2024-03-01")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-03-01" in plan
    assert one_day.count() == expected.get("2024-03-01", 0)


def test_catalog_re_registration_shows_new_rows(spark, scratch):
    t = tables(spark)
    first, second = os.path.join(scratch, "v1"), os.path.join(scratch, "v2")
    write_table(t["locations"].limit(1), first)
    write_table(t["locations"], second)
    catalog.register(spark, "edge_catalog", {"locs": first})
    assert catalog.count_by_name(spark, "edge_catalog", ["locs"]).collect()[0].row_count == 1
    catalog.register(spark, "edge_catalog", {"locs": second})
    assert catalog.count_by_name(spark, "edge_catalog", ["locs"]).collect()[0].row_count == 3


def test_csv_export_round_trip(spark, scratch):
    t = tables(spark)
    path = os.path.join(scratch, "answer")
    df = t["locations"].select("location_name", "city", "state")
    export_csv(df, path)
    export_csv(df, path)
    back = read_csv_export(spark, path, "location_name string, city string, state string").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, df.collect()))
