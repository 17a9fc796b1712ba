"""Named queries give the same answers on CSV exports as on Parquet, whatever the text fields hold."""

import pytest
from pyspark.sql import functions as F

from hirelens import queries
from hirelens.sources.schemas import RENTAL_TRANSACTIONS, VEHICLES
from hirelens.sources.sinks import export_csv
from hirelens.sources.tables import has_line_breaks, read_csv_inferred, read_csv_typed

# Made-up vehicle types and ids with everything that makes CSV hard.
TYPES = ["sedan", "sedan ", " SUV", 'va"n"', "a,b", "two\nlines", "back\\slash", "très électrique", '"', "end\r\nhere", None]


def tables(spark, texts):
    vehicle = {f.name: None for f in VEHICLES}
    vehicles = spark.createDataFrame([tuple({**vehicle, "vehicle_id": f"V{i}{t or ''}", "vehicle_type": t, "brand": "x"}.values())
                                      for i, t in enumerate(texts)], VEHICLES)
    rentals = spark.createDataFrame([(f"R{i}", "u", f"V{i}{t or ''}", "2024-01-01 08:00:00", None, 7, None, i + 0.5)
                                     for i, t in enumerate(texts)], RENTAL_TRANSACTIONS)
    return {"rental_transactions": rentals, "vehicles": vehicles}


@pytest.mark.parametrize("texts,breaks", [(TYPES, True), ([t for t in TYPES if t is None or not set(t) & set('\n\r')], True), (["sedan", "a,b", None], False)])
def test_top_vehicles_over_csv(spark, scratch, texts, breaks):
    for name, table in tables(spark, texts).items():
        table.coalesce(2).write.parquet(f"{scratch}/parquet/{name}.parquet")
        export_csv(table.repartition(3), f"{scratch}/csv/{name}.csv")
    over_csv = queries.top_vehicles(spark, f"{scratch}/csv").collect()
    assert len(over_csv) == len(texts)
    assert {tuple(r) for r in over_csv} == {tuple(r) for r in queries.top_vehicles(spark, f"{scratch}/parquet").collect()}
    assert {r.vehicle_type for r in over_csv} == set(texts)


def test_a_line_break_is_noticed(spark, scratch):
    for name, text in {"plain": 'say ""hi""', "broken": "two\nlines"}.items():
        export_csv(spark.createDataFrame([(text, 1), ("x", 2)], "a string, b int"), f"{scratch}/{name}")
    assert not has_line_breaks(spark, f"{scratch}/plain") and has_line_breaks(spark, f"{scratch}/broken")


def test_inferred_types_follow_the_data(spark, scratch):
    rows = spark.createDataFrame([("R1", 7, 1.5, "2024-01-01 08:00:00"), ("R2", None, 2.0, "2024-01-02 09:30:00")],
                                 "rental_id string, pickup_location int, total_amount double, rental_start_time string")
    export_csv(rows, f"{scratch}/rentals")
    read = read_csv_inferred(spark, f"{scratch}/rentals")
    assert dict(read.dtypes) == {"rental_id": "string", "pickup_location": "int", "total_amount": "double", "rental_start_time": "timestamp"}
    assert sorted((r.rental_id, r.pickup_location, r.total_amount, str(r.rental_start_time)) for r in read.collect()) == [
        ("R1", 7, 1.5, "2024-01-01 08:00:00"), ("R2", None, 2.0, "2024-01-02 09:30:00")]


def test_bad_cells_become_null_and_their_rows_stay(spark, scratch):
    export_csv(spark.createDataFrame([("R1", "x"), ("R2", "5")], "id string, n string"), f"{scratch}/cells")
    read = read_csv_typed(spark, f"{scratch}/cells", spark.range(0).select(F.lit("").alias("other"), F.lit(1).alias("name")).schema)
    assert sorted((r.other, r.name) for r in read.collect()) == [("R1", None), ("R2", 5)]
