from pyspark.sql import functions as F

from hirelens.operators.joins import lookup_spread, mark_matches


def test_a_key_with_half_of_all_rows_stays_spread_over_the_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        key = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 10 != 1, F.concat(F.lit("k"), F.col("id") % 5000))
        left = spark.range(0, 40_000, 1, 8).withColumn("key", key)
        right = (spark.range(4_000).select(F.concat(F.lit("k"), "id").alias("key"), F.col("id").alias("value"))
                 .union(spark.sql("SELECT 'hot', -1L")))
        joined = lookup_spread(left, right, "key")
        plain = left.join(right, "key", "left")
        assert joined.exceptAll(plain.select(joined.columns)).isEmpty() and joined.count() == 40_000
        tasks = joined.groupBy(F.spark_partition_id(), "key").count().where("key = 'hot' OR key IS NULL").agg(F.max("count")).first()[0]
        assert tasks <= 40_000 / 8 / 2
        # A plain join gathers the key in one task.
        assert plain.groupBy(F.spark_partition_id(), "key").count().agg(F.max("count")).first()[0] == 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_binary_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(b"a", 1)] * 5 + [(b"b", 2), (None, 3)], "key binary, n int")
    right = spark.createDataFrame([(b"a", "x")], "key binary, label string")
    assert sorted((r.n, r.label) for r in lookup_spread(rows, right, "key").collect()) == [(1, "x")] * 5 + [(2, None), (3, None)]
    assert lookup_spread(rows.limit(0), right, "key").count() == 0


def test_matches_are_marked_once_and_frequent_keys_stay_spread(spark):
    key = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 3 != 0, F.concat(F.lit("k"), F.col("id") % 500))
    left = spark.range(0, 20_000, 1, 8).withColumn("key", key)
    keys = left.where("key = 'hot' OR key < 'k3'").groupBy(F.col("key").alias("k")).agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for limit in (1_000_000, 10):
            marked = mark_matches(left, keys, "key", "found", max_rows=limit, frequent=1)
            assert marked.count() == 20_000
            assert marked.where(F.coalesce("found", F.lit(False)) != F.coalesce(F.expr("key = 'hot' OR key < 'k3'"), F.lit(False))).isEmpty()
            tasks = marked.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
            assert tasks.agg(F.max("n")).first()[0] <= 20_000 / 8 * 1.5
    finally:
        for name in settings:
            spark.conf.unset(name)
