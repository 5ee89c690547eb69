from tessera.sources import catalog, sinks


def test_preview_and_iteration(spark, capsys):
    df = spark.range(0, 50, 1, 4).selectExpr("id", "id * 2 AS twice")
    sinks.preview(df, 3)
    printed = capsys.readouterr().out
    assert "only showing top 3 rows" in printed
    assert sorted(r.id for r in sinks.iterate_rows(df)) == list(range(50))


def test_callbacks_run_on_every_row_and_partition(spark):
    df = spark.range(0, 100, 1, 5)
    rows, parts = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def count_row(row):
        rows.add(1)

    def count_partition(it):
        parts.add(1)
        for _ in it:
            pass

    sinks.for_each_row(df, count_row)
    sinks.for_each_partition(df, count_partition)
    assert rows.value == 100 and parts.value == 5


def test_catalog_database_selection(spark, scratch):
    from pyspark.sql import types as T
    current = spark.catalog.currentDatabase()
    try:
        catalog.use_database(spark, "sel_test", f"{scratch}/db")
        schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
        catalog.recreate_table(spark, "kv", schema)
        catalog.load_into(spark.createDataFrame([(1, "a"), (2, None)], schema), "kv")
        catalog.load_into(spark.createDataFrame([(3, "c")], schema), "kv")
        got = sorted(map(tuple, catalog.read_catalog_table(spark, "sel_test.kv").collect()), key=str)
        assert got == sorted([(1, "a"), (2, None), (3, "c")], key=str)
        catalog.recreate_table(spark, "kv", schema)
        assert catalog.read_catalog_table(spark, "kv").count() == 0
    finally:
        spark.catalog.setCurrentDatabase(current)
