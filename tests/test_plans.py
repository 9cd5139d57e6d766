"""Physical plans: no Python UDFs, and scans read only the columns a job needs."""

from shoprank.plans import all_time, windowed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_order_lines_and_scores(spark, sf0001):
    for df in (all_time.product_popularity_all_keys(spark, sf0001), windowed.brand_signals_14_days(spark, sf0001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_click_count_scan_is_pruned(spark, sf0001):
    plan = _plan(all_time.product_click_counts(spark, sf0001))
    assert "ReadSchema: struct<f0_:bigint>" in plan


def test_all_keys_join_counts_missing_signals_as_zero(spark):
    from shoprank.operators.signals import join_signals

    clicks = spark.createDataFrame([(1, 5), (2, 3)], "product_id long, clicks long")
    bought = spark.createDataFrame([(2, 1.5), (3, None)], "product_id long, units double")
    named = spark.createDataFrame([(3, "x")], "product_id long, label string")
    got = {r["product_id"]: tuple(r)[1:] for r in join_signals([clicks, bought, named], "product_id", "outer").collect()}
    assert got == {1: (5, 0.0, None), 2: (3, 1.5, None), 3: (0, 0.0, "x")}
    inner = join_signals([clicks, bought], "product_id").collect()
    assert [tuple(r) for r in inner] == [(2, 3, 1.5)]
