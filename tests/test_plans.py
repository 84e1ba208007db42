"""Plan shape: work stays in the JVM, filters and pruning reach the scan, top-k is limited early."""

from cardlens.plans import tables


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_evaluation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in ["transactions_per_city", "with_country", "last_n_days", "high_value_per_client", "reply_outcomes", "serving_city_counts"]:
        plan = executed(getattr(tables, name)(spark, folder))
        assert "EvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = executed(tables.city_spelling_variants(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "City" in scan and "Description" not in scan and "Price" not in scan


def test_top_clients_limits_each_city_before_the_shuffle(spark, data_root):
    df = tables.top_clients_per_city(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = executed(df)
    assert "WindowGroupLimit" in plan
