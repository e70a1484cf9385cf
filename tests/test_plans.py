"""Plan shape: built-in queries stay in the JVM; broadcasts and partial aggregates where expected."""

import inspect
import re

import pytest

from linetally.plans import orders, traffic, words

PYTHON_NODES = re.compile(r"MapInPandas|FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython|PythonUDF")


def _queries(module):
    return [f for name, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not name.startswith(("_", "run_"))
            and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]]


BUILT_IN = _queries(words) + _queries(traffic) + _queries(orders)


@pytest.mark.parametrize("query", BUILT_IN, ids=[q.__name__ for q in BUILT_IN])
def test_built_in_query_has_no_python_stage(spark, data_dir, query):
    df = query(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert not PYTHON_NODES.search(df._jdf.queryExecution().executedPlan().toString())


def test_totals_aggregate_partially_before_the_shuffle(spark, data_dir):
    from linetally.operators import traffic as ops
    log = spark.read.parquet(f"{data_dir}/sf0.001/traffic_log.parquet")
    plan = ops.phone_totals(log)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_(try_)?sum", plan).start() > plan.index("Exchange hashpartitioning")


def test_parse_reads_only_the_line_column(spark, data_dir):
    from linetally.operators import traffic as ops
    log = spark.read.parquet(f"{data_dir}/sf0.001/traffic_log.parquet")
    plan = ops.phone_totals(log)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, data_dir):
    df = traffic.top_phones_per_province(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
