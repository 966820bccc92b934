from shoplens.__main__ import main
from shoplens.jobs import jobs


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == list(jobs())


def test_run_writes_the_result(spark, sf0001, scratch):
    assert main(["run", "daily_orders", "--data", sf0001, "--out", f"{scratch}/out", "--format", "parquet"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == jobs()["daily_orders"](spark, sf0001).count()


def test_explain_prints_the_plan(capsys, spark, sf0001):
    assert main(["explain", "daily_visitors", "--data", sf0001]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out
