"""The client load followed by a report for every client."""

import os

import pyarrow as pa
import pytest

from shoplens.__main__ import main
from shoplens.plans import conversion
from tests.test_io import copy_with


def test_failed_load_keeps_the_table_and_writes_nothing(spark, sf0001, scratch):
    command = ["client-reports", "--table", "clients_kept", "--data"]
    assert main([*command, sf0001, "--out", f"{scratch}/first"]) == 0
    assert sorted(os.listdir(f"{scratch}/first")) == ["conversion", "missing_sites"]
    before = spark.table("clients_kept").count()
    broken = copy_with(sf0001, {"blocklist": pa.table({"name": pa.array([], pa.string())})})
    with pytest.raises(ValueError, match="blocklist is empty"):
        main([*command, broken, "--out", f"{scratch}/second"])
    assert spark.table("clients_kept").count() == before
    assert not os.path.exists(f"{scratch}/second")
