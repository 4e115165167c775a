"""A refreshed dataset equals the separate merges, and survives being broken off at any step."""

import pytest
from pyspark.sql import functions as F
from episample.plans import merges, refresh
from episample.sources import dataset

TABLES = ("metadata", "sequences", "ledger", "accepted")


def held(spark, folder):
    """All rows of the dataset."""
    return {t: sorted(map(repr, dataset.read_dataset(spark, folder, t).collect())) for t in TABLES}


def test_broken_refresh_can_be_repeated(spark, odd_tables, tmp_path, monkeypatch):
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    refresh.refresh_dataset(spark, odd_tables, whole, as_of="2022-01-05")
    refresh.start_dataset(spark, odd_tables, broken)
    start = held(spark, broken)
    steps = [("stage", n) for n in (1, 3, 7)] + [("commit", 1)]
    for name, allowed in steps:
        with monkeypatch.context() as patch:
            own, calls = getattr(dataset, name), []

            def fail(*args):
                calls.append(args)
                if len(calls) >= allowed:
                    raise OSError("broken off")
                return own(*args)

            patch.setattr(dataset, name, fail)
            with pytest.raises(OSError):
                refresh.refresh(spark, odd_tables, broken, "2022-01-05")
        assert held(spark, broken) == start
    refresh.refresh_dataset(spark, odd_tables, broken, as_of="2022-01-05")
    assert held(spark, broken) == held(spark, whole)
    assert dataset.current_tables(spark, broken)[0] == 2


def test_tables_of_a_dataset_change_together(spark, tmp_path):
    folder = str(tmp_path)
    assert dataset.current_tables(spark, folder) == (0, {})
    numbers = spark.range(3)
    dataset.commit(spark, folder, {"a": [dataset.stage(numbers, folder)], "b": [dataset.stage(numbers, folder)]})
    dataset.stage(numbers, folder)
    dataset.commit(spark, folder, {"a": [dataset.stage(numbers.filter(F.col("id") > 0), folder)]})
    assert [dataset.read_dataset(spark, folder, t).count() for t in "ab"] == [5, 3]
