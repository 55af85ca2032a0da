"""Intermediate tables: what a block leaves behind."""

import os

import pytest

from rollcall.llm.store import passing_tables, saved


def there(table):
    return os.path.exists(table.inputFiles()[0].removeprefix("file://"))


def test_only_kept_tables_stay(spark):
    numbers = spark.range(5)
    before = saved(numbers, "before")
    with passing_tables(spark):
        with passing_tables(spark):
            gone, handed_on = saved(numbers, "gone"), saved(numbers, "handed_on", keep=True)
            files = gone.inputFiles()
        assert not os.path.exists(files[0].removeprefix("file://")) and there(handed_on)
        files = handed_on.inputFiles()
        kept = saved(handed_on, "kept", keep=True)
    assert not os.path.exists(files[0].removeprefix("file://"))
    assert there(before) and kept.count() == 5


def test_an_error_leaves_nothing(spark):
    with pytest.raises(ValueError, match="stop"), passing_tables(spark):
        files = saved(spark.range(5), "gone").inputFiles()
        raise ValueError("stop")
    assert not os.path.exists(files[0].removeprefix("file://"))
