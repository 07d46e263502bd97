"""Session helpers."""

from __future__ import annotations

from starloom.session import checkpoint_root, prepare, work_folder


def test_prepare_sets_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_work_folders_are_new_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
