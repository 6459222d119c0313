"""The shared work folder."""

from inkwell.session import fresh_dir, work_root


def test_work_dirs_are_fresh_and_under_checkpoint_dir(spark):
    root = work_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
