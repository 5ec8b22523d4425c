"""The shared working folder."""

import os

from theftlens.session import new_run_dir, shared_dir


def test_run_dirs_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b
    assert a.startswith(base.rstrip("/") + "/runs/")
    assert not os.path.exists(a.replace("file:", ""))
