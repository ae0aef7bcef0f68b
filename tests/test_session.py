"""Session helpers: outputs go under the configured shared folder."""

import os

from polarity.session import ensure_checkpoint_dir, work_dir


def test_work_dirs_are_fresh_and_shared(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    base = root[len("file:"):] if root.startswith("file:") else root
    assert a.startswith(os.path.join(base, "polarity", "job"))


def test_configured_checkpoint_wins(spark):
    assert ensure_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
