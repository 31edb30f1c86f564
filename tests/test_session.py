"""Output folders follow the session's checkpoint folder and the input folder."""

from __future__ import annotations

from creditlens.session import checkpoint_root, default_output_dir


def test_outputs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a = default_output_dir(spark, "/data/a/sf1")
    b = default_output_dir(spark, "/data/b/sf1")
    assert a.startswith(root + "/creditlens/sf1-") and b.startswith(root + "/creditlens/sf1-")
    assert a != b and a == default_output_dir(spark, "/data/a/sf1/")
