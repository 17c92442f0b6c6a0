"""Session helpers: shared scratch folders and spreading narrow scans."""

from __future__ import annotations

from spokeline.session import fresh_dir, shared_root, spread


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/").endswith("checkpoints")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_spread_only_reshuffles_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))
