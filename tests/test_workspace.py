"""Fresh output folders under the shared checkpoint folder."""

from tripclock.plans.workspace import ensure_checkpoint_dir, fresh_dir, shared_folder


def test_fresh_dirs_are_new_and_under_the_shared_folder(spark):
    root = shared_folder(spark)
    first, second = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert first != second
    assert first.startswith(root + "/tripclock/x-") and second.startswith(root + "/tripclock/x-")


def test_checkpoint_dir_is_kept_when_set(spark):
    before = spark.sparkContext.getCheckpointDir()
    ensure_checkpoint_dir(spark)
    after = spark.sparkContext.getCheckpointDir()
    assert after is not None
    if before is not None:
        assert after == before
