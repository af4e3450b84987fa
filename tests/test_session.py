from tidewater.session import checkpoint_root, work_dir


def test_work_dirs_are_fresh_folders_under_the_shared_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")
