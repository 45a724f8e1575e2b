"""The shared work folder follows the session's checkpoint setting."""

from touchline.session import fresh_dir, work_dir


def test_work_dir_is_the_checkpoint_dir(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(folder) and b.startswith(folder)
