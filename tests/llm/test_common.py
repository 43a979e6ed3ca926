from pathlib import Path

from fleetlens.llm.common import stored


def shuffle_files(spark) -> set[Path]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in disk.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}


def test_stored_steps_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    assert shuffle_files(spark) <= before
