"""Job folders: those with a key outlive the session, others are fresh."""

from __future__ import annotations
from ludex.session import job_dir


def test_keyed_folders_lie_outside_the_folder_of_one_session(spark):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert job_dir(spark, "model", "k") == f"{root}/ludex/model/k"
    assert job_dir(spark, "model") != job_dir(spark, "model")
