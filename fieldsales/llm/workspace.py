"""Tables that one run writes in the cluster's shared folder to use them again."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from fieldsales.sources.storage import materialise, run_folder


class Workspace:
    """A new folder for one run, under the folder named by ``spark.checkpoint.dir``.

    A table that several later steps read is written here once. The files cut
    its lineage and outlive any executor.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._numbers = itertools.count()

    def path(self, name: str) -> str:
        """A new path in the folder, used by nothing else."""
        return f"{self.folder}/{next(self._numbers):04d}_{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written once and read back."""
        return materialise(self.spark, df, self.path(name))
