"""Work tables of one run: written, reread, and removed when the run ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid.session import fresh_dir


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send rows to Python workers in batches of a few megabytes, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class WorkTables:
    """Writes intermediate tables to a folder of its own under ``spark.checkpoint.dir``.

    A written table cuts the lineage: whoever reads it after an executor is lost reads
    files, and does not compute it again. Leaving the ``with`` block removes every
    table that this object wrote, except results saved with :meth:`result`.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        bound_batches(spark)
        self.spark = spark
        self.folder = fresh_dir(spark, purpose)
        self._written: list[str] = []

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._written:
            self._remove(path)

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return path

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table for use within this run and read it back."""
        path = self._write(df, name)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame, name: str = "result") -> DataFrame:
        """Write the run's result, which stays after the run, and read it back."""
        return self.spark.read.schema(df.schema).parquet(self._write(df, name))

    def drop(self, name: str) -> None:
        """Remove a saved table that the run no longer needs."""
        path = f"{self.folder}/{name}"
        self._written.remove(path)
        self._remove(path)
