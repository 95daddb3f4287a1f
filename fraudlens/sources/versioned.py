"""Tables kept as numbered versions in a folder, so a job can read the current version and write the
next one in the same run (Spark cannot overwrite a path it is reading). A version counts once its
``_SUCCESS`` marker exists, so a run that dies mid-write leaves the previous version current.
Works on any Hadoop file system, so the folder can live in shared cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def versions(self) -> list[int]:
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        jvm = self.spark._jvm
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.path}/v={v[-1]:08d}") if v else None

    def commit(self, df: DataFrame) -> DataFrame:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 1
        out = f"{self.path}/v={nxt:08d}"
        df.write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)
