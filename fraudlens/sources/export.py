"""Exports for other teams: pipe-separated review files and a label-partitioned corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the review files: '|' separated, a header line, RFC-style quoting (a quote inside a
# value is doubled), values kept byte for byte, NULL written as an empty field and '' as "".
_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""').option("nullValue", "")
     .option("lineSep", "\n").csv(path))


# Spark's CSV reader compares every unquoted value with ``nullValue``, so an empty field and a quoted
# empty value would both become NULL. Reading them as two distinct markers keeps them apart; the empty
# marker is then turned back into ''. (A value consisting of exactly a marker text would not survive.)
_NULL_MARK = "\u0000<null>\u0000"
_EMPTY_MARK = "\u0000<empty>\u0000"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    raw = (spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", "true")
           .option("nullValue", _NULL_MARK).option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST").csv(path))
    return raw.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def export_verified(verified: DataFrame, path: str) -> DataFrame:
    """Write ``id|body`` review files with a header to ``path`` and read them back."""
    write_delimited(verified.select("id", "body"), path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("body", T.StringType())])
    return read_delimited(verified.sparkSession, path, schema)


PARTITION_COLUMN = "label_partition"


def export_partitioned_by_label(corpus: DataFrame, path: str) -> DataFrame:
    """Write the corpus partitioned by label, replacing earlier output, and read it back.

    The folder name cannot hold every label faithfully (an empty label and NULL share Hive's default
    partition), so files keep the exact ``label`` column and the folder key ``label_partition`` serves
    partition pruning: readers filter on it, then on ``label``.
    """
    part = F.when(F.col("label").isNull(), F.lit("null")).otherwise(F.concat(F.lit("v_"), F.col("label")))
    (corpus.withColumn(PARTITION_COLUMN, part)
     .hint("rebalance", PARTITION_COLUMN)  # a label with very many rows is written by several tasks
     .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path))
    schema = T.StructType(list(corpus.schema.fields) + [T.StructField(PARTITION_COLUMN, T.StringType())])
    back = corpus.sparkSession.read.option("basePath", path).schema(schema).parquet(path)
    return back.select(*corpus.columns)
