"""The sync-log JDBC reader, against an in-memory Derby database living in the test's own JVM."""

from __future__ import annotations

from conftest import data_dir
from fraudlens.sources.messages import read_sync_log_jdbc
from fraudlens.sources.tables import read_table

URL = "jdbc:derby:memory:synclog;create=true"
DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def test_jdbc_reader_reads_all_rows_in_id_ranges(spark):
    log = read_table(spark, data_dir("sf0.001"), "sms_messages")
    log.write.format("jdbc").option("url", URL).option("driver", DRIVER).option("dbtable", "SYNC_LOG") \
        .mode("overwrite").save()
    lo, hi = log.agg({"id": "min"}).first()[0], log.agg({"id": "max"}).first()[0]
    back = read_sync_log_jdbc(spark, URL, "SYNC_LOG", lo, hi, 4, {"driver": DRIVER})
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == log.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, log.collect()), key=repr)
