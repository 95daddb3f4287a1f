"""Jobs that act on fraud found: a blocklist of contact points, and the users to warn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import contacts
from fraudlens.plans.context import Study
from fraudlens.session import job_dir
from fraudlens.sources.users import current_users


def fraud_contact_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the blocklist of phone numbers and web hosts in fraud messages, and returns it as read back."""
    s = Study(spark, data_dir)
    out = out_dir or job_dir(spark, "fraud_contact_points")
    contacts.fraud_contacts(s.store, s.threads, s.verified).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fraud_thread_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who answered a fraud sender, one row per thread."""
    s = Study(spark, data_dir)
    return contacts.replies_to_fraud(s.store, s.threads, current_users(s.users))
