"""Whom fraud messages ask people to contact, and who answered them.

Bodies are dropped before the first shuffle: only the few contact points of a message travel. Thread tables are
written out before the joins, so that Spark can split a thread with very many messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

#: A plus sign and a whole run of 8 to 15 digits, the lengths of international numbers.
PHONE = r"\+[0-9]{8,15}(?![0-9])"
#: What follows http:// or https://, up to its last letter or digit.
HOST = r"(?<=[Hh][Tt][Tt][Pp]://|[Hh][Tt][Tt][Pp][Ss]://)[A-Za-z0-9.-]*[A-Za-z0-9]"


def contact_points(body: Column) -> Column:
    """The distinct phone numbers and lower-case web hosts of a text, as an array of ``(kind, value)``."""
    def found(kind: str, pattern: str) -> Column:
        matches = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
        return F.transform(matches, lambda x: F.struct(F.lit(kind).alias("kind"), F.lower(x).alias("value")))

    return F.array_distinct(F.concat(found("phone", PHONE), found("host", HOST)))


def fraud_contacts(store: DataFrame, threads: DataFrame, verified: DataFrame) -> DataFrame:
    """Contact points of fraud messages with their reach.

    A message is fraud if its thread is labeled 'FRAUD' or its id is in ``verified`` (column ``id``). Other messages
    with the same contact point are only counted, to tell a fraudster's number from a bank's own.
    """
    named = (store.select("id", "thread_uid_id", "creator", "received_at", contact_points(F.col("body")).alias("points"))
             .where(F.size("points") > 0))
    owners = cut_lineage(threads.select(F.col("thread_uid").alias("thread_uid_id"), "user_id", "label"))
    known = verified.select("id").where(F.col("id").isNotNull()).distinct().withColumn("verified", F.lit(True))
    fraud = F.coalesce(F.col("label") == "FRAUD", F.lit(False)) | F.col("verified").isNotNull()
    points = (named.join(owners, "thread_uid_id", "left").join(known, "id", "left")
              .select(fraud.alias("fraud"), "creator", "user_id", "received_at", F.inline("points")))
    of_fraud = lambda name: F.when(F.col("fraud"), F.col(name))
    return points.groupBy("kind", "value").agg(
        F.count_if("fraud").alias("fraud_messages"),
        F.count_if(~F.col("fraud")).alias("other_messages"),
        F.count_distinct(of_fraud("creator")).alias("senders"),
        F.count_distinct(of_fraud("user_id")).alias("users"),
        F.min(of_fraud("received_at")).alias("first_seen"),
        F.max(of_fraud("received_at")).alias("last_seen")).where("fraud_messages > 0")


def replies_to_fraud(store: DataFrame, threads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Threads labeled 'FRAUD' whose owner wrote back after the first incoming message.

    The owner is the profile with the thread's ``user_id``; messages from that profile's phone number are the owner's
    own. Threads without a known owner, and messages without a sender, cannot be told apart and are left out.
    """
    owned = threads.where("label = 'FRAUD'").withColumn("owner", F.col("user_id").cast("string"))
    owned = cut_lineage(owned.join(profiles.select(F.col("user_id").alias("owner"), "phone_number"), "owner")
                        .select("thread_uid", "user_id", "address", "phone_number"))
    own = F.coalesce(F.col("creator") == F.col("phone_number"), F.lit(False))
    messages = cut_lineage(store.where("creator IS NOT NULL").join(owned, F.col("thread_uid_id") == F.col("thread_uid"))
                           .select("thread_uid", "received_at", own.alias("own")))
    incoming = cut_lineage(messages.where(~F.col("own")).groupBy("thread_uid")
                           .agg(F.count("*").alias("incoming"), F.min("received_at").alias("first_incoming_at")))
    replies = (messages.where("own").join(incoming, "thread_uid").where("received_at > first_incoming_at")
               .groupBy("thread_uid").agg(F.count("*").alias("replies"), F.min("received_at").alias("first_reply_at")))
    return (replies.join(incoming, "thread_uid").join(owned, "thread_uid")
            .select("thread_uid", "user_id", "address", "incoming", "replies", "first_incoming_at", "first_reply_at"))
