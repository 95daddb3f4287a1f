"""Mixes sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of documents. Over a period of ``P`` slots, a source with weight ``w`` gets
``a = w * P`` slots. Its block number ``k`` may not start before slot ``k * P / a`` (its release) and must be
over by slot ``(k + 1) * P / a`` (its deadline). Giving each slot to the released block with the earliest
deadline meets all deadlines, so after any number of slots every source has had its share of them, give or
take less than one block.

The period is long enough for the lightest source to have ``LEAST_SLOTS`` slots, so that rounding to whole
slots changes no source's share by more than 1 / ``LEAST_SLOTS`` of it. Where that would take more than
``LONGEST`` slots, light sources get fewer and leave some of them empty, as often as their weight asks.

The schedule of one period is worked out once; it repeats until every source has been used up. A source that
runs out earlier starts again from its first block, so no document is left out and small sources repeat.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

#: Most documents, on average, that are sorted together to be numbered.
_BUCKET = 4096
#: Slots of the shortest period.
PERIOD = 1000
#: Slots of a period that each source should have at least.
LEAST_SLOTS = 20
#: Slots up to which a period grows for the sake of light sources. For the number of sources it grows without limit.
LONGEST = 1 << 20
BLOCK_DOCUMENTS = 8
#: Target weights are the sources' sizes to this power: 1 keeps their proportions, 0 makes them equal.
SMOOTHING = 0.9


def _source() -> Column:
    """The source as a key that is never null: documents without a source are a source of their own."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def source_shares(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Per source: ``n`` documents in ``n_blocks``, ``share``, its slots of a period, and ``every``: it uses one of so many of its
    slots. Shares add up to the length of the period.

    ``weights`` names target weights; sources that it leaves out weigh nothing, and still get a slot.
    """
    counts = documents.groupBy(_source().alias("source_key")).agg(F.count("*").alias("n"))
    weight = F.pow("n", F.lit(SMOOTHING))
    if weights is not None:
        pairs = [F.lit(x) for k, w in weights.items() for x in ("" if k is None else f"={k}", float(w))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source_key")], F.lit(0.0))
    # Slots are given to blocks. The last block of a source may be short, so that it needs more of them.
    n_blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    weight = weight * n_blocks / F.col("n")
    everything = Window.partitionBy()  # one row per source
    n_sources, total = F.count("*").over(everything), F.sum("weight").over(everything)
    weighed = counts.withColumn("weight", weight).withColumn("weight", F.when(total > 0, F.col("weight") / total).otherwise(1 / n_sources))
    lightest = F.min(F.when(F.col("weight") > 0, F.col("weight"))).over(everything)
    period = F.greatest(F.lit(PERIOD), LEAST_SLOTS * n_sources, F.least(F.lit(LONGEST), F.ceil(LEAST_SLOTS / lightest)))
    wanted = weighed.withColumn("period", period).withColumn("free", F.col("period") - n_sources).withColumn("wanted", F.col("weight") * F.col("free"))
    left = F.col("free") - F.sum(F.floor("wanted")).over(everything)
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("wanted") - F.floor("wanted")), "source_key"))
    shared = wanted.withColumn("share", (1 + F.floor("wanted") + (rank <= left).cast("int")).cast("int"))
    light = (F.col("weight") > 0) & (F.col("share") < LEAST_SLOTS)
    every = F.when(light, F.greatest(F.lit(1.0), F.col("share") / (F.col("weight") * F.col("period")))).otherwise(1.0)
    return shared.select("source_key", "n", n_blocks.alias("n_blocks"), "share", every.alias("every"))


def period_schedule(shares: DataFrame) -> DataFrame:
    """The slots of one period: ``source_key``, ``k`` (the source's block in the period), ``release``,
    ``deadline`` and ``slot``. Ties of deadlines go to the source that comes first by name."""
    sources = sorted((row.source_key, row.share) for row in shares.select("source_key", "share").collect())
    names, share = [name for name, _ in sources], [n for _, n in sources]
    period = sum(share)
    source, block = np.zeros(period, np.int64), np.zeros(period, np.int64)
    # Of each source, only the next block waits for its release or, from then on, for a slot.
    ready, waiting = [(-(-period // n), i, 0) for i, n in enumerate(share)], defaultdict(list)
    heapq.heapify(ready)
    for slot in range(period):
        for x in waiting.pop(slot, ()):
            heapq.heappush(ready, x)
        _, i, k = heapq.heappop(ready)
        source[slot], block[slot] = i, k
        if k + 1 < share[i]:
            release = max(slot + 1, (k + 1) * period // share[i])
            waiting[release].append((-(-(k + 2) * period // share[i]), i, k + 1))
    of_slot = np.array(share, np.int64)[source]
    columns = {"source_key": pa.array(names, pa.string()).take(pa.array(source)), "k": block.astype(np.int32), "release": block * period // of_slot,
               "deadline": -(-(block + 1) * period // of_slot), "slot": np.arange(period)}
    return shares.sparkSession.createDataFrame(pa.table(columns))


def _numbered(keyed: DataFrame) -> DataFrame:
    """Numbers the documents of each source from 0, in a shuffled order that is the same in every run.

    ``keyed`` has ``source_key``, its number of documents ``n``, and ``place``, a hash of the document. A source is
    dealt over buckets by the hash. Documents are numbered within their bucket, after those of earlier buckets.
    """
    buckets = F.greatest(F.ceil(F.sqrt("n")), F.ceil(F.col("n") / _BUCKET))
    dealt = keyed.withColumn("bucket", F.pmod("place", buckets))
    sizes = dealt.groupBy("source_key", "bucket").agg(F.count("*").alias("held"))
    earlier = F.sum("held").over(Window.partitionBy("source_key").orderBy("bucket")) - F.col("held")
    before = cut_lineage(sizes.select("source_key", "bucket", earlier.alias("before")))
    within = F.row_number().over(Window.partitionBy("source_key", "bucket").orderBy("place")) - 1
    return dealt.withColumn("within", within).join(F.broadcast(before), ["source_key", "bucket"]).withColumn("number", F.col("before") + F.col("within"))


def _mixed(documents: DataFrame, weights: dict[str | None, float] | None) -> DataFrame:
    """``documents`` as one struct column ``d``, with a row for each time that a document is used."""
    shares = cut_lineage(source_shares(documents, weights))
    schedule = cut_lineage(period_schedule(shares))
    period = schedule.count()
    near = F.broadcast if period <= 2 * LONGEST else lambda rows: rows
    # Sources that leave slots empty start at different points, so that they do not all leave the same ones.
    slot_number = lambda turn: F.floor((turn + F.pmod(F.xxhash64("source_key"), F.lit(1000)) / 1000) * F.col("every"))
    # The mix ends with the slot in which the last source has given its last block.
    last = slot_number(F.col("n_blocks") - 1)
    slot_of_last = F.floor(last / F.col("share")) * period + F.col("slot")
    sources = (shares.join(schedule, "source_key").filter(F.col("k") == last % F.col("share"))
               .select("source_key", "n", "n_blocks", "share", "every", F.max(slot_of_last).over(Window.partitionBy()).alias("end")))

    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("d"), _source().alias("source_key"),
                             F.xxhash64("doc_id", "text").alias("place"))
    rounds = F.floor((F.col("end") / max(period, 1) + 1) * F.col("share") / F.col("every") / F.col("n_blocks"))
    used = (_numbered(keyed.join(F.broadcast(sources), "source_key")).withColumn("block", F.floor(F.col("number") / BLOCK_DOCUMENTS))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), rounds)))
            .withColumn("turn", slot_number(F.col("epoch") * F.col("n_blocks") + F.col("block")))
            .withColumn("k", (F.col("turn") % F.col("share")).cast("int")))
    start = F.floor(F.col("turn") / F.col("share")) * period
    return (used.join(near(schedule), ["source_key", "k"])
            .select("d", "place", "epoch", "block", "end", *[(start + F.col(c)).alias(c) for c in ("slot", "release", "deadline")])
            .filter("slot <= end"))


def mixing_plan(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """When each document is used: ``doc_id``, ``source``, ``epoch`` (0 for the first use), ``block``, ``slot``,
    and the block's ``release`` and ``deadline``. Training reads the documents in order of ``slot``.

    A block holds ``BLOCK_DOCUMENTS`` documents, drawn by a hash of id and text; only the last one of a source may
    hold fewer. Rows without a source are mixed as one source.
    """
    return _mixed(documents, weights).select("d.doc_id", "d.source", "epoch", "block", "slot", "release", "deadline")


def mix_documents(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The documents with all their columns, each as often as the mix uses it. The last column, ``slot``, tells the order
    in which training reads them, and the rows are sorted by it. Where the documents have a column of that name, it is
    called ``slot_`` instead."""
    name = "slot"
    while name.lower() in [c.lower() for c in documents.columns]:
        name += "_"
    mixed = _mixed(documents, weights).select("d", "slot").repartitionByRange("slot").sortWithinPartitions("slot", "d.doc_id")
    return mixed.select("d.*", F.col("slot").alias(name))
