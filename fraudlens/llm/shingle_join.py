"""Exact similarity join of documents on the sets of their word n-grams (shingles).

Two documents link if their sets have a Jaccard similarity of at least ``percent`` per cent. Only sets of
similar size can, so sets are banded by size, and each band has a limit on how many shingles two linked sets
can differ in. The space of hashes is cut into more parts than that, so two linked sets agree in at least one
whole part. The shingles of a part, hashed together, name a tile; documents that meet in no tile are not linked.

Within tiles, sets are compared by bitmaps of hashed shingles first: a bit that one bitmap has and the other
lacks stands for a shingle that the other set lacks, which bounds the overlap from above. Only pairs that the
bound leaves are intersected as sorted arrays.

Equal sets count as one. At first each set is compared in one of its tiles only. Tiles in which all sets are
linked by then, which is what groups of near copies come to, are done. In the others, bit counts tell which
clusters of sets may link, and those are grouped, so that each set is sent and compared once and not in every tile
it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlens.llm.text_arrays import (VISIBLE, mixed, slices, texts_of, window_hashes, windows_within, word_hashes,
                                       words_of)
from fraudlens.operators.similarity import connected_components
from fraudlens.session import cut_lineage

LEAST_BITS = 2048
#: Text whose tiles are sorted together in one task.
_BUCKET_CHARS = 16 << 20
#: Sets in a block of the first comparison.
_BLOCK = 256
#: Bitmaps, or bitmaps and shingles, of a tile that are compared in one block; a larger tile is cut.
_BLOCK_BYTES = 16 << 20
#: Sets with their shingles that one task compares, about.
_PER_TASK = 2000
_SHORT = np.random.default_rng(1).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class ShingleSets:
    """Sorted distinct shingle hashes of texts: those of text ``i`` are ``values[first[i]:first[i + 1]]``.
    ``sets`` is a hash of each whole set; equal sets have equal ones."""

    values: np.ndarray
    first: np.ndarray
    sets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(column: pa.Array, width: int) -> ShingleSets:
    """Shingles of ``width`` words, which white space parts; A-Z counts as a-z. A text of fewer words has all
    of them as its one shingle, and a text without words has none."""
    words = words_of(texts_of(column).lower(), VISIBLE)
    hashes, owners = word_hashes(words), words.owners
    at = windows_within(words, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    of_short = np.zeros(len(short), np.uint64)
    for i in range(width - 1):
        there = words.counts[short] > i
        of_short[there] += hashes[words.first[:-1][short[there]] + i] * _SHORT[i % 8]
    values = np.concatenate([window_hashes(hashes, width)[at], mixed(of_short + words.counts[short].astype(np.uint64))])
    owners = np.concatenate([owners[at], short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values = values[new]
    first = np.searchsorted(owners[new], np.arange(len(words.first)))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values), out=total[1:])
    sizes = np.diff(first).astype(np.uint64)
    return ShingleSets(values, first, mixed(total[first[1:]] - total[first[:-1]] + sizes))


@dataclass(frozen=True)
class Bands:
    """Bands of set sizes for a similarity. Linked sets are in the same band or in neighbouring ones.

    For sets of band ``i`` and the one below it, ``differ[i]`` is how many shingles two linked ones differ in at
    most, and ``parts[i]`` into how many parts hashes are cut. A few parts more than needed make up for parts
    without any shingle, which say nothing: up to ``empty[i]`` of them do no harm.
    """

    edges: np.ndarray
    differ: np.ndarray
    parts: np.ndarray
    empty: np.ndarray

    @staticmethod
    def of(percent: int, largest: int) -> Bands:
        edges = [1]
        while edges[-1] <= largest * 100 // percent + 1:
            edges.append(edges[-1] * 100 // percent + 1)
        edges = np.array(edges)
        differ = (100 - percent) * 2 * (edges[1:] - 1) // (100 + percent)
        smallest = np.maximum(edges[:-1] * percent / 100, 1)
        expected = (differ + 1) * np.exp(-smallest / (differ + 1))
        empty = np.ceil(expected + 4 * np.sqrt(expected)).astype(np.int64)
        return Bands(edges, differ, differ + 1 + empty, empty)


def tiles_of(found: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Tiles of all sets, and the set in each. Equal sets are listed once."""
    bands = Bands.of(percent, int(found.sizes.max(initial=1)))
    once = np.zeros(len(found.sets), bool)
    once[np.unique(found.sets, return_index=True)[1]] = True
    once &= found.sizes > 0
    tiles, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    own = np.searchsorted(bands.edges, found.sizes, side="right") - 1
    summed = np.zeros(len(found.values) + 1, np.uint64)
    np.cumsum(mixed(found.values ^ np.uint64(0x5851F42D4C957F2D)), out=summed[1:])
    for band in (own, own + 1):
        band = np.clip(band, 0, len(bands.parts) - 1)
        # Sets that may not differ at all are equal ones, which count as one already.
        used = once & (bands.differ[band] > 0)
        owners = np.repeat(np.arange(len(used)), found.sizes)
        at = np.flatnonzero(used[owners])
        owners = owners[at]
        part = ((found.values[at] >> np.uint64(32)) * bands.parts[band[owners]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        opens = np.ones(len(at), bool)
        opens[1:] = (owners[1:] != owners[:-1]) | (part[1:] != part[:-1])
        closes = np.append(opens[1:], True)[: len(opens)]
        held = summed[at[closes] + 1] - summed[at[opens]]
        owner, part = owners[opens], part[opens]
        place = mixed((band[owner] << 32 | part).astype(np.uint64))
        tiles.append(mixed(held ^ place))
        sets.append(found.sets[owner])
        # Two sets with many empty parts may agree in those only, so they meet there too.
        filled = np.bincount(owner, minlength=len(used))
        for i in np.flatnonzero(used & (bands.parts[band] - filled > bands.empty[band])):
            lacking = np.setdiff1d(np.arange(bands.parts[band[i]]), part[owner == i])
            tiles.append(mixed(~mixed((band[i] << 32 | lacking).astype(np.uint64))))
            sets.append(np.full(len(lacking), found.sets[i]))
    return np.concatenate(tiles), np.concatenate(sets)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal sorted keys start, and the end of the last one."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)) if len(keys) else np.zeros(1, np.int64)


def _shared_tiles(table: pa.Table) -> pa.Table:
    """Tiles that hold several sets, as rows of ``tile`` and ``set``. Tiles with the same sets count as one."""
    pairs = np.concatenate([np.frombuffer(x.as_py(), np.uint64).reshape(2, -1) for x in table["packed"]], axis=1)
    pairs = pairs[:, np.argsort(pairs[0])]
    sizes = np.diff(_runs(pairs[0]))
    pairs = pairs[:, np.repeat(sizes > 1, sizes)]
    pairs = pairs[:, np.lexsort((pairs[1], pairs[0]))]
    new = np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(0))[: pairs.shape[1]]
    pairs = pairs[:, new]
    runs = _runs(pairs[0])
    sizes = np.diff(runs)
    total = np.zeros(pairs.shape[1] + 1, np.uint64)
    np.cumsum(mixed(pairs[1]), out=total[1:])
    names = mixed(total[runs[1:]] - total[runs[:-1]])
    first = np.zeros(len(sizes), bool)
    first[np.unique(names, return_index=True)[1]] = True
    kept = np.repeat(first & (sizes > 1), sizes)
    return pa.table({"tile": np.repeat(names, sizes)[kept].view(np.int64), "set": pairs[1][kept].view(np.int64)})


def _tiles(documents: DataFrame, width: int, percent: int) -> DataFrame:
    chars = documents.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    buckets = 1 + chars // _BUCKET_CHARS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], 16 << 20):
                tiles, sets = tiles_of(shingle_sets(batch["text"][a:b], width), percent)
                bucket = (tiles % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [(i, np.stack([tiles[order[x:y]], sets[order[x:y]]]).tobytes())
                        for i, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])) if y > x]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                                                 ["bucket", "packed"])

    packed = documents.select("text").mapInArrow(pack, "bucket long, packed binary")
    return packed.groupBy("bucket").applyInArrow(_shared_tiles, "tile long, set long").distinct()


def _bitmap(values: np.ndarray) -> bytes:
    """Marks all shingles, by hash, in two to four times as many bits as there are shingles."""
    width = max(LEAST_BITS, 2 << len(values).bit_length())
    bits = np.zeros(width, bool)
    bits[values % np.uint64(width)] = True
    return np.packbits(bits).tobytes()


def _contents(documents: DataFrame, holders: DataFrame, width: int) -> DataFrame:
    """Shingles and bitmaps of sets, each from the document that ``holders`` names for it."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                found = shingle_sets(batch["text"][a:b], width)
                # A repeated id may belong to another text too.
                right = np.flatnonzero(found.sets.view(np.int64) == batch["set"][a:b].to_numpy())
                values = [found.values[found.first[i] : found.first[i + 1]] for i in right]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.sets[right].view(np.int64)), pa.array(found.sizes[right], pa.int64()),
                     pa.array([v.tobytes() for v in values], pa.binary()), pa.array([_bitmap(v) for v in values], pa.binary())],
                    ["set", "n", "shingles", "bits"])

    texts = documents.select("doc_id", "text").join(holders, F.col("doc_id") == F.col("holder")).select("set", "text")
    return texts.mapInArrow(contents, "set long, n long, shingles binary, bits binary")


def _may_link(bits: np.ndarray, other: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """False where bit counts show that two sets of ``n`` and ``m`` shingles overlap too little."""
    overlap = np.minimum(n - np.bitwise_count(bits & ~other).sum(-1, dtype=np.int64), m - np.bitwise_count(other & ~bits).sum(-1, dtype=np.int64))
    return 100 * overlap >= percent * (n + m - overlap)


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    overlap = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * overlap >= percent * (len(a) + len(b) - overlap)


def _bits_of(column: pa.Array) -> np.ndarray:
    """Bitmaps in rows of one length: longer ones are folded, so that a bit stands for more shingles."""
    maps = [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
    width = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(x.reshape(-1, width)) if len(x) > width else x for x in maps])


def _clusters_that_link(block: pa.Table, group: np.ndarray, percent: int, exactly: bool) -> list[tuple[int, int]]:
    """Pairs of clusters, by their numbers in ``group``, that have linked sets in this block, or that may have some
    as far as bit counts tell. ``group`` says which clusters are joined already; it takes up the new links, and
    sets of joined clusters are not compared."""
    cluster = block["number"].to_numpy()
    # The largest cluster comes first: only sets outside it need a look at those before them.
    names, counts = np.unique(cluster, return_counts=True)
    order = np.argsort(-counts[np.searchsorted(names, cluster)], kind="stable")
    cluster, bits, sizes = cluster[order], _bits_of(block["bits"])[order], block["n"].to_numpy()[order]
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].take(order).to_pylist()] if exactly else []
    links = []
    for i in range(int(counts.max()) if len(cluster) else 0, len(cluster)):
        apart = np.flatnonzero(group[cluster[:i]] != group[cluster[i]])
        for j in apart[_may_link(bits[i], bits[apart], sizes[i], sizes[apart], percent)].tolist():
            joined, own = group[cluster[j]], group[cluster[i]]
            if joined != own and (not exactly or _linked(sets[i], sets[j], percent)):
                links.append((int(cluster[i]), int(cluster[j])))
                group[group == joined] = own
    return links


def _links(members: DataFrame, contents: DataFrame, percent: int, exactly: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of clusters with linked sets (or, if not ``exactly``, with sets that may link) in a block of
    ``members`` (``block``, ``set``, ``cluster``). Of all such pairs it gives only so many that they connect the
    same clusters. Small blocks share a task."""
    buckets = 1 + members.count() // _PER_TASK

    def of_bucket(table: pa.Table) -> pa.Table:
        names, numbers = np.unique(table["cluster"].to_numpy(), return_inverse=True)
        table = table.append_column("number", pa.array(numbers)).sort_by([("block", "ascending"), ("set", "ascending")])
        bounds, group = _runs(table["block"].to_numpy()).tolist(), np.arange(len(names))
        links = [pair for x, y in zip(bounds[:-1], bounds[1:])
                 for pair in _clusters_that_link(table.slice(x, y - x), group, percent, exactly)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": names[a], "b": names[b]})

    sent = contents.select("set", "n", "bits", *["shingles"] * exactly)
    return (members.join(sent, "set").withColumn("bucket", F.pmod(F.xxhash64("block"), F.lit(buckets)))
            .groupBy("bucket").applyInArrow(of_bucket, "a long, b long"))


def _first_blocks(members: DataFrame) -> DataFrame:
    """Puts each set into one block, with others that have the same mate. The mate of a tile is its set with the
    most tiles, and a set takes the mate that it meets most often. In a group of copies with different changes,
    that is the text they were made from: it links with copies that are too far from each other. A large group
    is spread over several blocks, each with the mate in it."""
    reach = cut_lineage(members.groupBy("set").agg(F.count("*").alias("n")))
    mates = cut_lineage(members.join(reach, "set").groupBy("tile").agg(F.max(F.struct("n", "set")).set.alias("mate")))
    met = members.join(mates, "tile").groupBy("set", "mate").agg(F.count("*").alias("n"))
    homes = cut_lineage(met.groupBy("set").agg(F.max(F.struct("n", "mate")).mate.alias("mate")))
    groups = cut_lineage(homes.groupBy("mate").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks")))
    placed = homes.join(groups, "mate").select("set", "mate", F.pmod(F.xxhash64("set"), "blocks").alias("i"))
    hosts = groups.select(F.col("mate").alias("set"), "mate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i"))
    return placed.union(hosts).distinct().select(F.xxhash64("mate", "i").alias("block"), "set", F.col("set").alias("cluster"))


def _remaining_blocks(members: DataFrame, clusters: DataFrame, bytes_a_shingle: int) -> DataFrame:
    """The tiles whose sets are not all in one cluster, each as one block. Only where the sets of a tile come to more
    than a task should hold is the tile cut, and each two of its parts make a block, so that all its sets still meet.
    """
    grouped = members.join(clusters, "set")
    tiles = grouped.groupBy("tile").agg(F.sum(F.col("n") * bytes_a_shingle + LEAST_BITS // 8).alias("size"),
                                        F.min("cluster").alias("x"), F.max("cluster").alias("y"))
    tiles = cut_lineage(tiles.filter("x < y").select("tile", F.ceil(F.col("size") / _BLOCK_BYTES).alias("parts")))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    paired = grouped.join(tiles, "tile").select("tile", "set", "cluster", part.alias("part"), other.alias("other"))
    return paired.select(F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "set", "cluster")


def _clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    return cut_lineage(connected_components(sets.withColumnRenamed("set", "id"), links).toDF("set", "cluster"))


def link_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the smallest id that links lead to,
    its own included.

    Documents without words have no shingles and link with none. Documents without an id are never linked and
    have no component. Each row of a repeated id is linked by its own text. No link between different texts is
    missed; sets are told apart by hashes of 64 bits.
    """
    signature = StructType([StructField("n", LongType()), StructField("set", LongType())])

    def signed(text: pa.Array) -> pa.Array:
        parts = [shingle_sets(text[a:b], width) for a, b in slices(text)]
        columns = ([p.sizes for p in parts], [p.sets.view(np.int64) for p in parts])
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns], ["n", "set"])

    every = cut_lineage(documents.select("doc_id", F.arrow_udf(signed, signature)("text").alias("s")).select("doc_id", "s.n", "s.set"))
    signatures = every.filter("n > 0 and doc_id is not null")
    usable = documents.filter(F.col("doc_id").isNotNull())

    firsts = cut_lineage(signatures.groupBy("set").agg(F.min("doc_id").alias("holder")))
    members = cut_lineage(_tiles(usable, width, percent))
    sets = cut_lineage(members.select("set").distinct())
    contents = cut_lineage(_contents(usable, cut_lineage(firsts.join(sets, "set")), width))
    links = cut_lineage(_links(cut_lineage(_first_blocks(members)), contents, percent, exactly=True))
    clusters = _clusters(sets, links)

    sized = cut_lineage(clusters.join(contents.select("set", "n"), "set"))
    hopeful = cut_lineage(_links(cut_lineage(_remaining_blocks(members, sized, 1)), contents, percent, exactly=False))
    # Clusters that may link are in one group, in which each set is compared once, however many tiles it has.
    groups = _clusters(hopeful.select(F.explode(F.array("a", "b")).alias("set")).distinct(), hopeful)
    grouped = sized.join(groups.toDF("cluster", "tile"), "cluster").select("tile", "set")
    remaining = cut_lineage(_remaining_blocks(grouped, sized, 9))
    more = cut_lineage(_links(remaining, contents, percent, exactly=True))
    if not more.isEmpty():
        clusters = _clusters(sets, links.union(more))

    named = cut_lineage(firsts.join(clusters, "set", "left").select("set", "holder", F.coalesce("cluster", "set").alias("cluster")))
    smallest = cut_lineage(named.groupBy("cluster").agg(F.min("holder").alias("component_id")))
    components = cut_lineage(named.join(smallest, "cluster").select("set", "component_id"))
    joined = every.join(components, "set", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"),
                         F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, with all its columns.

    Rows are told apart by id and text: of rows that repeat both, one stays, and texts that share an id are judged
    each by itself. Documents without an id stay.
    """
    key = F.when(documents["doc_id"].isNotNull(), F.xxhash64(documents["doc_id"], documents["text"]))
    linked = link_documents(documents.select(key.alias("doc_id"), "text"), width, percent).filter("doc_id is not null")
    rows = linked.groupBy(F.col("doc_id").alias("key"), "component_id").agg(F.count("*").alias("n"))
    named = cut_lineage(rows.join(documents.select(key.alias("key"), "doc_id").distinct(), "key"))
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("first"))
    judged = cut_lineage(named.join(first, "component_id").select(F.col("key").alias("found"), "n", (F.col("key") == F.col("first")).alias("stays")))
    gone, repeated = judged.filter("not stays"), judged.filter("stays and n > 1")
    if repeated.isEmpty():
        return documents.join(gone, key == gone["found"], "left_anti")
    single = documents.join(judged.filter("not stays or n > 1"), key == judged["found"], "left_anti")
    return single.union(documents.join(repeated, key == repeated["found"], "left_semi").dropDuplicates(["doc_id", "text"]))
