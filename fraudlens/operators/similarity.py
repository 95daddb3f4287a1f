"""Duplicate and near-duplicate detection over message texts.

- ``exact_groups``: identical bodies, keeper = smallest id. Aggregated map-side per body before the
  shuffle, written out, then joined back, so that Spark splits a body shared by a third of all rows.
- ``jaccard_pairs``: every pair of keepers whose word 3-gram sets reach Jaccard t, exactly. Texts that differ only in
  shingles no other text has are compared as one. Candidates share several of their rarest shingles, as many as their
  sizes ask for (an extension of prefix filtering: Bayardo, Ma and Srikant, WWW 2007; Wang, Li and Feng, SIGMOD 2012),
  and are verified on their full shingle sets.
- ``minhash_pairs``: banded MinHash (b bands of r rows) proposes candidates; each candidate is verified on its shingle
  sets, so reported similarities are exact and only recall is approximate.
- ``connected_components``: stars per task, then alternating large-star and small-star rounds (Kiveris et al.,
  SoCC 2014), checkpointed every round, until no edge changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.text import regex_tokenize, word_shingles
from fraudlens.operators.ranking import top_k_per_group
from fraudlens.session import cut_lineage, release, stored

#: Edges that one task connects at once; they and their nodes take about 100 MB.
EDGES_PER_TASK = 1 << 20
#: Shingles up to which a set has keys for each size of the other set, and keys that it has for one such size, about.
SHORT_SET, KEYS_PER_SIZE = 40, 16
#: Documents of one kind that are paired in one task.
MEMBERS_PER_PART = 1000
#: Cosines down to which the nearest documents are looked for, one after the other.
CLOSE = (0.8, 0.5, 0.3, 0.0)
#: Texts of probes that a rare word is in at most.
RARE = 32


# ---- exact duplicates --------------------------------------------------------------------------------

def exact_groups(docs: DataFrame) -> DataFrame:
    """``(id, keep_id, copies)`` for documents ``(id, body)``: identical bodies share the smallest id."""
    groups = cut_lineage(docs.groupBy("body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    return docs.join(groups, "body").select("id", "keep_id", "copies")


def keepers(docs: DataFrame) -> DataFrame:
    """One document per distinct body: the one with the smallest id."""
    return docs.groupBy("body").agg(F.min("id").alias("id")).select("id", "body")


# ---- shingles ----------------------------------------------------------------------------------------

def shingle_sets(docs: DataFrame, n: int = 3) -> DataFrame:
    """``(id, shingles, size)`` for documents with at least one shingle."""
    s = docs.select("id", word_shingles(regex_tokenize(F.col("body")), n).alias("shingles"))
    return s.withColumn("size", F.size("shingles")).where(F.col("size") > 0)


def _ceil_frac(t: Fraction, size):
    # ceil(t * size) in integer arithmetic.
    return F.floor((F.lit(t.numerator) * size + F.lit(t.denominator - 1)) / F.lit(t.denominator)).cast("int")


def _verify(cands: DataFrame, sets: DataFrame, t: Fraction) -> DataFrame:
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"), F.col("size").alias("na"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"), F.col("size").alias("nb"))
    j = (cands.join(a, "a").join(b, "b")
         .withColumn("inter", F.size(F.array_intersect("sa", "sb")))
         .withColumn("union", F.col("na") + F.col("nb") - F.col("inter")))
    return (j.where(F.col("inter") * t.denominator >= F.col("union") * t.numerator)
            .select("a", "b", (F.col("inter") / F.col("union")).alias("similarity")))


def _sizes_allow(t: Fraction):
    return F.least("na", "nb") * t.denominator >= F.greatest("na", "nb") * t.numerator


def shared_sets(docs: DataFrame, t: Fraction, n: int = 3) -> tuple[DataFrame, DataFrame]:
    """``(members, kinds)``: the documents that may have a near copy, and their kinds.

    A shingle that is in one set only is in no intersection, so all that counts of it is that it is there. Documents with
    the same other shingles and the same number of shingles are of one kind: messages that differ in a code only, say. They
    are equally similar to each other text, and so they are compared as one. ``members`` is ``(id, kind)``. ``kinds`` is
    ``(id, size, shingles, common, copies)``: the smallest id of the kind, which names it, the number of all shingles, those
    that are in other sets too, rarest first, in how many sets these are on average, and the number of documents.
    """
    hashed = stored(shingle_sets(docs, n).select("id", "size", F.transform("shingles", lambda x: F.xxhash64(x)).alias("shingles")))
    occ = hashed.select("id", "size", F.explode("shingles").alias("sh"))
    freq = stored(occ.groupBy("sh").agg(F.count(F.lit(1)).alias("df")).where("df > 1"))
    sets = (occ.join(freq, "sh").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("df", "sh"))).alias("ord"), F.avg("df").alias("common"))
            .where(F.size("ord") >= _ceil_frac(t, F.col("size"))).select("id", "size", F.col("ord.sh").alias("shingles"), "common"))
    sets = stored(sets.withColumn("k1", F.xxhash64("size", "shingles")).withColumn("k2", F.xxhash64(F.lit(1), "size", "shingles")))
    release(hashed, freq)
    named = stored(sets.groupBy("k1", "k2").agg(F.min("id").alias("kind"), F.count(F.lit(1)).alias("copies")))
    members = stored(sets.select("id", "k1", "k2").join(named, ["k1", "k2"]).select("id", "kind"))
    kinds = stored(sets.join(named.select(F.col("kind").alias("id"), "copies"), "id").select("id", "size", "shingles", "common", "copies"))
    release(sets, named)
    return members, kinds


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _key_width(spare: int, needed: int) -> int:
    """How many shingles go into a key of sets that share ``needed`` and can spare ``spare``: as many as keep the number of
    keys low."""
    return next(w for w in range(needed, 0, -1) if w == 1 or comb(spare + w, w) <= KEYS_PER_SIZE)


def meeting_keys(kinds: DataFrame, t: Fraction) -> DataFrame:
    """``(id, size, common, key)``: every two sets that reach Jaccard ``t`` have a key in common.

    Two sets of given sizes must share a certain number of shingles. If a set can spare k of its own, the first w shared
    ones are among its first k + w. So each set has a key for every w of those, and for every size that the other one may
    have. Long sets, which have too many such sizes, have a key for each of their first k + 1 shingles.
    """
    num, den = t.numerator, t.denominator

    def keys_of(size: int, held: int) -> list[tuple[np.ndarray, int]]:
        found = []
        for other in range(-(-size * num // den), size * den // num + 1) if size <= SHORT_SET else []:
            low, high = min(size, other), max(size, other)
            needed = -(-num * (size + other) // (num + den))
            # Both sides choose by the larger set, so that they agree on the width of a key.
            width = _key_width(high - needed, needed)
            if high <= SHORT_SET and held >= needed:
                found.append((np.array(list(combinations(range(held - needed + width), width))), low << 20 | high))
        if size * den >= SHORT_SET * num:
            found.append((np.arange(held - -(-size * num // den) + 1)[:, None], 0))
        return found

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            size, first = batch["size"].to_numpy(), batch["shingles"].offsets.to_numpy()
            values = _mixed(batch["shingles"].values.to_numpy(zero_copy_only=False).view(np.uint64))
            held = np.diff(first)
            shape = size.astype(np.int64) << 32 | held
            for one in np.unique(shape).tolist():
                at = np.flatnonzero(shape == one)
                if one not in known:
                    known[one] = keys_of(one >> 32, one & 0xFFFFFFFF)
                for places, salt in known[one]:
                    step = max(1, (1 << 22) // places.size)
                    for part in (at[i : i + step] for i in range(0, len(at), step)):
                        keys = _mixed(values[first[part][:, None, None] + places].sum(2, dtype=np.uint64) + np.uint64(salt)).view(np.int64)
                        rows = pa.array(np.repeat(part, len(places)))
                        yield pa.RecordBatch.from_arrays([batch["id"].take(rows), batch["size"].take(rows), batch["common"].take(rows), pa.array(keys.ravel())],
                                                         ["id", "size", "common", "key"])

    return kinds.select("id", "size", "common", "shingles").mapInArrow(keyed, "id long, size int, common double, key long")


def _kind_links(kinds: DataFrame, t: Fraction) -> DataFrame:
    """Pairs ``(a, b)`` of kinds that reach Jaccard ``t``: not all, but enough to connect what all of them connect.

    Each kind is first compared with one per shared key, the one with the most common shingles, as copies resemble their
    model more than each other. Then only kinds outside a key's largest cluster are compared with the rest of it.
    """
    keys = meeting_keys(kinds, t)
    models = stored(keys.groupBy("key").agg(F.max(F.struct("common", "id", "size")).alias("m"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("key", F.col("m.id").alias("b"), F.col("m.size").alias("nb")))
    met = stored(keys.select("id", "size", "key").join(models, "key"))
    release(models)
    first = (met.withColumnsRenamed({"id": "a", "size": "na"}).where((F.col("a") != F.col("b")) & _sizes_allow(t))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    links = stored(_verify(first.distinct(), kinds, t).select("a", "b"))

    clusters = stored(connected_components(kinds.select("id"), links))
    placed = stored(met.select("id", "size", "key").join(clusters, "id"))
    release(met, clusters)
    counts = placed.groupBy("key", "cluster_id").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    mixed = stored(counts.agg(F.max(F.struct("n", "cluster_id")).cluster_id.alias("largest"), F.count(F.lit(1)).alias("clusters"))
                   .where("clusters > 1").select("key", "largest"))
    every = stored(placed.join(mixed, "key"))
    release(placed, mixed)
    outside = every.where("cluster_id != largest").select(F.col("id").alias("a"), F.col("size").alias("na"), "key", F.col("cluster_id").alias("ca"))
    inside = every.select(F.col("id").alias("b"), F.col("size").alias("nb"), "key", F.col("cluster_id").alias("cb"))
    rest = (outside.join(inside, "key").where((F.col("ca") != F.col("cb")) & _sizes_allow(t))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = stored(links.unionByName(_verify(rest, kinds, t).select("a", "b")))
    release(links, every)
    return found


def _alike(t: Fraction):
    """Whether documents of one kind reach ``t`` with each other."""
    held = F.size("shingles")
    return (F.col("copies") > 1) & (held * t.denominator >= (2 * F.col("size") - held) * t.numerator)


def near_copy_links(docs: DataFrame, threshold: float = 0.8, n: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of documents ``(id, body)`` whose word n-gram sets reach Jaccard ``threshold``: not all such pairs,
    but enough to connect what all of them connect. Copies of a campaign all reach each other, so their pairs grow with
    its square."""
    t = Fraction(threshold).limit_denominator(1000)
    members, kinds = shared_sets(docs, t, n)
    links = _kind_links(kinds, t)
    # All documents of a kind reach the same others: each other, or those of a linked kind.
    mates = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).groupBy(F.col("a").alias("kind")).agg(F.min("b").alias("b"))
             .unionByName(kinds.where(_alike(t)).select(F.col("id").alias("kind"), F.col("id").alias("b"))))
    mates = stored(mates)
    found = stored(links.unionByName(members.join(mates, "kind").where("id != kind and id != b").select(F.col("id").alias("a"), "b")))
    release(members, kinds, links, mates)
    return found


def _pairs_of_members(pairs: DataFrame, members: DataFrame, kinds: DataFrame, t: Fraction) -> DataFrame:
    """``(a, b, similarity)`` of documents, a < b, from those of their kinds. Large kinds are spread over several tasks."""
    held = F.size("shingles")
    own = kinds.where(_alike(t)).select(F.col("id").alias("a"), F.col("id").alias("b"), (held / (2 * F.col("size") - held)).alias("similarity"))
    parts = kinds.select(F.col("id").alias("b"), F.ceil(F.col("copies") / MEMBERS_PER_PART).alias("parts"))
    pairs = cut_lineage(pairs.unionByName(own).join(parts, "b").select("a", "b", "similarity", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    left = members.select(F.col("id").alias("x"), F.col("kind").alias("a"))
    right = cut_lineage(members.withColumnRenamed("kind", "b").join(parts, "b").select(F.col("id").alias("y"), "b", F.pmod(F.xxhash64("id"), "parts").alias("part")))
    return (pairs.join(left, "a").join(right, ["b", "part"]).where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity"))


def jaccard_pairs(docs: DataFrame, threshold: float = 0.8, n: int = 3) -> DataFrame:
    """All-pairs Jaccard join of documents ``(id, body)`` on word n-gram sets.

    Shingles are compared by 64-bit hashes. Only a clash within the two sets of a pair could change its
    similarity; clashes elsewhere in the corpus just add candidates.
    """
    t = Fraction(threshold).limit_denominator(1000)
    members, kinds = shared_sets(docs, t, n)
    keys = cut_lineage(meeting_keys(kinds, t).select("id", "size", "key"))
    left, right = (keys.select(F.col("id").alias(i), F.col("size").alias(s), "key") for i, s in (("a", "na"), ("b", "nb")))
    met = left.join(right, "key").where((F.col("a") < F.col("b")) & _sizes_allow(t)).select("a", "b").distinct()
    return _pairs_of_members(_verify(met, kinds, t), members, kinds, t)


def minhash_pairs(docs: DataFrame, threshold: float = 0.7, bands: int = 15, rows: int = 4,
                  n: int = 3) -> DataFrame:
    """Near-duplicate pairs from banded MinHash candidates, verified to Jaccard >= ``threshold``."""
    t = Fraction(threshold).limit_denominator(1000)
    members, kinds = shared_sets(docs, t, n)
    k = bands * rows
    occ = kinds.select("id", F.explode("shingles").alias("sh"))
    sig = occ.groupBy("id").agg(*[F.min(F.xxhash64(F.lit(i), "sh")).alias(f"m{i}") for i in range(k)])
    band_keys = F.array(*[F.xxhash64(F.lit(j), *[F.col(f"m{j * rows + r}") for r in range(rows)])
                          for j in range(bands)])
    banded = cut_lineage(sig.select("id", F.explode(band_keys).alias("band")))
    cands = (banded.select(F.col("id").alias("a"), "band")
             .join(banded.select(F.col("id").alias("b"), "band"), "band")
             .where(F.col("a") < F.col("b")).select("a", "b").distinct())
    return _pairs_of_members(_verify(cands, kinds, t), members, kinds, t).withColumnRenamed("similarity", "estimate")


# ---- connected components ----------------------------------------------------------------------------

def _smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the edges ``a[i]``-``b[i]``, and the smallest node that edges lead to from each."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        lower, new = np.minimum(root[left], root[right]), root.copy()
        np.minimum.at(new, root[left], lower)
        np.minimum.at(new, root[right], lower)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the edges of a task by stars that connect the same nodes."""
    edges = np.concatenate([np.zeros((2, 0), np.int64), *(np.stack([b["u"], b["v"]]) for b in batches)], axis=1)
    nodes, roots = _smallest_reachable(*edges)
    away = nodes != roots
    yield pa.RecordBatch.from_arrays([pa.array(roots[away]), pa.array(nodes[away])], ["u", "v"])


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(id, cluster_id)``: the smallest node id of each node's component. ``edges`` has columns a, b.

    Each task first replaces its share of the edges by stars. A graph of up to ``EDGES_PER_TASK`` edges is solved
    then; a larger one goes on in rounds over all tasks."""
    e = cut_lineage(edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(F.col("u") != F.col("v")))
    shares = 1 + e.count() // EDGES_PER_TASK
    e = cut_lineage(e.coalesce(shares).mapInArrow(_as_stars, "u long, v long"))
    # Every component is a star around its smallest node in the end.
    roots = (e if shares == 1 else _star_rounds(e, max_rounds)).select(F.col("v").alias("id"), F.col("u").alias("cluster_id"))
    return (nodes.select("id").join(roots, "id", "left")
            .select("id", F.coalesce("cluster_id", "id").alias("cluster_id")))


def _star_rounds(e: DataFrame, max_rounds: int) -> DataFrame:
    for _ in range(max_rounds):
        # Large star: every node links its strictly larger neighbours to its smallest neighbour-or-self. The minima
        # are written out, so that Spark splits a node with very many neighbours in the join.
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        large = (both.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("x"), F.col("m").alias("y")))
        e1 = cut_lineage(large.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).distinct())
        # Small star: every node links itself and its smaller neighbours to the smallest of them.
        down = e1.select(F.col("v").alias("node"), F.col("u").alias("nb"))
        m2 = cut_lineage(down.groupBy("node").agg(F.min("nb").alias("m")))
        small = (down.join(m2, "node").select(F.col("nb").alias("x"), "m")
                 .unionByName(m2.select(F.col("node").alias("x"), "m")))
        e2 = (small.where(F.col("x") != F.col("m"))
              .select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")).distinct())
        e2 = cut_lineage(e2)
        if e2.join(e, ["u", "v"], "left_anti").isEmpty() and e.join(e2, ["u", "v"], "left_anti").isEmpty():
            return e2
        e = e2
    raise RuntimeError("connected components did not converge")


def with_sizes(clusters: DataFrame) -> DataFrame:
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return clusters.join(sizes, "cluster_id").select("id", "cluster_id", "size")


# ---- TF-IDF cosine -----------------------------------------------------------------------------------

def _hashed(docs: DataFrame, num_buckets: int = 1 << 18) -> DataFrame:
    """``(id, tf)`` of documents ``(id, body)``."""
    from fraudlens.operators import features

    # Spark may compute the terms of a row before it drops the row for having no text.
    words = F.coalesce("words", F.array().cast("array<string>"))
    return features.with_term_vector(features.with_words(docs).withColumn("words", words), "words", "tf", num_buckets).select("id", "tf")


def _idf(hashed: DataFrame) -> np.ndarray:
    from fraudlens.operators import features

    return features.fit_idf(hashed.select("tf"), "tf", "features").idf.toArray()


def _vectors(hashed: DataFrame, idf: np.ndarray, terms: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """``(id, norm, v, common, rare)`` of the documents that may reach a cosine of ``threshold`` with a probe.

    ``norm`` is the length of the whole TF-IDF vector, ``v`` its weights in the buckets of the probes, ``common`` those in
    buckets that many probes hold, and ``rare`` lists the other buckets. ``terms`` comes from ``_probe_terms``.
    """
    from fraudlens.operators import features

    highest, often = terms
    entry = pa.struct([("bucket", pa.int32()), ("w", pa.float64())])

    def lists(chosen: np.ndarray, row: np.ndarray, keep: np.ndarray, values: pa.Array) -> pa.Array:
        ends = np.cumsum(np.bincount(row[chosen], minlength=len(keep))[keep])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values.filter(pa.array(chosen)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, entries = len(batch), batch["e"].flatten()
            row = np.repeat(np.arange(n), np.diff(batch["e"].offsets.to_numpy()))
            bucket = entries.field("bucket").to_numpy()
            w = entries.field("value").to_numpy() * idf[bucket]
            norm = np.sqrt(np.bincount(row, w * w, n))
            met = (w > 0) & (highest[bucket] > 0)
            # No product with a unit vector exceeds the length of what is multiplied, nor the sum of the highest products.
            length = np.sqrt(np.bincount(row[met], w[met] ** 2, n))
            most = np.minimum(length, np.bincount(row[met], (w * highest[bucket])[met], n))
            keep = (most > 0) & (most >= (threshold - 1e-9) * norm)
            met &= keep[row]
            v = pa.StructArray.from_arrays([pa.array(bucket, pa.int32()), pa.array(w)], fields=list(entry))
            parts = [lists(met, row, keep, v), lists(met & often[bucket], row, keep, v), lists(met & ~often[bucket], row, keep, v.field("bucket"))]
            yield pa.RecordBatch.from_arrays([batch["id"].filter(pa.array(keep)), pa.array(norm[keep]), *parts], ["id", "norm", "v", "common", "rare"])

    weights = "array<struct<bucket:int,w:double>>"
    return (hashed.select("id", features.sparse_entries("tf").alias("e"))
            .mapInArrow(weigh, f"id long, norm double, v {weights}, common {weights}, rare array<int>"))


def _probe_terms(probes: DataFrame, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket, the highest weight that a unit vector of the probes ``(id, tf)`` has there, and whether more than
    ``RARE`` different texts of probes hold it. Both have one entry per bucket, whatever the number of probes."""
    every = np.ones(len(idf)), np.zeros(len(idf), bool)
    texts = _vectors(probes, idf, every, 0.0).select("norm", "v").distinct()
    held = (texts.select("norm", F.explode("v").alias("e")).groupBy("e.bucket")
            .agg(F.max(F.col("e.w") / F.col("norm")).alias("u"), F.count(F.lit(1)).alias("n")).toPandas())
    highest, often = np.zeros(len(idf)), np.zeros(len(idf), bool)
    highest[held["bucket"]], often[held["bucket"]] = held["u"], held["n"] > RARE
    return highest, often


def _multiplied(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``product``, that of the vectors ``v`` and ``w``, in place of these two."""
    kept = pairs.drop("v", "w").schema
    names = [*kept.names]

    def terms(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(vectors)), np.diff(vectors.offsets.to_numpy()))
        entries = vectors.flatten()
        return row, row << 32 | entries.field("bucket").to_numpy(), entries.field("w").to_numpy()

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (row, left, v), (_, right, w) = terms(batch["v"]), terms(batch["w"])
            # The buckets of each vector are in order.
            at = np.minimum(np.searchsorted(right, left), max(len(right) - 1, 0))
            met = right[at] == left if len(right) else np.zeros(len(left), bool)
            product = np.bincount(row[met], v[met] * w[at[met]], len(batch))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(product, pa.float64())], [*names, "product"])

    return pairs.mapInArrow(multiply, kept.add("product", "double"))


def _same(column: str):
    """A name for all rows that are equal in ``column``."""
    return F.struct(F.xxhash64(column).alias("a"), F.xxhash64(F.lit(1), column).alias("b"))


def _highest(df: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest cosines of each group, ties to the smaller item. Equal cosines may differ in their
    last digits, by the order in which they were summed."""
    return top_k_per_group(df, [group], [F.round("cosine", 12).desc(), F.col("item").asc()], k, ["item"], salts=8).drop("rank")


def _kind_prefixes(kinds: DataFrame, threshold: float) -> DataFrame:
    """The rarest buckets of each kind, as many as it takes for every two kinds with a cosine of ``threshold`` to share
    one: ``(side, kind, bucket)``. What follows them has a length under ``threshold``, and so has its product with any
    vector of length 1 at most."""
    terms = kinds.select("side", "kind", "norm", F.explode("common").alias("e")).select("side", "kind", "e.bucket", (F.col("e.w") / F.col("norm")).alias("u"))
    df = terms.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    tail = Window.partitionBy("side", "kind").orderBy("df", "bucket").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (terms.join(df, "bucket").withColumn("rest", F.sum(F.col("u") * F.col("u")).over(tail))
            .where(F.col("rest") >= threshold * threshold - 1e-9).select("side", "kind", "bucket"))


def nearest(queries: DataFrame, items: DataFrame, k: int, threshold: float) -> DataFrame:
    """``(id, item, cosine)``: for each query the ``k`` items with the highest cosines of at least ``threshold``, ties to the
    smaller item. Both tables come from ``_vectors``, and one of them holds the probes.

    Texts of a campaign differ in rare words, such as a phone number. Those with the same common words are of one kind.
    Unless they share a rare word with a query, they have the same product with it, so that the shortest vectors are the
    nearest. So kinds are compared with kinds, and texts only with those that share a rare word. A pair may come from both,
    and then the higher cosine is the whole one. How long a query is does not change the order of its items.
    """
    queries = stored(queries.withColumn("text", _same("v")).withColumn("kind", _same("common")))
    texts = stored(queries.groupBy("text", "kind", "v", "common", "rare").agg(F.min("norm").alias("shortest")))
    short = [F.round("norm", 12).asc(), F.col("id").asc()]
    items = items.withColumn("text", _same("v")).withColumn("kind", _same("common"))
    items = stored(top_k_per_group(items, ["text"], short, k, ["id"], salts=8).drop("rank", "text"))

    other = items.select(F.col("id").alias("item"), "norm", F.col("v").alias("w"), F.explode("rare").alias("bucket"))
    single = _multiplied(texts.select("text", "shortest", "v", F.explode("rare").alias("bucket")).join(other, "bucket").drop("bucket"))
    single = single.select("text", "shortest", "item", (F.col("product") / F.col("norm") / F.col("shortest")).alias("cosine"))

    members = top_k_per_group(items.where(F.size("common") > 0), ["kind"], short, k, ["id"], salts=8)
    members = stored(members.select(F.col("kind").alias("near"), "common", "norm", F.col("id").alias("item")))
    asked = stored(texts.where(F.size("common") > 0).groupBy("kind", "common").agg(F.min("shortest").alias("norm")))
    first = members.groupBy("near", "common").agg(F.min(F.struct(F.round("norm", 12), "norm", "item")).alias("m"))
    first = stored(first.select(F.col("near").alias("kind"), "common", "m.norm", "m.item"))
    prefixes = stored(_kind_prefixes(asked.withColumn("side", F.lit(0)).unionByName(first.drop("item").withColumn("side", F.lit(1))), threshold))
    met = (prefixes.where("side = 0").select("kind", "bucket")
           .join(prefixes.where("side = 1").select(F.col("kind").alias("near"), "bucket"), "bucket").select("kind", "near").distinct())
    pairs = (met.join(asked.select("kind", F.col("common").alias("v"), F.col("norm").alias("least")), "kind")
             .join(first.select(F.col("kind").alias("near"), "norm", "item", F.col("common").alias("w")), "near"))
    pairs = (_multiplied(pairs).withColumn("product", F.col("product") / F.col("least")).withColumn("cosine", F.col("product") / F.col("norm"))
             .where(F.col("cosine") >= threshold - 1e-9).select("kind", "near", "least", "item", "product", "cosine"))
    # The k nearest items are of the k kinds whose first items are nearest.
    best = _highest(pairs, "kind", k).select("kind", "near", "least", "product").join(members.select("near", "norm", "item"), "near")
    best = stored(_highest(best.select("kind", "least", "item", (F.col("product") / F.col("norm")).alias("cosine")), "kind", k))

    by_kind = texts.select("text", "kind", "shortest").join(best, "kind").withColumn("cosine", F.col("cosine") * F.col("least") / F.col("shortest"))
    every = single.unionByName(by_kind.select(single.columns)).where(F.col("cosine") >= threshold - 1e-9)
    ranked = stored(_highest(every.groupBy("text", "shortest", "item").agg(F.max("cosine").alias("cosine")), "text", k))
    found = queries.select("id", "text", "norm").join(ranked, "text").withColumn("cosine", F.col("cosine") * F.col("shortest") / F.col("norm"))
    found = stored(found.where((F.col("cosine") >= threshold) & (F.col("cosine") > 0)).select("id", "item", "cosine"))
    release(queries, texts, items, members, asked, first, prefixes, best, ranked)
    return found


def cosine_top_k(docs: DataFrame, probe_ids: DataFrame, k: int = 5) -> DataFrame:
    """For each probe id among ``docs``, the ``k`` other documents with the highest TF-IDF cosine,
    ties to the smaller id: ``(probe_id, rank, neighbor_id, cosine)``.

    Most probes have that many close copies, and a search for close texts only is cheap. Those that have not are searched
    again with a lower threshold."""
    docs = stored(docs)
    hashed = _hashed(docs)
    idf = _idf(hashed)
    left, found = stored(docs.join(probe_ids.select("id").distinct(), "id")), []
    for threshold in CLOSE:
        terms = _probe_terms(_hashed(left), idf)
        # A probe is nearest to itself.
        near = nearest(_vectors(_hashed(left), idf, terms, 0.0), _vectors(hashed, idf, terms, threshold), k + 1, threshold)
        found.append(near)
        enough = near.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k)
        searched, left = left, stored(left.join(enough, "id", "left_anti"))
        release(searched)
        if left.isEmpty():
            break
    # Documents that share no bucket with a probe still rank, at cosine 0, by id.
    every = np.ones(len(idf)), np.zeros(len(idf), bool)
    first = _vectors(hashed, idf, every, 0.0).select(F.col("id").alias("item")).orderBy("item").limit(k + 1)
    found.append(_vectors(_hashed(left), idf, every, 0.0).select("id").crossJoin(F.broadcast(first)).withColumn("cosine", F.lit(0.0)))
    cand = reduce(DataFrame.unionByName, found).where("id != item").groupBy("id", "item").agg(F.max("cosine").alias("cosine"))
    w = Window.partitionBy("id").orderBy(F.round("cosine", 12).desc(), F.col("item").asc())
    ranked = stored(cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                    .select(F.col("id").alias("probe_id"), F.col("rank").cast("int"), F.col("item").alias("neighbor_id"), "cosine"))
    release(docs, left, *found[:-1])
    return ranked


def lookalikes(docs: DataFrame, probe_ids: DataFrame, candidates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per candidate id: the best probe (ties to the smaller probe id) when its cosine >= threshold."""
    docs = stored(docs)
    hashed = _hashed(docs)
    idf = _idf(hashed)
    probes = stored(docs.join(probe_ids.select("id").distinct(), "id"))
    terms = _probe_terms(_hashed(probes), idf)
    asked = stored(candidates.select("id").join(probes, "id", "left_anti"))
    queries = _vectors(hashed, idf, terms, threshold).join(asked, "id")
    best = nearest(queries, _vectors(_hashed(probes), idf, terms, 0.0), 1, threshold)
    release(docs, probes, asked)
    return best.select("id", F.col("item").alias("probe_id"), "cosine")


def probe_matcher(docs: DataFrame, probe_ids: DataFrame, threshold: float = 0.8, num_buckets: int = 1 << 18):
    """Fix the IDF and the probe vectors on ``docs`` and return a function that maps rows ``(id, body)``
    to ``(id, probe_id, cosine)`` for rows (other than probes) whose best probe reaches ``threshold``.

    Vectors are weighted and divided by their norms row by row, so only cosines are shuffled, and never the terms of all
    messages. Probe rows are bounded by the probes' own tokens, so they are broadcast to the per-batch joins.
    """
    from fraudlens.operators import features

    def with_tf(rows: DataFrame) -> DataFrame:
        # Spark may compute the terms of a row before it drops the row for having no text.
        words = F.coalesce("words", F.array().cast("array<string>"))
        return features.with_term_vector(features.with_words(rows).withColumn("words", words), "words", "tf", num_buckets)

    idf = features.fit_idf(with_tf(docs.select("body")), "tf", "features")

    def unit_rows(rows: DataFrame, key: str) -> DataFrame:
        """``(key, bucket, u)``: the weights of each row divided by their norm. Zero vectors have no rows."""
        entries = idf.transform(with_tf(rows)).select(key, features.sparse_entries("features").alias("_e"))
        norm = F.sqrt(F.aggregate("_e", F.lit(0.0), lambda total, e: total + e["value"] * e["value"]))
        return (entries.select(key, norm.alias("norm"), F.explode("_e").alias("_e"))
                .select(key, F.col("_e.bucket").alias("bucket"), F.try_divide("_e.value", "norm").alias("u")).where("u > 0"))

    probes = cut_lineage(docs.join(probe_ids.select("id").distinct(), "id").select(F.col("id").alias("probe_id"), "body"))
    # Of probes with the same text, the one with the smallest id is reported.
    texts = probes.groupBy("body").agg(F.min("probe_id").alias("probe_id"))
    probe_unit = cut_lineage(unit_rows(texts, "probe_id").withColumnRenamed("u", "pu"))

    def match(rows: DataFrame) -> DataFrame:
        rows = rows.join(probes.select(F.col("probe_id").alias("id")), "id", "left_anti")
        cos = (unit_rows(rows, "id").join(F.broadcast(probe_unit), "bucket").groupBy("id", "probe_id")
               .agg(F.sum(F.col("u") * F.col("pu")).alias("cosine")).where(F.col("cosine") >= threshold))
        best = cos.groupBy("id").agg(F.min(F.struct(F.negative("cosine").alias("nc"), "probe_id")).alias("b"))
        return best.select("id", F.col("b.probe_id").alias("probe_id"), F.negative(F.col("b.nc")).alias("cosine"))

    return match
