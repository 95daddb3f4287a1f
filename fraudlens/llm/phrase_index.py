"""A positional inverted index over documents, and the search for benchmark passages in it.

The index is cut by documents: a segment holds some megabytes of text and, for each term, the sorted positions
at which it stands. A phrase is searched in every segment by itself: from the positions of its rarest term, the
other terms are looked up at their offsets, again from rare to common, so that most phrases end after one or
two lookups. No list of a common term is ever gathered in one place, however large the corpus grows.

Positions of neighbouring documents in a segment lie ``GAP`` apart, so no phrase reaches from one into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text_arrays import ALPHANUMERIC, slices, texts_of, windows_within, words_of
from fraudlens.session import cut_lineage, job_dir

WINDOW = 10
GAP = 1 << 10
#: Most bytes of benchmark text that go to the tasks at once. A larger benchmark is searched in several parts.
QUERY_BYTES = 8 << 20

_SEGMENT = "doc_ids array<long>, n_words array<int>, terms binary, term_ends binary, deltas binary, list_ends binary"


def _segment(doc_ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
    words = words_of(texts_of(column).lower(), ALPHANUMERIC)
    codes, distinct = words.codes()
    positions = (np.arange(len(words)) + GAP * words.owners).astype(np.uint32)
    lists = positions[np.argsort(codes, kind="stable")]
    term_ends = np.frombuffer(distinct.buffers()[1], np.int64)[1 : len(distinct) + 1]
    terms = distinct.buffers()[2]
    row = {"doc_ids": [doc_ids], "n_words": [words.counts.astype(np.int32)],
           "terms": [terms.to_pybytes()[: term_ends[-1]] if len(distinct) else b""], "term_ends": [term_ends.astype(np.uint32).tobytes()],
           # Differences of positions are small for common terms, and so pack well.
           "deltas": [np.diff(lists, prepend=np.uint32(0)).tobytes()],
           "list_ends": [np.cumsum(np.bincount(codes, minlength=len(distinct))).astype(np.uint32).tobytes()]}
    return pa.RecordBatch.from_pydict(row, schema=pa.schema([
        ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), *[(c, pa.binary()) for c in list(row)[2:]]]))


def build_index(documents: DataFrame, folder: str) -> DataFrame:
    """Indexes every word of ``documents`` (``doc_id``, ``text``) in ``folder``, a new folder, and returns the
    index. Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z counts as a-z."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                yield _segment(batch["doc_id"][a:b], batch["text"][a:b])

    (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, _SEGMENT)
     .withColumn("segment", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder))
    return documents.sparkSession.read.parquet(folder)


class Phrases:
    """Windows of the items of a benchmark: ``terms[i, j]`` is term ``j`` of window ``i``, or -1 after its end."""

    def __init__(self, names: list[str], texts: list[str | None], width: int) -> None:
        words = words_of(texts_of(pa.array(texts, pa.string())).lower(), ALPHANUMERIC)
        codes, self.vocabulary = words.codes()
        starts = np.union1d(windows_within(words, width), words.first[:-1][(words.counts > 0) & (words.counts < width)])
        owners = words.owners
        at = starts[:, None] + np.arange(width)
        inside = at < words.first[1:][owners[starts]][:, None] if len(starts) else np.zeros((0, width), bool)
        self.terms = np.where(inside, np.append(codes, -1)[np.minimum(at, len(codes))], -1)
        self.names = np.array(names, object)
        self.items = owners[starts]


def _lookup(keys: np.ndarray, terms: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each term from ``lowest`` on, and whether it is ``highest`` at most."""
    low = (terms.astype(np.uint64) << np.uint64(32)) + np.maximum(lowest, 0).astype(np.uint64)
    at = np.minimum(np.searchsorted(keys, low), len(keys) - 1)
    found = keys[at]
    position = (found & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return position, (found >= low) & (found >> np.uint64(32) == terms.astype(np.uint64)) & (position <= highest)


def _search(segment: dict, phrases: Phrases, within: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matching windows and the first and last position of each match."""
    none = np.zeros(0, np.int64)
    ends = np.frombuffer(segment["term_ends"], np.uint32).astype(np.int64)
    if not len(ends) or not len(phrases.terms):
        return none, none, none
    bounds = pa.py_buffer(np.concatenate([[0], ends]))
    dictionary = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, bounds, pa.py_buffer(segment["terms"])])
    here = pc.fill_null(pc.index_in(phrases.vocabulary, value_set=dictionary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    lists = np.cumsum(np.frombuffer(segment["deltas"], np.uint32), dtype=np.uint32)
    list_ends = np.frombuffer(segment["list_ends"], np.uint32).astype(np.int64)
    sizes = np.diff(list_ends, prepend=0)
    keys = (np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(32)) + lists

    used = phrases.terms >= 0
    terms = np.where(used, here[phrases.terms], -1)
    alive = np.flatnonzero(((terms >= 0) | ~used).all(1))
    terms, used = terms[alive], used[alive]
    # Offsets of the terms of each window, from the rarest to the most common; unused places come last.
    order = np.argsort(np.where(used, sizes[terms], np.iinfo(np.int64).max), axis=1, kind="stable")
    rarest = np.take_along_axis(terms, order[:, :1], 1)[:, 0]
    n = sizes[rarest]
    window = np.repeat(np.arange(len(alive)), n)
    anchor = lists[np.arange(n.sum()) + np.repeat(list_ends[rarest] - np.cumsum(n), n)].astype(np.int64)
    first, last = anchor.copy(), anchor.copy()
    for j in range(1, terms.shape[1]):
        offset = order[window, j]
        needed = used[window, offset]
        if within is None:
            low = high = anchor + offset - order[window, 0]
        else:
            low, high = anchor - within, anchor + within
        position, found = _lookup(keys, np.where(needed, terms[window, offset], 0), low, high)
        found &= low >= 0 if within is None else True
        first = np.where(needed, np.minimum(first, position), first)
        last = np.where(needed, np.maximum(last, position), last)
        stays = found | ~needed
        window, anchor, first, last = window[stays], anchor[stays], first[stays], last[stays]
    return alive[window], first, last


def find_phrases(index: DataFrame, items: DataFrame, width: int = WINDOW, within: int | None = None) -> DataFrame:
    """Matches of the windows of ``items`` (``item_id``, ``text``) in all indexed documents: ``segment``,
    ``place`` (of the document in its segment), ``item_id`` as text, and ``first`` and ``last``, the numbers of
    the first and last matching word in the document. Overlapping matches of an item come as one row.

    A window is ``width`` consecutive words of an item, or all words of a shorter one. Without ``within``, its
    words stand in the document in the same order without others between. With it (up to ``GAP`` - 1), they
    stand in any order, each at most that many words from the rarest of them. An item without an id counts as
    one with an empty id.
    """
    size = items.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    parts = 1 + size // QUERY_BYTES
    found = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select(F.col("item_id").cast("string"), "text").collect()
        phrases = Phrases([row.item_id or "" for row in rows], [row.text for row in rows], width)

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield _matches(batch.slice(i, 1).to_pylist()[0], phrases, within)

        matches = index.select("segment", "n_words", "terms", "term_ends", "deltas", "list_ends").mapInArrow(
            search, "segment long, place int, item_id string, first int, last int")
        found = matches if found is None else found.union(matches)
    return found


def _matches(segment: dict, phrases: Phrases, within: int | None) -> pa.RecordBatch:
    window, first, last = _search(segment, phrases, within)
    item = phrases.items[window]
    order = np.lexsort((first, item))
    item, first, last = item[order], first[order], last[order]
    # Matches are sorted by item and place. One that starts after all earlier ones of its item have ended opens a run.
    reach = np.maximum.accumulate(item * (1 << 33) + last) if len(item) else last
    opens = np.ones(len(item), bool)
    opens[1:] = item[1:] * (1 << 33) + first[1:] > reach[:-1] + 1
    closes = np.append(opens[1:], True)[: len(opens)]
    item, first, last = item[opens], first[opens], reach[closes] & ((1 << 33) - 1)
    counts = np.array(segment["n_words"], np.int64)
    starts = np.cumsum(counts) - counts + GAP * np.arange(len(counts))
    place = np.searchsorted(starts, first, side="right") - 1
    return pa.RecordBatch.from_pydict({
        "segment": pa.array(np.full(len(item), segment["segment"]), pa.int64()), "place": pa.array(place, pa.int32()),
        "item_id": pa.array(phrases.names[item].tolist(), pa.string()),
        "first": pa.array(first - starts[place], pa.int32()), "last": pa.array(last - starts[place], pa.int32())})


def overlap_with_items(documents: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """How much of each document stands in ``items``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``n_items`` and ``items`` (ids of the items with such windows, sorted as text).

    Null texts have no words. Each row of ``documents`` has a row in the result, repeated ones too.
    """
    index = build_index(documents, job_dir(documents.sparkSession, "phrase-index"))
    matches = cut_lineage(find_phrases(index, items, width))
    words = matches.select("segment", "place", F.explode(F.sequence("first", "last")).alias("word")).distinct()
    hit = words.groupBy("segment", "place").agg(F.count("*").alias("n_hit"))
    named = matches.groupBy("segment", "place").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "d"))
    joined = every.join(hit.join(named, ["segment", "place"]), ["segment", "place"], "left")
    return joined.select(F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words"),
                         F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_contaminated(documents: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents that share no window with ``items``, with all their columns."""
    key = F.xxhash64(documents["doc_id"], documents["text"])
    hit = overlap_with_items(documents.select(key.alias("doc_id"), "text"), items, width).filter("n_hit > 0")
    hit = cut_lineage(hit.select(F.col("doc_id").alias("found")).distinct())
    return documents.join(hit, key == hit["found"], "left_anti")
