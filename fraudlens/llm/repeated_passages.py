"""Removal of passages that stand in an earlier document already, found with suffix trees over the whole corpus.

A suffix is the text from one word on. Two documents share a passage where suffixes of both have the same first
words, that is, where they pass through the same deep node of a suffix tree. No machine can hold the tree of all
suffixes, so they are split by prefix, and each group of prefixes has a subtree that fits into a task's memory.

Suffixes only matter up to ``window`` words here. Sent one by one, they would repeat each word that many times, so
neighbours travel together: a suffix is filed under a phrase of four words near its start, the one with the
smallest hash, and neighbouring suffixes mostly share it. The first words of a phrase common enough to fill a task say
too little; suffixes under it are filed under all their ``window`` words instead. Prefixes are thus longer where
many suffixes begin alike.

Each subtree grows from the root, word by word. A branch with only one suffix is cut at once, so what remains at depth
``window`` are the inner nodes, the repeated passages. A text that very many documents share would still make one
large group. But tasks compare the documents of a slice first and send equal pieces once, from the document with the
smallest id, so a group gets at most one copy from each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fraudlens.llm.text_arrays import VISIBLE, mixed, slices, texts_of, window_hashes, windows_within, word_hashes, words_of
from fraudlens.session import cut_lineage

PHRASE = 4
SLICE_BYTES = 16 << 20
#: Text whose suffixes share a task.
GROUP_CHARS = 8 << 20
#: Pieces of text under one phrase from which on its suffixes get longer prefixes.
COMMON = 100_000
#: Words that are sent as numbers of 16 bits.
SHORT_CODES = 1 << 16
SPANS = "key long, first int, last int"


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in sorted or grouped ``keys``, and the end of the last one."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.append(np.flatnonzero(new), len(new))


class Pieces:
    """Pieces of the texts of a slice. Piece ``i`` is ``size[i]`` words from word ``start[i]`` on, in text ``text[i]``;
    all its suffixes of ``window`` words are filed under ``prefix[i]``."""

    def __init__(self, column: pa.Array, window: int, common: np.ndarray):
        words = words_of(texts_of(column), VISIBLE)
        self.words, self.before = word_hashes(words), words.first
        at = windows_within(words, window)
        phrases = window_hashes(self.words, PHRASE)
        prefix = phrases[at]
        for i in range(1, window - PHRASE + 1):
            prefix = np.minimum(prefix, phrases[at + i])
        if len(common):
            hot = np.isin(prefix, common)
            prefix[hot] = window_hashes(self.words, window)[at[hot]]
        text = words.owners[at]
        runs = _runs(prefix, text)
        self.start, self.size = at[runs[:-1]], np.diff(runs) + window - 1
        self.prefix, self.text = prefix[runs[:-1]], text[runs[:-1]]

    def hashes(self) -> np.ndarray:
        """A hash of the words of each piece."""
        total = np.zeros(len(self.words) + 1, np.uint64)
        places = np.arange(len(self.words), dtype=np.uint64)
        # Two sums, one of them weighed by place, tell apart pieces that hold the same words in another order.
        np.cumsum(mixed(self.words), out=total[1:])
        plain = total[self.start + self.size] - total[self.start]
        np.cumsum(mixed(self.words) * places, out=total[1:])
        placed = total[self.start + self.size] - total[self.start] - plain * self.start.astype(np.uint64)
        return mixed(mixed(placed) + plain + self.size.astype(np.uint64))


def _by_group(hashes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts hashes of one group side by side, and where groups start in it."""
    group = mixed(hashes) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    return order, _runs(group[order])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, back to back."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def repeats(words: np.ndarray, sizes: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of pieces (``sizes`` words each, back to back in ``words``) whose first ``window`` words also start in a
    piece with a smaller id: the piece, and the place in it."""
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = _spread(np.cumsum(sizes) - sizes, counts)
    node = np.zeros(len(start), np.int64)
    for depth in range(window):
        # Words and nodes have at most 32 bits, so both fit into one number.
        step = (node.astype(np.uint64) << np.uint64(32)) | words[start + depth]
        order = np.argsort(step)
        runs = _runs(step[order])
        branch = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
        inner = np.repeat(np.diff(runs) > 1, np.diff(runs))
        start, owner, node = start[order[inner]], owner[order[inner]], branch[inner]
    if not len(start):
        return owner, start
    runs = _runs(node)
    smallest = np.repeat(np.minimum.reduceat(ids[owner], runs[:-1]), np.diff(runs))
    later = ids[owner] > smallest
    owner, start = owner[later], start[later]
    return owner, start - (np.cumsum(sizes) - sizes)[owner]


def _spans(keys: np.ndarray, starts: np.ndarray, owner: np.ndarray, place: np.ndarray, window: int) -> pa.Table:
    """Words covered by suffixes of pieces, as a row for each run of neighbouring suffixes."""
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    runs = _runs(owner, place - np.arange(len(place)))
    first, last = runs[:-1], runs[1:] - 1
    owners = owner[first]
    return pa.table({"key": keys[owners], "first": pa.array(starts[owners] + place[first], pa.int32()),
                     "last": pa.array(starts[owners] + place[last] + window - 1, pa.int32())})


@dataclass(frozen=True)
class Frequent:
    """Hashes of ``phrases`` that more than ``COMMON`` pieces are filed under, and of up to ``SHORT_CODES`` frequent
    ``words``, both sorted. There are fewer such phrases than pieces by that factor."""

    phrases: np.ndarray
    words: np.ndarray

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number of 32 bits for each word hash: small for frequent words, so that their upper half, sent by itself,
        takes next to no room, and part of the hash for all others."""
        at = np.searchsorted(self.words, words)
        known = np.append(self.words, np.uint64(0))[at] == words
        hashed = words & np.uint64(0xFFFFFFFF)
        hashed += (hashed < SHORT_CODES).astype(np.uint64) * np.uint64(SHORT_CODES)
        return np.where(known & (at < len(self.words)), at.astype(np.uint64), hashed).astype(np.uint32)


def _frequent(texts: DataFrame, window: int, groups: int) -> Frequent:
    """Counts phrases and words in all texts. Which words get short codes has no bearing on the result, so words that are
    rare in a slice are not counted there."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                pieces = Pieces(batch["text"][a:b], window, np.zeros(0, np.uint64))
                phrases = np.unique(pieces.prefix[np.unique(pieces.hashes(), return_index=True)[1]], return_counts=True)
                words, times = np.unique(pieces.words, return_counts=True)
                often = times * SHORT_CODES > len(pieces.words)
                for word, (values, times) in enumerate((phrases, (words[often], times[often]))):
                    order, bounds = _by_group(values, groups)
                    parts = [order[x:y] for x, y in zip(bounds[:-1], bounds[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(mixed(values[p[:1]])[0] % np.uint64(groups)) * 2 + word for p in parts], pa.int64()),
                         pa.array([values[p].tobytes() for p in parts], pa.binary()), pa.array([times[p].tobytes() for p in parts], pa.binary())],
                        ["bucket", "hashes", "times"])

    def summed(table: pa.Table) -> pa.Table:
        hashes, times = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
                         for name, kind in (("hashes", np.uint64), ("times", np.int64)))
        values, at = np.unique(hashes, return_inverse=True)
        total = np.bincount(at, times, len(values)).astype(np.int64)
        word = table["bucket"][0].as_py() % 2 == 1
        kept = word | (total > COMMON)
        return pa.table({"word": np.full(kept.sum(), word), "hash": values[kept].view(np.int64), "n": total[kept]})

    found = cut_lineage(texts.select("text").mapInArrow(counts, "bucket long, hashes binary, times binary")
                        .groupBy("bucket").applyInArrow(summed, "word boolean, hash long, n long"))
    chosen = found.filter("not word"), found.filter("word").orderBy(F.desc("n")).limit(SHORT_CODES)
    return Frequent(*(np.sort(np.array([row.hash for row in rows.select("hash").collect()], np.int64).view(np.uint64)) for rows in chosen))


def later_copies(texts: DataFrame, window: int) -> DataFrame:
    """Words of ``texts`` (``key``, ``doc_id``, ``text``) that stand in a passage of ``window`` words or more which also
    starts in a document with a smaller id, as rows of ``key``, ``first`` and ``last`` word. Rows may overlap."""
    chars = texts.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    groups = 1 + chars // GROUP_CHARS
    frequent = _frequent(texts, window, 1 + groups // 8)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                yield from _filed(batch.slice(a, b - a), window, frequent, groups)

    def subtree(table: pa.Table) -> pa.Table:
        low, high, sizes, starts, ids, keys = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
                                           for name, kind in _PACKED.items())
        settled = sizes < 0
        done = pa.table({"key": keys[settled], "first": starts[settled], "last": starts[settled] - sizes[settled] - 1})
        sizes, starts, ids, keys = sizes[~settled].astype(np.int64), starts[~settled], ids[~settled], keys[~settled]
        return pa.concat_tables([_spans(keys, starts, *repeats(high.astype(np.uint32) << 16 | low, sizes, ids, window), window), done.cast(pa.schema(
            [("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))])

    packed = texts.mapInArrow(split, "bucket long, " + ", ".join(f"{name} binary" for name in _PACKED))
    return packed.groupBy("bucket").applyInArrow(subtree, SPANS)


#: Columns of packed pieces. A piece with a size below 0 is known to stand in an earlier document; it has no words.
#: Words are cut into the lower and the upper half of their code.
_PACKED = {"low": np.uint16, "high": np.uint16, "sizes": np.int32, "starts": np.int32, "ids": np.int64, "keys": np.int64}


def _filed(batch: pa.RecordBatch, window: int, frequent: Frequent, groups: int) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(batch["text"], window, frequent.phrases)
    codes = frequent.codes(pieces.words)
    ids, keys = batch["doc_id"].to_numpy()[pieces.text], batch["key"].to_numpy()[pieces.text]
    # Of equal pieces, only those of the document with the smallest id need a look at other slices.
    hashes = pieces.hashes()
    order = np.lexsort((ids, hashes))
    runs = _runs(hashes[order])
    smallest = np.empty(len(ids), np.int64)
    smallest[order] = np.repeat(ids[order][runs[:-1]], np.diff(runs)) if len(ids) else 0
    sizes = np.where(ids > smallest, -pieces.size, pieces.size)
    starts = pieces.start - pieces.before[pieces.text]
    # The others only pass through a group on their way back to their document, so any will do.
    prefix = np.where(sizes > 0, pieces.prefix, keys.view(np.uint64))
    order, bounds = _by_group(prefix, groups)
    rows = {"bucket": [], **{name: [] for name in _PACKED}}
    for x, y in zip(bounds[:-1], bounds[1:]):
        at = order[x:y]
        sent = at[sizes[at] > 0]
        rows["bucket"].append(int(mixed(prefix[at[:1]])[0] % np.uint64(groups)))
        words = codes[_spread(pieces.start[sent], sizes[sent])]
        rows["low"].append(words.astype(np.uint16).tobytes())
        rows["high"].append((words >> 16).astype(np.uint16).tobytes())
        for name, values in (("sizes", sizes), ("starts", starts), ("ids", ids), ("keys", keys)):
            rows[name].append(values[at].astype(_PACKED[name]).tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(rows["bucket"], pa.int64()), *(pa.array(rows[name], pa.binary()) for name in _PACKED)], list(rows))


def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    words = words_of(texts_of(text), VISIBLE)
    cover = np.zeros(len(words) + 1, np.int64)
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat, before = spans.flatten(), np.repeat(words.first[:-1], lengths)
    np.add.at(cover, before + flat.field("first").to_numpy(zero_copy_only=False), 1)
    np.add.at(cover, before + flat.field("last").to_numpy(zero_copy_only=False) + 1, -1)
    kept = np.cumsum(cover[:-1]) == 0
    of_text = np.append(0, np.cumsum(words.totals(kept)))
    values = words.values.filter(pa.array(kept)).cast(pa.string())
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), values), " ")
    return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), pa.array(words.counts - words.totals(kept), pa.int64()),
                                       joined], ["n_words", "n_removed", "text"])


def _cleaned(text: Column, spans: Column) -> Column:
    def cleaned(text: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [_without(text[a:b], spans[a:b]) for a, b in slices(text)]
        return pa.concat_arrays(parts) if parts else pa.array([], result_type)

    result_type = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    return F.arrow_udf(cleaned, StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                                            StructField("text", StringType())]))(text, spans)


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Each document without the passages of ``window`` words or more that also start in one with a smaller id:
    ``doc_id``, ``n_words``, ``n_removed`` (words) and ``text``, the words kept, joined by single spaces.

    Words are runs without white space, taken as they are. Passages are judged on the whole input, not on what is left
    of it. A null text has no words. A document without an id is compared with none and keeps all words; rows that
    share an id do not take passages from each other. Other columns are ignored. Words are told apart by hashes of 32
    bits, so two passages that differ in one word are taken for equal once in four billion cases.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts = keyed.filter("doc_id is not null and text is not null").select("key", F.col("doc_id").cast("long"), "text")
    # Rows that repeat id and text find the same passages twice.
    spans = cut_lineage(later_copies(texts, window).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    joined = keyed.join(spans, "key", "left").select("doc_id", _cleaned(F.col("text"), F.col("spans")).alias("d"))
    return joined.select("doc_id", "d.n_words", "d.n_removed", "d.text")
