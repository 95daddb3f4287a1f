"""Ranked search by terms: the best documents for each query, by impact lists and the best position algorithm.

The impact of a term in a document grows with its occurrences, falls with the length of the text, and weighs more the
fewer documents have the term. A document scores the sum of the impacts of the query's terms.

The index is cut into segments of neighbouring documents, each searched by itself. For each term of a query, a segment
gives its documents by falling impact. The search reads these lists from the top, all to the same depth. Each document
that turns up in one list is looked up in all others, which gives its score and its position in each. So positions
below the depth read become known too. The best position of a list is the last one before which none is unknown. A
document not seen yet stands below all best positions, so the impacts there add up to the most it can score. Once that
is strictly less than the score of the last place, the search ends; at equal scores the smaller id would still win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.text_arrays import ALPHANUMERIC, slices, texts_of, word_hashes, words_of
from fraudlens.session import cut_lineage

SEGMENT_BYTES = 8 << 20
#: Terms of queries that are searched for at once. Each pass over the index takes as many.
QUERY_TERMS = 1 << 20
#: Positions read first in each list; each next round reads up to twice as deep.
_DEPTH = 64
SCALE = 1_000_000_000


def build_index(documents: DataFrame, folder: str) -> DataFrame:
    """Writes the index of ``documents`` (``doc_id``, ``text``) to ``folder`` and returns it, a row for each segment.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z counts as a-z. ``terms`` are sorted hashes of 64
    bits, and ``ends[i]`` is where the postings of term ``i`` end in ``places`` (numbers of documents in the segment,
    ascending) and ``times``. Documents without an id or without terms are left out.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SEGMENT_BYTES):
                words = words_of(texts_of(batch["text"][a:b]).lower(), ALPHANUMERIC)
                codes, distinct = np.unique(word_hashes(words), return_inverse=True)[::-1]
                postings, times = np.unique(codes << 32 | words.owners, return_counts=True)
                ends = np.searchsorted(postings, np.arange(1, len(distinct) + 1) << 32)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": [batch["doc_id"][a:b].to_numpy(zero_copy_only=False).astype(np.int64).tobytes()],
                    "lengths": [words.counts.tobytes()], "terms": [distinct.tobytes()], "ends": [ends.tobytes()],
                    "places": [(postings & 0xFFFFFFFF).astype(np.int32).tobytes()], "times": [times.astype(np.int32).tobytes()],
                    "n_documents": [int((words.counts > 0).sum())], "n_terms": [len(words)]})

    columns = [f"{name} binary" for name in ("doc_ids", "lengths", "terms", "ends", "places", "times")]
    (documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
     .mapInArrow(segments, ", ".join(columns) + ", n_documents long, n_terms long").write.parquet(folder))
    return documents.sparkSession.read.parquet(folder)


def _queries(items: DataFrame) -> DataFrame:
    """``item_id`` and the sorted distinct ``terms`` of each item, as hashes. Rows that share an id are one item."""
    def terms(text: pa.Array) -> pa.Array:
        words = words_of(texts_of(text).lower(), ALPHANUMERIC)
        return pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(word_hashes(words).view(np.int64)))

    found = items.select("item_id", F.explode(F.arrow_udf(terms, "array<long>")("text")).alias("term")).distinct()
    return found.groupBy("item_id").agg(F.array_sort(F.collect_list("term")).alias("terms"))


class Postings:
    """A term's documents in a segment, by place in ``places`` and by falling impact in ``order``."""

    def __init__(self, places: np.ndarray, impacts: np.ndarray):
        self.places, self.impacts = places, impacts
        self.order = np.argsort(-impacts, kind="stable")
        self.position = np.empty(len(places), np.int64)
        self.position[self.order] = np.arange(len(places))

    def look_up(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impact and position of the documents at ``places``; those without the term have the impact 0."""
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        there = self.places[at] == places
        return np.where(there, self.impacts[at], 0), self.position[at[there]]


def best_in_segment(lists: list[Postings], ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``count`` best documents of a segment, equal scores by smaller id."""
    seen = [np.zeros(len(x.places) + 1, bool) for x in lists]
    best = [0] * len(lists)
    known = np.zeros(len(ids), bool)
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    done, depth = 0, _DEPTH
    while True:
        new = np.unique(np.concatenate([np.zeros(0, np.int64), *(x.places[x.order[done:depth]] for x in lists)]))
        new = new[~known[new]]
        known[new] = True
        score = np.zeros(len(new), np.int64)
        for postings, marks in zip(lists, seen):
            impacts, positions = postings.look_up(new)
            score += impacts
            marks[positions] = True
        places, scores = np.append(places, new), np.append(scores, score)
        kept = np.lexsort((ids[places], -scores))[:count]
        places, scores = places[kept], scores[kept]
        # The first unseen position of each list; the mark after its end stays unset.
        best = [b + int(np.argmin(marks[b:])) for b, marks in zip(best, seen)]
        most = sum(int(x.impacts[x.order[b]]) for b, x in zip(best, lists) if b < len(x.places))
        if most == 0 or len(scores) == count and most < scores[-1]:
            return places[scores > 0], scores[scores > 0]
        done, depth = depth, 2 * depth


def _array(row: dict, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def _document_counts(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each of the ``wanted`` terms (sorted) occurs."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, ends = _array(row, "terms", np.uint64), _array(row, "ends", np.int64)
                _, here, at = np.intersect1d(terms, wanted, assume_unique=True, return_indices=True)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(np.diff(ends, prepend=0)[here])], ["at", "n"])

    found = np.zeros(len(wanted), np.int64)
    for row in index.select("terms", "ends").mapInArrow(counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        found[row["at"]] = row["n"]
    return found


def _impacts(weight: int, times: np.ndarray, length_parts: np.ndarray) -> np.ndarray:
    return weight * (SCALE * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * length_parts))


def best_documents(index: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents for each item (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``. Equal scores rank by smaller id. Documents that share no term with an item are never among them.

    Rows of ``items`` that share an id are one item with all their terms; a null id is an item too. Items without
    terms, null ones too, have no documents. An id that the index holds twice may rank twice, each by its own text.
    """
    spark = index.sparkSession
    total = index.agg(F.sum("n_documents").alias("n"), F.sum("n_terms").alias("terms")).first()
    result = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    queries = cut_lineage(_queries(items))
    parts = 1 + (queries.agg(F.sum(F.size("terms")).alias("n")).first().n or 0) // QUERY_TERMS
    found = spark.createDataFrame([], result)
    for part in range(parts if total.terms else 0):
        block = queries.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(parts)) == part).collect()
        found = found.union(_searched(index, block, total.n, total.terms, count, result))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def _searched(index: DataFrame, block: list, n: int, n_terms: int, count: int, result: str) -> DataFrame:
    """The best documents of each segment for the items of ``block``."""
    names = [row.item_id for row in block]
    hashes = [np.array(row.terms, np.int64).view(np.uint64) for row in block]
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * _document_counts(index, wanted) + 1))).astype(np.int64)
    terms = [np.searchsorted(wanted, h) for h in hashes]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = _array(row, "doc_ids", np.int64), _array(row, "lengths", np.int64)
                ends, places, times = _array(row, "ends", np.int64), _array(row, "places", np.int32), _array(row, "times", np.int32)
                parts = 100 - 50 + 50 * lengths * n // n_terms
                _, here, at = np.intersect1d(_array(row, "terms", np.uint64), wanted, assume_unique=True, return_indices=True)
                lists = {}
                for i, term in zip(here.tolist(), at.tolist()):
                    held = slice(ends[i - 1] if i else 0, ends[i])
                    lists[term] = Postings(places[held].astype(np.int64), _impacts(weights[term], times[held], parts[places[held]]))
                for number, of_item in enumerate(terms):
                    found, scores = best_in_segment([lists[t] for t in of_item.tolist() if t in lists], ids, count)
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number)), pa.array(ids[found]), pa.array(scores)],
                                                         ["number", "doc_id", "score"])

    spark = index.sparkSession
    numbered = spark.createDataFrame(list(enumerate(names)), f"number long, {result.split(',')[0]}")
    found = index.select("doc_ids", "lengths", "terms", "ends", "places", "times").mapInArrow(search, "number long, doc_id long, score long")
    return found.join(numbered, "number").select("item_id", "doc_id", "score")
