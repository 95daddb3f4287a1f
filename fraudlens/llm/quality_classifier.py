"""A quality classifier learned from good examples only.

There are trusted good documents, and a mass of web text that holds good and bad documents without saying
which. Positive-unlabelled learning needs no bad examples: the risk on bad documents is the risk on all
unlabelled text minus the part that good documents make up, which the class prior gives. That difference
cannot be negative in truth, so the training stops it from falling below zero ("non-negative risk").

Texts are described by how characters of different kinds follow each other and by how much they repeat, so
the classifier needs no language or vocabulary. Every whole text is described once, in the tasks. The means and
deviations of these descriptions and the class prior come from all documents that are not held out; the weights
of the linear model are fitted in the driver on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType

from fraudlens.llm.text_arrays import VISIBLE, lines_of, slices, texts_of, words_of
from fraudlens.session import cut_lineage

#: Most rows of each kind, good and unlabelled, that the weights are fitted on (on average, as rows are drawn by hash).
SAMPLE_ROWS = 10_000

#: Kinds of characters, as ranges of bytes. Kind 0 is for all other ASCII characters.
_KINDS = ("az", "AZ", "09", "  ", "\n\n", "..,,;;::", "!!??", "''\"\"()--", "##**$$%%&&||<<>>", "\x80\xc2", "\xc3\xff")
_KIND = np.zeros(256, np.int64)
for _i, _ranges in enumerate(_KINDS, 1):
    for _a, _b in zip(_ranges[::2], _ranges[1::2]):
        _KIND[ord(_a) : ord(_b) + 1] = _i
_N = len(_KINDS) + 1
N_FEATURES = _N * _N + 4
#: Sums over all documents are taken in whole multiples of one by this, so that they do not depend on the order of rows.
_UNITS = 1 << 20


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of character pairs, then the shares of repeated words,
    repeated pairs of words and repeated lines, and the logarithm of the number of words."""
    return np.concatenate([np.zeros((0, N_FEATURES), np.float32), *(_features(column[a:b]) for a, b in slices(column))])


def _features(column: pa.Array) -> np.ndarray:
    texts = texts_of(column)
    n, sizes = len(texts), np.diff(texts.offsets)
    kinds, owners = _KIND[texts.data], np.repeat(np.arange(n), sizes)
    inner = owners[1:] == owners[:-1]
    pairs = (owners[:-1] * _N + kinds[:-1]) * _N + kinds[1:]
    counts = np.bincount(pairs[inner], minlength=n * _N * _N).reshape(n, -1)

    words, lines = words_of(texts, VISIBLE), lines_of(texts)
    codes, distinct = words.codes()
    of_word, k = words.owners, len(distinct) + 1
    second = (of_word[1:] == of_word[:-1]).nonzero()[0]
    repeated = [(words.counts, of_word * k + codes),
                (np.maximum(words.counts - 1, 0), (of_word[second] * k + codes[second]) * k + codes[second + 1]),
                (lines.counts, lines.owners * (len(lines) + 1) + lines.codes()[0])]
    # Keys of word pairs may wrap around at 64 bits, so the owner is read from the place of the first of equal keys.
    shares = []
    for (total, keys), owner in zip(repeated, (of_word, of_word[second], lines.owners)):
        kinds_of = np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=n)
        shares.append((total - kinds_of) / np.maximum(total, 1))
    return np.column_stack([np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None]), *shares, np.log1p(words.counts)]).astype(np.float32)


@dataclass(frozen=True)
class Classifier:
    """``prior`` is the estimated share of good documents in unlabelled text."""

    prior: float
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5) @ self.weights + self.bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(x))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _descend(gradient, n: int, steps: int = 600, rate: float = 0.03) -> np.ndarray:
    """Adam, with a step that shrinks to nothing at the end."""
    w, m, v = np.zeros(n), np.zeros(n), np.zeros(n)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


#: Shares of the good documents that the cuts for the prior leave below them.
_BELOW = np.linspace(0, 0.5, 101)


def estimate_prior(good: np.ndarray, cuts: np.ndarray, unlabelled_above: np.ndarray) -> float:
    """Share of good documents in unlabelled text, from scores that rank good documents high.

    Above any cut, unlabelled text holds at least the prior times the share of good documents there. So each
    cut bounds the prior from above, and the tightest bound is taken, over cuts that keep half of the good ones.
    """
    good_above = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    return float(np.clip((unlabelled_above / good_above).min(), 0.01, 0.99))


def held_out(doc_id: Column) -> Column:
    """Marks a fifth of all documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``x``, the features of the text as 32-bit floats, of every document. Written out, as
    training and scoring read it several times."""
    described = F.arrow_udf(lambda text: pa.array([x.tobytes() for x in features(text)], pa.binary()), BinaryType())
    return cut_lineage(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), described("text").alias("x")))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, N_FEATURES).astype(np.float64)


def _sample(described: DataFrame, at_most: int) -> np.ndarray:
    """Features of about ``at_most`` distinct rows, the same ones in every run."""
    share = at_most / max(at_most, described.count())
    place = F.pmod(F.xxhash64("doc_id", "x", F.lit("sample")), F.lit(1 << 20))
    found = described.filter(place < round(share * (1 << 20))).select("doc_id", "x").distinct().orderBy("doc_id", "x").select("x")
    return _matrix(found.toArrow()["x"])


def _moments(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each feature over all rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, N_FEATURES), np.int64)
        for batch in batches:
            x = _matrix(batch["x"])
            total += np.rint(np.stack([x, x * x]) * _UNITS).astype(np.int64).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(N_FEATURES)), pa.array(total[0]), pa.array(total[1])], ["i", "x", "xx"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(28, 0)")).cast("double").alias(name)
    rows = described.select("x").mapInArrow(sums, "i long, x long, xx long").groupBy("i").agg(exact("x"), exact("xx")).orderBy("i").collect()
    x, xx = np.array([(r.x, r.xx) for r in rows]).T / _UNITS / described.count()
    return x, np.sqrt(np.maximum(xx - x * x, 0))


def _share_above(described: DataFrame, model: Classifier, cuts: np.ndarray) -> np.ndarray:
    """The share of all rows that score at least as high as each of the rising ``cuts``."""
    reached = F.arrow_udf(lambda x: pa.array(np.searchsorted(cuts, model.margin(_matrix(x)), "right").astype(np.int32)), IntegerType())
    counts = np.zeros(len(cuts) + 1)
    for row in described.select(reached("x").alias("cuts")).groupBy("cuts").count().collect():
        counts[row.cuts] = row["count"]
    return counts[::-1].cumsum()[::-1][1:] / counts.sum()


def train(described: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, penalty: float = 1e-4) -> Classifier:
    """Learns from documents (see ``describe``) that are not held out: good ones are those that ``labels`` marks with
    quality 1, and the unlabelled text is all of them, whatever their label. Without either, every text scores one half.
    Repeated rows count each for the prior, means and deviations, and once in the sample."""
    learned = described.filter("NOT held_out")
    trusted = labels.filter("quality = 1").select("doc_id").distinct()
    good, unlabelled = _sample(learned.join(trusted, "doc_id", "left_semi"), sample_rows), _sample(learned, sample_rows)
    if not len(good) or not len(unlabelled):
        return Classifier(0.5, np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    mean, deviation = _moments(learned)
    scale = deviation + 1e-3
    p, u = (np.column_stack([np.clip((x - mean) / scale, -5, 5), np.ones(len(x))]) for x in (good, unlabelled))

    def apart(w: np.ndarray) -> np.ndarray:
        return (_sigmoid(p @ w) - 1) @ p / len(p) + _sigmoid(u @ w) @ u / len(u) + 2 * penalty * w

    first = _descend(apart, N_FEATURES + 1, steps=300)
    ranking = Classifier(0.5, mean, scale, first[:-1], float(first[-1]))
    scores = ranking.margin(good)
    cuts = np.quantile(scores, _BELOW)
    prior = estimate_prior(scores, cuts, _share_above(learned, ranking, cuts))

    def risk(w: np.ndarray) -> np.ndarray:
        at_p, at_u = p @ w, u @ w
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        of_bad = _sigmoid(at_u) @ u / len(u) - prior * (_sigmoid(at_p) @ p) / len(p)
        if bad_risk < 0:  # the model has begun to fit noise: step back instead of on
            return -of_bad
        return prior * ((_sigmoid(at_p) - 1) @ p) / len(p) + of_bad + 2 * penalty * w

    w = _descend(risk, N_FEATURES + 1)
    return Classifier(prior, mean, scale, w[:-1], float(w[-1]))


def score_documents(described: DataFrame, classifier: Classifier, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from ``threshold``
    on) of every document (see ``describe``). Only the text decides the score; a null text counts as empty, a
    document without an id is not held out, and repeated rows are scored each."""
    score = F.arrow_udf(lambda x: pa.array(classifier.score(_matrix(x)), pa.float64()), DoubleType())
    scored = described.select("doc_id", "held_out", score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
