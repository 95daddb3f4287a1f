"""Quality rules as weak supervision: rules vote on each document, and the votes are weighed by how reliable
each rule turns out to be.

A rule looks at one measure of a text and votes for "good", votes for "bad" or abstains. Nobody knows the
true quality, so expectation-maximisation estimates it together with each rule's accuracy, the share of its
votes that are right. A document is kept if its posterior probability of being good is at least one half.
A few base limits stand outside the vote: documents that fail them always go.

The fit needs only how many documents share each combination of votes. There are at most 3 to the power of
the number of rules of those, however many documents there are, so the counts fit into the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlens.llm.text_arrays import (VISIBLE, lines_of, mixed, slices, texts_of, window_hashes, windows_within,
                                       words_of)
from fraudlens.session import cut_lineage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_upper",
            "n_letters", "n_distinct", "n_plain")

BAD, ABSTAIN, GOOD = -1, 0, 1


def _chars(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in chars])


_SYMBOL, _MARK = _chars(SYMBOLS), _chars("!?")
_UPPER = _chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _chars("abcdefghijklmnopqrstuvwxyz")
_STOP = _chars(".,;:")
_ODD = VISIBLE & ~_LETTER & ~_chars("0123456789") & (np.arange(256) < 128)


def _measured(column: pa.Array) -> list[np.ndarray]:
    texts = texts_of(column)
    words, lines = words_of(texts, VISIBLE), lines_of(texts)
    codes, distinct = words.codes()
    owners = words.owners

    at = windows_within(words, REPEAT_WINDOW)
    windows = window_hashes(codes, REPEAT_WINDOW)[at] ^ mixed(owners[at].astype(np.uint64))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for i in range(REPEAT_WINDOW):
        repeated[at[times[which] > 1] + i] = True

    with_word = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(VISIBLE[texts.data], out=with_word[1:])
    full = with_word[lines.ends] > with_word[lines.starts]
    line_codes, _ = lines.codes()
    line_owners = lines.owners[full]
    kinds = np.unique(line_owners * (len(line_codes) + 1) + line_codes[full]) // (len(line_codes) + 1)
    n_lines = lines.totals(full)
    kinds_of_words = np.unique(owners * (len(distinct) + 1) + codes) // (len(distinct) + 1)

    odd = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(_ODD[texts.data], out=odd[1:])
    plain = odd[words.ends] - odd[words.starts] == _STOP[texts.data[words.ends - 1]]

    return [words.counts, texts.totals(VISIBLE[texts.data] & ((texts.data & 0xC0) != 0x80)),
            texts.totals(_SYMBOL[texts.data]), n_lines - np.bincount(kinds, minlength=len(texts)),
            words.totals(repeated), n_lines, texts.totals(_MARK[texts.data]), texts.totals(_UPPER[texts.data]),
            texts.totals(_LETTER[texts.data]), np.bincount(kinds_of_words, minlength=len(texts)), words.totals(plain)]


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """Counts over the whole text. Words are runs without white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words inside a window of five words that the text holds
    more than once, ``n_plain`` the words of letters and digits with at most one full stop, comma, colon or
    semicolon after them. A null text counts as empty."""
    parts = [_measured(text[a:b]) for a, b in slices(text)]
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


@dataclass(frozen=True)
class Rule:
    """Compares ``part`` per ``whole`` with limits. Abstains between them, and where ``whole`` is under
    ``least``. A limit left out means that the rule never gives that vote."""

    name: str
    part: str
    whole: str
    bad_from: float | None = None
    bad_to: float | None = None
    good_from: float | None = None
    least: int = 1

    def vote(self, m: Column) -> Column:
        share = m[self.part] / m[self.whole]
        vote = F.when(m[self.whole] < self.least, ABSTAIN)
        if self.bad_from is not None:
            vote = vote.when(share >= self.bad_from, BAD)
        if self.bad_to is not None:
            vote = vote.when(share <= self.bad_to, BAD)
        if self.good_from is not None:
            vote = vote.when(share >= self.good_from, GOOD)
        return vote.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols", "n_words", bad_from=0.1),
    Rule("exclamations", "n_marks", "n_words", bad_from=0.3),
    Rule("capitals", "n_upper", "n_letters", bad_from=0.4, least=20),
    Rule("repeated windows", "n_repeat_words", "n_words", bad_from=0.15, least=50),
    Rule("repeated lines", "n_dup_lines", "n_lines", bad_from=0.4, least=5),
    Rule("distinct words", "n_distinct", "n_words", bad_to=0.1, least=50),
    Rule("plain words", "n_plain", "n_words", bad_to=0.75, good_from=0.9),
)


@dataclass(frozen=True)
class VoteModel:
    """``prior``: share of good documents. ``accuracy``: share of right votes of each rule."""

    prior: float
    accuracy: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Log odds of "good" without votes, and what a vote of each rule adds to them or takes away."""
        return float(np.log(self.prior / (1 - self.prior))), np.log(self.accuracy / (1 - self.accuracy))


#: Votes, right and wrong, and documents, good and bad, that count as seen before the first document.
ASSUMED_VOTES, ASSUMED_DOCUMENTS = (16.0, 4.0), (8.0, 2.0)


def fit_votes(votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> VoteModel:
    """Expectation-maximisation over distinct vote combinations (rows of ``votes``) and their ``counts``.

    No pass lowers the posterior likelihood, and the fit ends when the prior and all accuracies stand still.
    Without documents, the assumptions are returned.
    """
    right, wrong = ASSUMED_VOTES
    model = VoteModel(ASSUMED_DOCUMENTS[0] / sum(ASSUMED_DOCUMENTS), np.full(votes.shape[1], right / (right + wrong)))
    while True:
        start, weights = model.log_odds()
        good = 1 / (1 + np.exp(-(start + votes @ weights)))
        hits = ((votes == GOOD) * (good * counts)[:, None] + (votes == BAD) * ((1 - good) * counts)[:, None]).sum(0)
        cast = ((votes != ABSTAIN) * counts[:, None]).sum(0)
        new = VoteModel(float((good @ counts + ASSUMED_DOCUMENTS[0]) / (counts.sum() + sum(ASSUMED_DOCUMENTS))),
                        (hits + right) / (cast + right + wrong))
        if abs(new.prior - model.prior) < tolerance and np.abs(new.accuracy - model.accuracy).max() < tolerance:
            return new
        model = new


def votes_of(measured: Column) -> list[Column]:
    return [rule.vote(measured) for rule in RULES]


def fit(documents: DataFrame, measured: Column) -> VoteModel:
    """Fits the rules' accuracies on all documents within the base limits."""
    names = [f"vote{i}" for i in range(len(RULES))]
    patterns = (documents.filter(~base_failed(measured)).select(*[v.alias(n) for v, n in zip(votes_of(measured), names)])
                .groupBy(names).count().collect())
    votes = np.array([row[:-1] for row in patterns], int).reshape(-1, len(RULES))
    return fit_votes(votes, np.array([row[-1] for row in patterns], float))


def base_failed(m: Column) -> Column:
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def good_probability(measured: Column, model: VoteModel) -> Column:
    start, weights = model.log_odds()
    odds = F.lit(start)
    for vote, weight in zip(votes_of(measured), weights.tolist()):
        odds = odds + vote * weight
    return 1 / (1 + F.exp(-odds))


def judge(documents: DataFrame) -> DataFrame:
    """One row per document: its ``doc_id``, the counts of its text, ``base_failed``, ``kept`` and
    ``good_probability``.

    Repeated rows and null ids each get a row of their own; a null or empty text has no words, so it fails the
    base limits. Other columns are ignored.
    """
    counted = cut_lineage(documents.select("doc_id", measures("text").alias("m")))
    m = F.col("m")
    probability = good_probability(m, fit(counted, m))
    return counted.select("doc_id", *[m[c].alias(c) for c in MEASURES[:5]], base_failed(m).alias("base_failed"),
                          (~base_failed(m) & (probability >= 0.5)).alias("kept"), probability.alias("good_probability"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    The measures alone are written out for the fit. The filter measures each text again, which is cheaper than to write
    out the texts or to shuffle them for a join with the verdicts.
    """
    m = measures("text")
    model = fit(cut_lineage(documents.select(m.alias("m"))), F.col("m"))
    return documents.filter(~base_failed(m) & (good_probability(m, model) >= 0.5))
