"""Exact AUC, look-alike alerts and streamed scores against brute force or the batch job."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from conftest import data_dir
from fraudlens.operators import metrics, similarity


def test_auc_equals_pair_count(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9, rnd.random()]), rnd.random() < 0.3) for _ in range(400)]
    df = spark.createDataFrame(rows, "p double, pos boolean")
    got = metrics.auc_roc(df, "p", F.col("pos"), bins=8).first()
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert got.auc_roc == pytest.approx(pairs / (len(pos) * len(neg)))


def _vectors(rows):
    htf = HashingTF(numFeatures=1 << 18)
    out = {}
    for i, t in rows:
        low = t.lower()
        words = [] if low and not re.sub(r"[ \t\n\x0b\f\r]", "", low) else \
            re.split(r"[ \t\n\x0b\f\r]", re.sub(r"[ \t\n\x0b\f\r]+\Z", "", low))
        v = {}
        for w in words:
            b = htf.indexOf(w)
            v[b] = v.get(b, 0) + 1
        out[i] = v
    n = len(rows)
    df = {}
    for v in out.values():
        for b in v:
            df[b] = df.get(b, 0) + 1
    return {i: {b: c * math.log((n + 1) / (df[b] + 1)) for b, c in v.items()} for i, v in out.items()}


def test_lookalikes_equal_brute_force(spark):
    # Made-up fraud-like texts and near copies.
    base = ["your account will be blocked verify cnic now", "you won a prize call now to claim",
            "send money back wrong transfer please", "meeting at five see you"]
    rnd = random.Random(9)
    rows = []
    for i in range(1, 90):
        w = rnd.choice(base).split()
        if rnd.random() < 0.5:
            w[rnd.randrange(len(w))] = rnd.choice(["kal", "abhi", "jaldi", "today"])
        rows.append((i, " ".join(w)))
    docs = spark.createDataFrame(rows, "id long, body string")
    probes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    cands = spark.createDataFrame([(i,) for i in range(1, 60)], "id long")
    got = {r.id: (r.probe_id, r.cosine) for r in similarity.lookalikes(docs, probes, cands, 0.8).collect()}
    vec = _vectors(rows)
    norm = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vec.items()}
    want = {}
    for i in range(4, 60):
        best = None
        for p in (1, 2, 3):
            if norm[i] == 0 or norm[p] == 0:
                continue
            c = sum(vec[p][b] * vec[i].get(b, 0.0) for b in vec[p]) / (norm[p] * norm[i])
            if c >= 0.8 - 1e-12 and (best is None or c > best[1] + 1e-12):
                best = (p, c)
        if best:
            want[i] = best
    assert got.keys() == want.keys()
    for i in want:
        assert got[i][0] == want[i][0] and got[i][1] == pytest.approx(want[i][1])
