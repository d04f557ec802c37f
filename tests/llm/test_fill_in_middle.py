"""Infilling against a plain version of it. The documents are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from arenaflow.llm.fill_in_middle import RankIndex, fill_in_middle, restored_text


def _plain(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_version_and_restores_every_text(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["\n", "ä", "word ", "<", "P>", "<S", "\r"]) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", "x", "x\n", "a<M>b\nc", "line\n" * 100_000, "y" * 1_000_000, "𝒳é\n" * 3]
    rows = [(i, t, 1, "f") for i, t in enumerate(texts)] + [(None, "a\nb\nc", 1, "f"), (3, texts[3], 1, "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int, form string")
    key = lambda r: (r[0] is None, r[0] or 0)
    for percent, suffix_first in ((100, 50), (60, 10)):
        made = fill_in_middle(docs, percent=percent, suffix_first=suffix_first).withColumn("back", restored_text(F.col("output"), F.col("form")))
        got = sorted((tuple(r) for r in made.collect()), key=key)
        want = sorted((_plain(i, t, percent, suffix_first) + (t or "",) for i, t, *_ in rows), key=key)
        assert got == want
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_index_is_exact_and_its_error_bounded():
    rng = np.random.default_rng(4)
    for steps in (rng.integers(0, 300, 5000), np.zeros(100, int), np.array([10**9, 1, 1, 10**9]), np.where(rng.random(3000) < 0.01, 10**6, 5)):
        places = np.cumsum(np.concatenate([[0], steps]))
        index = RankIndex(places, error=500)
        ranks = rng.permutation(len(places))
        assert (index.at(ranks) == places[ranks]).all()
        assert np.abs(index.residual).max() <= 501
    assert len(RankIndex(np.arange(0, 10**6, 50)).first) == 1
