"""Source divergence against a plain version in whole numbers. The documents are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from arenaflow.llm.source_divergence import compare_sources


def _plain(rows, least_docs, most_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        groups = {s: c for (owner, s), c in counts.items() if owner == lang}
        p, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            far = lambda t, q: (p[s][t] - q[t]) ** 2 // q[t]
            pairs = [(-sum(far(t, p[o]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-far(t, whole), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


def test_equals_a_plain_version(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("Ab", "é", "xY", "ß", "q") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(90):
        text = " ".join(words[min(int(rng.paretovariate(0.6)), len(words)) - 1] + rng.choice(["", "!", "7", "\x7f"]) for _ in range(rng.randrange(120)))
        rows.append((i, text, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "S3", None, ""]), 1, "v"))
    rows += [(200, None, "en", "no text", 1, "v"), (201, "12 ...", "de", "s1", 1, "v"), (202, "", "de", "s2", 1, "v"), (203, "only here", "it", "s1", 1, "v")]
    rows += [rows[0], rows[0], (204, "ab " * 200_000, "en", "s1", 1, "v"), (205, "Z" * 500_000, "en", "s1", 1, "v")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n int, value string")
    for least_docs, most_terms in ((3, 200), (1, 5)):
        got = compare_sources(docs, least_docs, most_terms).select("lang", "source", "part", "item", "value", "rank")
        assert sorted(tuple(r) for r in got.collect()) == _plain(rows, least_docs, most_terms)
    assert compare_sources(docs.limit(0)).count() == 0
