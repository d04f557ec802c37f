"""Each corpus operation against a plain version of itself, on a few documents with odd rows among them.

The documents are made up for these tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from arenaflow.llm import (
    decontamination, gru, language_id, language_model, mixing, near_duplicates, repeated_lines, repeated_passages, token_files, top_k, warc_bundles,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, rank int"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = {"en": "the of and to in that river stone light".split(), "fr": "le de et que dans où été pierre lumière".split()}
    rows = []
    for i in range(60):
        lang = "fr" if i % 3 else "en"
        text = "\n".join(" ".join(rng.choice(words[lang]) + str(rng.randrange(9)) * (k % 4 == 0) for k in range(14)) for _ in range(9))
        rows.append((i, text, lang, f"s{i % 4}" if i % 5 else None, i))
    copy = rows[7][1]
    rows += [(70, copy, "en", "s1", 1), (71, copy + " more", "en", "s1", 1), (72, rows[9][1] + "\n" + copy, None, "s2", None)]
    rows += [(80, None, None, None, None), (81, "", "en", "s1", 0), (82, " \t\n ", "en", "s1", 0), (83, "one", "en", "s1", 0), (84, "12 !", "en", "s3", 0)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).cache()


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _linked(texts: dict) -> tuple[dict, dict]:
    """Each document's shingles, and the smallest document it is linked with, by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    top = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    return sets, top


def test_near_duplicates_are_the_linked_documents(docs):
    sets, top = _linked({i: t for i, t, *_ in _rows()})
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == len(_rows())
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), top[r.doc_id], top[r.doc_id] == r.doc_id) for r in found)


def test_copies_are_found_among_many_documents_of_one_template(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(200)]
    texts = {0: " ".join(template)}
    for variant in range(25):
        own = [f"v{rng.randrange(10**6)}" if rng.random() < 0.06 else w for w in template]
        for copy in range(3):
            edited = own.copy()
            edited[rng.randrange(200)] = f"c{copy}"
            texts[len(texts)] = " ".join(edited[:200 - 10 * copy])
    sets, top = _linked(texts)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert len(set(top.values())) > 10 and {r.doc_id: r.component_id for r in found} == top


def test_words_of_earlier_passages_are_removed(docs):
    texts = {i: (t or "").encode().split() for i, t, *_ in _rows()}
    windows = lambda words: {tuple(words[k:k + 50]): k for k in range(len(words) - 49)}
    first = {}
    for i in sorted(texts, reverse=True):
        first.update(dict.fromkeys(windows(texts[i]), i))
    for r in repeated_passages.remove_repeated_passages(docs).collect():
        gone = {j for k in range(len(texts[r.doc_id]) - 49) if first[tuple(texts[r.doc_id][k:k + 50])] < r.doc_id for j in range(k, k + 50)}
        assert r.n_removed == len(gone) and r.kept == b" ".join(w for j, w in enumerate(texts[r.doc_id]) if j not in gone).decode()


def test_passages_of_one_repeated_word_are_removed(spark):
    texts = [(1, "a a a"), (2, " ".join("a" * 60)), (3, " ".join("a" * 60))]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 0, 3: 60}


def test_later_runs_of_lines_are_deleted(docs):
    left = {r.doc_id: r for r in repeated_lines.delete_repeated_runs(docs).collect()}
    texts = {i: t for i, t, *_ in _rows()}
    assert left[7].text == texts[7] and left[70].text == "" and left[72].text == "" and left[80].text is None
    assert left[0].text == texts[0] and left[82].text == texts[82] and left[5]["rank"] == 5


def test_repeated_runs_of_every_length_are_deleted(spark):
    rng = random.Random(11)
    texts = {i: "\n".join(rng.choice(["", "", " \t", *(f"line {k}" for k in range(30))]) for _ in range(rng.randrange(1, 9))) for i in range(40)}
    places = [(i, k) for i, text in texts.items() for k in range(text.count("\n") + 1)]
    lines = {i: [line if line.strip() else "" for line in text.split("\n")] for i, text in texts.items()}
    gone = set()
    for i, k in places:
        for j, m in places:
            if (j, m) < (i, k) and lines[i][k]:
                same = [a == b for a, b in zip(lines[i][k:], lines[j][m:])]
                gone |= {(i, k + n) for n in range([*same, False].index(False))}
    found = repeated_lines.delete_repeated_runs(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    left = {i: "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in gone) for i, text in texts.items()}
    assert {r.doc_id: r.text for r in found} == left and any(not lines[i][k] for i, k in gone)


def test_runs_are_found_by_ranks_of_doubled_length(spark):
    """Lines stand for themselves here: made-up letters, one a line."""
    texts = {1: "abcdefg", 2: "xbcdefy", 3: "abcdefg"}
    rows = [(i, i, k, ord(c)) for i, text in texts.items() for k, c in enumerate(text)]
    runs = repeated_lines.repeated_runs(spark.createDataFrame(rows, "doc_id bigint, text_digest bigint, line int, rank bigint"))
    found = {(r.doc_id, r.line, r.end) for r in runs.collect()}
    expected = {(i, k, k + n) for i, text in texts.items() for n in (1, 2, 4) for k in range(len(text) - n + 1)
                if any(text[k:k + n] in texts[j] for j in range(1, i))}
    assert found == expected and (2, 1, 5) in found and (3, 3, 7) in found
    marked = {r.doc_id: r.copies for r in repeated_lines.lines_in_runs(runs).collect()}
    assert marked == {2: [False, *[True] * 5], 3: [True] * 7}


def test_leaks_are_found_in_any_order(spark, docs):
    words = [f"w{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None)], "item_id bigint, text string")
    held = [(1, "x " + " ".join(words[10:] + ["y"] + words[:10])), (2, " ".join(words[:8])), (3, " ".join(words).upper()), (4, None)]
    found = decontamination.benchmark_leaks(spark.createDataFrame(held, "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.covered) for r in found} == {(1, 1, 20), (3, 1, 20)}
    assert decontamination.drop_leaks(docs, items).count() == docs.count()


def test_sources_meet_their_targets(docs):
    plan = mixing.mix_plan(docs).collect()
    size, taken = Counter(), Counter()
    for r in plan:
        assert 0 <= r.taken <= 2 * r.size
        size[r.target] += r.size
        taken[r.target] += r.taken
    total = sum(size.values())
    assert abs(sum(taken.values()) - 1.5 * total) <= 300
    assert mixing.mix_documents(docs).count() == sum(r.taken // r.size for r in plan if r.size)


def test_token_files_hold_the_tokenizers_ids(docs):
    path = token_files.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    at = 0
    found = sorted(token_files.tokenize_documents(docs, path).collect(), key=lambda r: r.start)
    for r, (i, text, *_) in zip(found, sorted(_rows(), key=lambda row: row[0]), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(r) == (i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_archives_return_every_page(spark):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b\r\nx: y", None), (4, "http://c", ""), (5, "u", "z" * 10**6)]
    found = warc_bundles.read_bundles(warc_bundles.write_bundles(spark.createDataFrame(pages, "page_id bigint, url string, html string"))).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 9, "response", None), (2, 9, "revisit", 1), (3, 0, "response", None), (4, 0, "revisit", 3), (5, 10**6, "response", None)
    }
    assert all(r.payload_digest == warc_bundles.payload_digest((dict((p[0], p[2]) for p in pages)[r.page_id] or "").encode()) for r in found)


def test_top_matches_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-5, 6, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (None, [1] * 8), (901, [1])], "vec_id bigint, terms array<bigint>")
    found = top_k.top_matches(table.filter("vec_id % 100 = 0"), table).collect()
    for q in (0, 100, 200):
        scores = vectors @ vectors[q]
        best = [(int(i), int(scores[i])) for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_languages_are_told_apart(docs):
    model = language_id.fit_language_model(docs.filter("doc_id % 4 != 2"))
    told = docs.select("doc_id", "lang", language_id.language_of(F.col("text"), model).alias("t")).filter("doc_id < 60 or doc_id >= 80").collect()
    assert all(r.t.lang == ("und" if r.doc_id in (80, 81, 82, 84) else r.lang) and 0 <= r.t.score <= 1 for r in told)


def test_the_model_beats_word_frequencies(docs):
    scores = language_model.score_texts(docs.select("doc_id", "text"), F.col("doc_id") % 5 != 1).collect()
    counts = Counter()
    for i, text, *_ in _rows():
        if i % 5 != 1:
            counts.update([*(text or "").encode().lower().split(), None])
    size = sum(counts.values())
    for r in scores:
        words = [*(dict((row[0], row[1]) for row in _rows())[r.doc_id] or "").encode().lower().split(), None]
        base = sum(np.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in words)
        assert r.train_tokens == size and r.n_known == sum(w in counts for w in words) and abs(r.base_score - base) < 1e-6
    model = gru.new_parameters(np.arange(9.0, 0, -1), 3.0)
    texts = np.tile([1, 2, 3, 4], 200)
    rows = np.arange(0, 801, 80)
    assert gru.log_likelihood(gru.train(model, texts, rows, 0), texts, rows, 0).sum() > gru.log_likelihood(model, texts, rows, 0).sum()


def test_the_model_is_fitted_on_every_training_text(spark, docs, monkeypatch):
    texts, words = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def counted(model, numbers, rows, end):
        texts.add(len(rows) - 1)
        words.add(len(numbers))
        return model

    monkeypatch.setattr(language_model, "train", counted)
    language_model.fit(docs, language_model.vocabulary_of(language_model.word_counts(docs)))
    held = [text for _, text, *_ in _rows() if text is not None]
    assert (texts.value, words.value) == (len(held), sum(len(text.encode().split()) for text in held))


def test_empty_tables_and_all_stages(spark, docs, scratch_dir):
    spark.createDataFrame([(1, "nothing of this stands in the documents")], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for table, rows in ((docs, None), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, scratch_dir)
        assert table.count() == rows if rows is not None else table.count() > 0
    for empty in (repeated_lines.delete_repeated_runs, repeated_passages.remove_repeated_passages):
        assert empty(docs.limit(0)).count() == 0
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
