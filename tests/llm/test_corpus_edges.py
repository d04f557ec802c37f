"""Corpus operations at their edges: targets of sources, repeated ids, added tokens, clashing column names. All rows are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenaflow.llm import decontamination, gru, language_id, mixing, repeated_lines, token_files


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 40), source) for i, source in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 200 + ["d"] * 300 + [None] * 100)]
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + text.count("w")
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, targets, budget = set(sizes), {}, 1.5 * sum(sizes.values())
    while True:  # give by weight, and again without the sources that cannot take their part
        level = budget / sum(weights[s] for s in left)
        over = {s for s in left if level * weights[s] > 2 * sizes[s]}
        targets |= {s: level * weights[s] for s in left}
        if not over:
            break
        targets |= {s: 2.0 * sizes[s] for s in over}
        budget -= sum(targets[s] for s in over)
        left -= over
    taken = dict.fromkeys(sizes, 0)
    for r in mixing.mix_plan(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect():
        taken[r.source] += r.taken
        assert abs(r.target - targets[r.source]) < 1e-6 * r.target and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 80 for s in sizes)


def _tiled(doc: list, item: list, size: int) -> int:
    """Greedy string tiling as it is defined: mark a longest common run of unmarked tokens until none is long enough."""
    free_doc, free_item = [True] * len(doc), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and free_item[i + n] and free_doc[d + n]:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < size:
            return free_item.count(False)
        free_item[i:i + n] = free_doc[d:d + n] = [False] * n


def test_tiles_equal_the_plain_procedure(spark):
    rng = random.Random(3)
    source = [f"t{k}" for k in range(40)]
    docs, items = {}, {}
    for k in range(12):
        start = rng.randrange(20)
        items[k] = source[start:start + 16]
        docs[k] = [w for at in rng.sample(range(30), 3) for w in source[at:at + rng.randrange(3, 14)]]
    frame = lambda texts, name: spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], f"{name} bigint, text string")
    found = decontamination.benchmark_leaks(frame(docs, "doc_id"), frame(items, "item_id"), 0.3).collect()
    want = {(d, i): n for d, doc in docs.items() for i, item in items.items() if (n := _tiled(doc, item, 5)) >= 0.3 * len(item)}
    assert {(r.doc_id, r.item_id): r.covered for r in found} == want and len(want) > 10


def test_every_text_of_a_repeated_item_is_looked_for(spark):
    texts = [" ".join(f"{a}{k}" for k in range(10)) for a in "xyz"]
    items = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1])], "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.covered) for r in decontamination.benchmark_leaks(docs, items).collect()} == {(0, 1, 10), (1, 1, 10)}


def test_texts_with_an_added_token_are_encoded_whole(spark):
    path = token_files.default_tokenizer()
    texts = ["end.\n\n<|endoftext|>Next", " <|endoftext|> a", "<|endoftext|>", "éa ñandú Straße words, too!", "<|endoftext"]
    found = token_files.tokenize_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for r in found:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_columns_of_any_name_are_kept(spark):
    names = ["told", "_told", "turn", "_copy", "_text", "copies", "_copies", "text_digest", "_source", "rank"]
    rows = [(i, f"the words of text {'a' * i}\nsame line of words", "en", "s", *names) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    model = language_id.fit_language_model(docs)
    for made in (repeated_lines.delete_repeated_runs(docs), language_id.drop_unknown_languages(docs, model), mixing.mix_documents(docs)):
        found = made.collect()
        assert made.columns == docs.columns and found and all([r[n] for n in names] == names for r in found)


def test_rare_languages_are_learned_and_tiny_samples_draw_some(spark):
    rows = [(i, f"these are common words {i}", "en") for i in range(3000)] + [(9000 + i, "ceci est une phrase", "fr") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_language_model(docs, sample=10)
    assert model.languages == ["en", "fr"]
    told = docs.limit(1).select(language_id.language_of(F.lit("une phrase"), model).alias("t")).first().t
    assert told.lang == "fr"


def test_a_model_of_no_words_scores_every_word():
    model = gru.new_parameters(np.zeros(3), 0.0)
    assert np.isfinite(gru.log_likelihood(model, np.array([0, 1, 2]), np.array([0, 3]), 3)).all()


def test_texts_share_lanes_without_overlap_or_long_gaps():
    rng = np.random.default_rng(4)
    lengths = np.append(rng.integers(1, 400, 500), 6000)
    lane, start, steps, width = gru.lanes(lengths)
    filled = np.zeros((steps, width), int)
    for at, first, n in zip(lane, start, lengths):
        filled[first:first + n, at] += 1
    assert filled.max() == 1 and filled.sum() == lengths.sum() and filled.mean() > 0.9


def test_training_reads_every_word_once_and_scores_do_not_depend_on_neighbours():
    rng = np.random.default_rng(6)
    rows = np.append(0, np.cumsum(rng.integers(0, 30, 40)))
    words = rng.integers(0, 9, rows[-1])
    _, targets = gru.strips(words, rows, 0, 7)
    assert np.array_equal(np.bincount(targets[targets >= 0], minlength=9), np.bincount(words, minlength=9) + 40 * (np.arange(9) == 0))
    model = gru.train(gru.new_parameters(np.full(9, 5.0), 1.0), words, rows, 0, width=7)
    together = gru.log_likelihood(model, words, rows, 0)
    alone = [gru.log_likelihood(model, words[a:b], np.array([0, b - a]), 0)[0] for a, b in zip(rows, rows[1:])]
    assert np.allclose(together, alone, atol=1e-3)
