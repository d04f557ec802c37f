"""Main text of pages: what markup decides, and what other pages of the host decide. All pages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from arenaflow.llm.main_text import extract_main_text, pack, page_blocks, repeated_words, unpack

MENU = "<div><a href=/a>Home of all the news</a><a href=/b>Sports and the weather of today</a><p>All rights are kept by us, as ever.</div>"


def _main(html: str) -> str:
    text, kinds = page_blocks(html)
    return "\n".join(line for line, kind in zip(text.split("\n"), kinds) if kind == "a")


@pytest.mark.parametrize("html, text", [
    ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>bo</b>ld</article><footer>(c)</footer>", "A & B\none two three\nfour bold"),
    ("<article><p>text<div class='ad'>buy</div><aside>more</aside>rest</article>", "text\nrest"),
    ("<article><p>text</p><article><p>a reader's view</article></article>", "text"),
    ("<article><p>text<section id=comments><p>a reader's view</section>end</article>", "text\nend"),
    ("<main><form>name <input></form><table><tr><td>1<td>2</table></main>", "1\n2"),
    ("<article><p>x<script>var a = '</p><p>no'</script>y <!-- z --></article>", "xy"),
    ("<article><p>a <span class='ad'>buy</span> line</article>", "a line"),
    ("<article><p><b>left open<p>next</article>after", "left open\nnext"),
    ("<header>Site</header><article><header><h1>Title</h1></header><p hidden>h</p>body &lt;P&gt;", "Title\nbody <P>"),
    ("", ""), ("no markup", ""), ("<article></article>", ""), ("<article><p>cut of", "cut of"),
])
def test_markup_decides(html, text):
    assert _main(html) == text


def test_repeated_words_equal_a_search_of_all_runs():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(40))) for _ in range(8)] + [None, "", "a b"]
    words = [(t or "").split() for t in texts]
    want = []
    for i, own in enumerate(words):
        hit = [False] * len(own)
        for k in range(len(own) - 7):
            run = own[k:k + 8]
            if any(run == other[m:m + 8] for j, other in enumerate(words) if j != i for m in range(len(other) - 7)):
                hit[k:k + 8] = [True] * 8
        want += hit
    got, _ = repeated_words(pa.array(texts, pa.string()))
    assert got.tolist() == want and True in want and False in want


def test_pages_without_an_article_are_judged_by_their_host(spark):
    rng = random.Random(1)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(6)]
    rows = [(i, f"https://A.example/{i}", f"{MENU}<div><p>{text}</div>", "x", 1) for i, text in enumerate(own)]
    rows += [(10, "https://b.example/", f"{MENU}<p>{own[0]}", "x", 1), (11, None, None, None, None), (12, "https://a.example/x", "", "x", 1)]
    long = "word " * 300_000
    rows += [(13, "https://c.example/", f"<article>{long}</article>", "x", 1), rows[3]]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, section int")
    for chars in (4 << 20, 1_500_000):
        got = sorted((r.page_id, r.text) for r in extract_main_text(pages, chars).collect())
        texts = dict(got)
        assert len(got) == len(rows)
        assert [texts[i] for i in (0, 1, 2, 4, 5)] == [own[i] for i in (0, 1, 2, 4, 5)]
        assert texts[10].endswith(own[0]) and texts[10].startswith("Home")  # its host has no other page
        assert texts[11] == texts[12] == "" and texts[13] == long.strip()
        assert texts[3] == ""  # the page is there twice, so all of it repeats
    assert extract_main_text(pages.limit(0)).count() == 0


def test_the_size_of_sections_changes_no_result(spark):
    """Two pages share a text that no third one has, so they rarely lie in the same small section."""
    rng = random.Random(2)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(20)]
    rows = [(i, f"https://{'ab'[i % 4 == 3]}.example/{i}", f"{MENU}<p>{own[i // 2]}</p><p>{own[i % 20]} {i}</p>") for i in range(40)]
    pages = spark.createDataFrame([*rows, (None, None, "<p>alone")], "page_id bigint, url string, html string")
    whole, dealt = (sorted(map(str, extract_main_text(pages, chars).collect())) for chars in (4 << 20, 400))
    assert whole == dealt and len(whole) == 41


@pytest.mark.parametrize("numbers", [[], [0], [2**64 - 1], [0, 1, 2**40, 2**63, 2**64 - 1]])
def test_packed_numbers_come_back(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def _bytes_moved(plan) -> int:
    """What the exchanges of a plan that has run wrote."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return _bytes_moved(plan.executedPlan())
    if name.startswith("Reused"):
        return 0
    if "QueryStage" in name:
        return _bytes_moved(plan.plan())
    own = plan.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    return own + sum(_bytes_moved(plan.children().apply(i)) for i in range(plan.children().size()))


def test_comparing_the_pages_of_a_large_host_moves_less_than_the_pages(spark):
    rng = random.Random(3)
    rows = [(i, f"https://a.example/{i}", f"{MENU}<p>{' '.join(f'w{rng.randrange(10**6)}' for _ in range(500))}") for i in range(200)]
    texts = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), 100_000)
    assert len(texts.collect()) == 200
    assert 0 < _bytes_moved(texts._jdf.queryExecution().executedPlan()) < sum(len(html) for _, _, html in rows)
