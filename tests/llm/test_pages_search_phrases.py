"""Main text of pages, lexical search and phrase mining, against direct computations on small made-up tables."""

from __future__ import annotations

import os
import pickle
import random
import re
import tracemalloc
from collections import Counter
from html import unescape
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import html_text, lexical_search, phrases, queries


def test_blocks_survive_broken_markup():
    html = (
        "<head><title>no</title></head><script>var a='</p><p>no</p>'</script><!-- no <p> --><P>one&nbsp;<b>t<i>wo</b>\n x<br>y &lt;3"
        "<p class='a>b'>2 < 3 &amp; 4<div>last</div></section></b>tail<a href='never closed"
    )
    assert [block.text for block in html_text.blocks_of(html)] == ["one two x y <3", "2 < 3 & 4", "last", "tail"]
    assert html_text.blocks_of(None) == html_text.blocks_of("") == html_text.blocks_of("<p> \n</p>") == []


def test_main_text_equals_what_withheld_pages_mark(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    model = html_text.learn_pages(pages, sample=60)
    rows, same = pages.select("html").collect(), 0
    for row in rows:
        article = re.search("<article>(.*?)(</article>|$)", row.html, re.DOTALL)[1]
        want = [" ".join(unescape(re.sub("<[^>]*>", " ", article)).split())]
        assert html_text.main_text([row.html], model) == want
        # The same page without its marks, but for the name of a class.
        plain = re.sub("<(/?)(article|nav|footer)>", r"<\1div>", row.html).replace("<div><h1>", "<div class='post-body'><h1>")
        same += html_text.main_text([plain], model) == want
    assert same > 0.8 * len(rows), same


def test_surroundings_of_an_article_go():
    rest = {
        "notice": '<div class="cookie-notice">We use cookies to make this site better for you.</div>',
        "comment": '<section id="comments"><p>I liked this story a lot, thank you for it.</p></section>',
        "side": "<aside><p>Other stories that you may like to read today.</p></aside>",
        "form": "<form>Your name <input> <button>Send</button></form>",
    }
    story = "<h1>A title</h1><p>The first part of the story, with some words.</p>{}<p>And the rest of it.</p>"
    want = "A title The first part of the story, with some words. And the rest of it."
    model = html_text.fit_pages([f"<nav><a>Home</a></nav><article>{story.format('')}</article><footer>Imprint</footer>"] * 20)
    for name, part in rest.items():
        for page in (f"<article>{story.format(part)}</article>", f"<main>{story.format('')}</main>{part}", f"{part}<div class='content'>{story.format('')}</div>"):
            assert html_text.main_text([page, None, ""], model) == [want, "", ""], (name, page)


def test_page_query_handles_empty_and_odd_tables(spark, tmp_path):
    for name, rows in {"none": [], "odd": [(1, "u", None, 5), (1, "u", "<p>Some words of text.</p>", 6), (None, None, "", 7)]}.items():
        spark.createDataFrame(rows, "page_id long, url string, html string, text int").write.parquet(f"{tmp_path}/{name}/pages.parquet")
        found = queries.page_texts(spark, f"{tmp_path}/{name}").collect()
        assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == sorted(
            (key or 0, "Some words of text." if html else "", 19 if html else 0) for key, _, html, _ in rows
        )


def _best(documents, queries, k):
    """Scores of every query and document, computed from the definition."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = [(key, Counter(split((text or "").translate(lower)))) for key, text in documents]
    n_documents, length = sum(bool(own) for _, own in terms), sum(own.total() for _, own in terms)
    found = []
    for name, text in queries:
        scores = []
        for key, own in terms:
            score = 0
            for term in split((text or "").translate(lower)):
                if own[term]:
                    holding = sum(term in other for _, other in terms)
                    weight = floor(1000 * log((2 * n_documents + 2) / (2 * holding + 1)))
                    norm = 75 + 25 * own.total() * n_documents // length
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * norm))
            if score:
                scores.append((-score, key))
        found += [(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("places, at_once", [(4096, 1000), (4, 3)])
def test_search_matches_brute_force(spark, monkeypatch, places, at_once):
    monkeypatch.setattr(lexical_search, "PLACES", places)
    random.seed(1)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A", "a", "12½"]
    documents = [(i, random.choice((" ", "-", "\n")).join(random.choices(words, k=random.choice((0, 3, 20, 300))))) for i in range(300)]
    documents += [(400 + i, documents[1][1]) for i in range(30)] + [(500, None), (501, "")]
    asked = [(i, " ".join(random.choices(words, k=random.randint(0, 12)))) for i in range(12)] + [(20, "nothing like it"), (21, None)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in documents], "doc_id long, text string, rank int, query string")
    items = spark.createDataFrame(asked + asked[:2], "item_id long, text string")
    found = lexical_search.best_documents(frame, items, k=7, queries_at_once=at_once)
    assert sorted(map(tuple, found.collect())) == _best(documents, asked, 7)
    assert lexical_search.best_documents(frame.limit(0), items).count() == lexical_search.best_documents(frame, items.limit(0)).count() == 0


def _collocations(rows, least, k):
    counts, totals = {}, Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        best = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and n >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, n in frequent.items()):
                continue
            score, cut = min((1000 * a * totals[lang] // (own[p[:i]] * own[p[i:]]), i) for i in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:k], 1)]
    return sorted(found)


def test_numbers_of_many_words_take_little_memory():
    names = [f"word{i}" for i in range(100_000)]
    table = pa.table({"lang": ["en", "de"] * 50_000, "phrase": names})
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    numbers = pickle.loads(pickle.dumps(phrases.WordNumbers(table)))  # as a task gets them
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 40 * len(names)
    found = [numbers.of(lang, pa.array([name.encode() for name in names])) for lang in ("en", "de")]
    assert sorted(np.concatenate(found).tolist()) == [0] * 100_000 + list(range(1, 100_001))
    assert (found[0][::2] > 0).all() and (found[1][1::2] > 0).all()


@pytest.mark.parametrize("held", [2_000_000, 3])
def test_phrases_match_brute_force(spark, held):
    random.seed(2)
    words = ["A", "b", "c", "ü", "x y", "rare", "the"]
    rows = []
    for i in range(120):
        text = "".join(random.choice(words[: 3 + i % 5]) + random.choice((" ", " ", " ", "\t", " ", ", ", "\n", "  ")) for _ in range(random.choice((0, 5, 60))))
        rows.append((random.choice(("en", "de", None)), text))
    rows += [("en", None), ("en", "one two three four five six " * 12), ("xx", "a")]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int")
    found = phrases.collocations(frame, least=9, k=40, held=held)
    assert sorted(map(tuple, found.collect())) == _collocations(rows, 9, 40)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_phrase_trie_holds_what_it_is_given():
    random = np.random.default_rng(3)
    n_words, known = 50, [(i,) for i in range(1, 51)]
    trie, state_of = phrases.PhraseTrie(n_words), {(i,): i for i in range(1, 51)}
    for _ in range(3):
        longer = sorted({(*known[i], int(w)) for i, w in zip(random.integers(len(known), size=400), random.integers(1, 51, size=400))})
        trie.add(np.array([state_of[p[:-1]] for p in longer]), np.array([p[-1] for p in longer]))
        for p in longer:
            state_of[p] = int(trie.step(np.array([state_of[p[:-1]]]), np.array([p[-1]]))[0])
        known = longer
    assert len(set(state_of.values())) == len(state_of) and 0 not in state_of.values()
    for p in known[:50]:
        for word in range(1, 51):
            assert trie.step(np.array([state_of[p[:-1]]]), np.array([word]))[0] == state_of.get((*p[:-1], word), 0)
