"""Ranked search, URL lists and fill-in-the-middle against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from mailyard.llm import fill_in_middle as fim
from mailyard.llm import ranked_search, url_filter
from mailyard.llm.wavelet import WaveletMatrix

WORDS = "river stone maple cloud ember frost delta quiet amber willow harbor meadow signal copper lantern orchid Été 日本".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [
    *(prose(k, 5 + 7 * k) for k in range(25)), prose(3, 26), prose(3, 26), None, None, "", " \n", "?!", "a", "<P> marker", "é" * 90, "日本語。" * 40,
    "  leading blanks\n\nlines \n", "word " * 30_000, "x" * 100_000, "<S", "a<", "RIVER river, River!",
]


@pytest.fixture(scope="module")
def documents(spark):
    # "query", "form" and "rank" clash with names that the operators use or return.
    rows = [(i, t, "own", "own", i) for i, t in enumerate(TEXTS)] + [(None, prose(2, 40), "own", "own", 0), (3, TEXTS[3], "own", "own", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, query string, form string, rank int")


def terms_of(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranking(documents, queries, top):
    """Every query against every document."""
    held = [(i, terms_of(t)) for i, t in documents]
    n_documents, n_words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders, out = Counter(t for _, c in held for t in c), []
    for key, text in queries:
        scores = []
        for i, c in held:
            length = 25 + 75 * c.total() * n_documents // (n_words or 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
            score = sum(k * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, k in terms_of(text).items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("group, terms", [(4096, 1 << 20), (3, 4)])
def test_search_equals_a_full_ranking(spark, documents, monkeypatch, group, terms):
    monkeypatch.setattr(ranked_search, "GROUP_DOCUMENTS", group)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", terms)
    queries = [(1, "river river STONE"), (2, prose(3, 26)), (3, None), (4, "nowhere to be found"), (5, "é"), (None, "a word"), (2, "maple, maple!"), (6, prose(9, 60))]
    df = spark.createDataFrame(queries, "item_id bigint, text string")
    got = ranked_search.ranked_search(documents, df, top=4).collect()
    want = ranking([(r.doc_id, r.text) for r in documents.collect()], queries, 4)
    assert sorted(map(tuple, got), key=str) == want and len(want) > 15
    assert ranked_search.ranked_search(documents.limit(0), df).count() == ranked_search.ranked_search(documents, df.limit(0)).count() == 0


def test_bounds_are_never_too_low():
    # Frequencies from 1 to beyond the last level.
    n = np.array([1, 2, 3, 4, 31, 32, 500])
    most = [np.minimum(n, (2 << level) - 1) for level in range(ranked_search.LEVELS - 1)] + [n]
    reached = ranked_search._level(n)
    assert all(most[reached[k] - 1][k] >= n[k] for k in range(len(n)))


RULES = [
    ("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"),
    ("net", "", "block"), ("net", None, "allow"), ("b.org", "/", "block"), ("org", "/ab", "allow"), ("é.com", "/ü", "block"),
    (None, "/", "block"), ("", "/", "block"), ("com", "fr", "block"), ("a/b.com", "/", "block"), ("com", "/", None),
]
URLS = [
    "http://EXAMPLE.org/es/x", "http://example.org", "x://.org/", "http://a.b.c.org/%?q", "nothing", None, None, "", "http://é.com/de/ü", "http://é.com/üx",
    "http://myexample.org/es/", "http://u@example.org:80/es/", "http://www.example.org/en/12#", "http://?a://org/", "http://net", "https://a.net/x", "http://xnet/",
    "http://b.org/ab", "http://org/" + "a.b/" * 20_000, "http://" + "a." * 20_000 + "com/de/", "http://example.org\n/es/", "http://comfr", "http://a/b.com/",
]


def judged(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = []
    for name, start, verdict in RULES:
        name = name and re.sub("[A-Z]", lambda m: m[0].lower(), name)
        if name and verdict and (host == name or host.endswith("." + name)) and path.startswith(start or ""):
            fit.append((len((name + (start or "")).encode()), len(name), name + (start or ""), verdict))
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


@pytest.mark.parametrize("most_blocks", [1 << 20, 1])
def test_url_rules_equal_a_scan_of_the_list(spark, monkeypatch, most_blocks):
    # In one block with hundreds of further rules almost everything is a possible hit.
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", most_blocks)
    unused = [(f"made-up-{k}.example", "/", "block") for k in range(300)]
    rules = spark.createDataFrame(RULES + unused, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, "own", "own") for u in URLS], "url string, part string, rule string")
    got = url_filter.judge_urls(pages, rules)
    assert got.columns == ["url", "part", "host", "path", "rule", "verdict"]
    assert Counter(tuple(r)[2:] for r in got.collect()) == Counter(map(judged, URLS))
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(URLS)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_ranks_and_places_in_a_wavelet_matrix():
    rng = np.random.default_rng(1)
    for n in (1, 63, 64, 65, 1000):
        classes = rng.integers(0, 5, n).astype(np.uint8)
        matrix, at = WaveletMatrix(classes, 3), np.arange(n + 1)
        for c in range(5):
            assert matrix.rank(c, at).tolist() == [int((classes[:k] == c).sum()) for k in range(n + 1)]
        places = np.flatnonzero((classes == 1) | (classes == 3))
        numbers = np.arange(len(places) + 1)
        assert matrix.find((1, 3), numbers, np.zeros(len(numbers)), np.full(len(numbers), n)).tolist() == [*places.tolist(), n]


def test_infilling_examples_equal_plain_slicing(documents):
    made = fim.fill_in_middle(documents)
    assert "text" not in made.columns and "query" in made.columns
    rows = made.withColumn("back", fim.restored(made.output, made.form)).collect()
    texts = {i: t or "" for i, t in enumerate(TEXTS)} | {None: prose(2, 40)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(TEXTS) + 2
    for r in rows:
        text, digest = texts[r.doc_id], hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (r.form, r.n_units, r.output, r.back) == (form, len(text), output, text)
        assert (r.prefix_units, r.middle_units) == ((None, None) if plain else (a, b - a))
    assert fim.fill_in_middle(documents.limit(0)).count() == 0


@pytest.mark.parametrize("unit, begins", [("word", r"(?<![^\t-\r ])[^\t-\r ]"), ("line", r"(?<=\n)")])
def test_cuts_fall_before_words_and_lines(documents, unit, begins):
    made = fim.fill_in_middle(documents, unit, plain_share=0)
    for r in made.withColumn("back", fim.restored(made.output, made.form)).where("doc_id is not null and form <> 'plain'").collect():
        text = TEXTS[r.doc_id]
        places = sorted({0, *(m.start() for m in re.finditer(begins, text) if m.start() < len(text))}) + [len(text)]
        prefix = r.output.split("<P>")[1].split("<S>" if r.form == "psm" else "<M>")[0]
        assert r.back == text and r.n_units == len(places) - 1
        assert len(prefix) == places[r.prefix_units]
        assert len(r.output.split("<M>")[1]) == places[r.prefix_units + r.middle_units] - len(prefix)
