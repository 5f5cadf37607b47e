"""Each corpus operator against a plain version of itself, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
import sys
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from mailyard.llm import arc_convert, chat_format, components, decontaminate, language_id, near_dedup, quality, sharding, suffix_dedup, token_counts, word_bpe
from mailyard.llm.suffix_sort import deep_shallow_sort

WORDS = "river stone maple cloud ember frost delta quiet amber willow harbor meadow signal copper lantern orchid".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = prose(1, 120)
#: Copies, a near copy, a shared passage, and odd texts: null, empty, blank, short, many-byte and very long.
TEXTS = [
    BASE, BASE, BASE.replace("river", "brook", 1), prose(2, 80) + " " + BASE[100:300], prose(3, 90), None, "", "  \n\t ", "one two", "a",
    "日本語のテキスト。" * 12, "é" * 90, "日本語のテキスト。" * 12, prose(4, 60) + "\n" + prose(4, 60), "x" * 200_000, "tail \x00 <|endoftext|> [INST]",
    "😀!" * 100_000, "日本語。！？" + "😀—" * 3000,
]


@pytest.fixture(scope="module")
def documents(spark):
    # The last columns clash with names that operators might use inside.
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), *["own"] * 6) for i, t in enumerate(TEXTS)]
    own = ", ".join(f"{name} string" for name in ("label", "id", "spans", "packed", "start", "place"))
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {own}")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_suffixes_are_sorted_to_the_depth():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 3, 20):
        text = rng.integers(97, 97 + letters, 2000).astype(np.uint8)
        text[900:1500] = text[:600]
        starts = rng.permutation(1900)[:1200]
        order, fresh = deep_shallow_sort(text, starts, 50)
        flat = text.tobytes()
        found = [flat[s : s + 50] for s in starts[order].tolist()]
        assert found == sorted(found)
        assert fresh.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def test_repeated_passages_match_a_scan_of_all_windows(documents):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for k in range(len(data) - 49):
            own.add(data[k : k + 50])
            if data[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= own
        want[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    got = suffix_dedup.without_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept_text)) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_whole_characters_leave_valid_text(documents):
    for row in suffix_dedup.without_repeats(documents, whole_characters=True).collect():
        bytes(row.kept_text).decode()


def test_benchmark_matches_every_window(spark, documents):
    items = [(7, BASE[100:200]), (10, "ONE, two!"), (9, None), (8, "..."), (7, prose(3, 90)[:80])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    for row in decontaminate.benchmark_matches(documents, benchmark).collect():
        w, hit, found = words(TEXTS[row.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        assert (row.n_words, {k for h in row.hits for k in range(h.word, h.word + h.words)}, row.item_ids) == (len(w), hit, sorted(found))


def test_a_benchmark_in_parts_gives_the_same(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame([(k, BASE[k * 20 : k * 20 + 150]) for k in range(20)], "item_id bigint, text string")
    whole = sorted(map(str, decontaminate.benchmark_matches(documents, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 700)
    assert sorted(map(str, decontaminate.benchmark_matches(documents, benchmark).collect())) == whole


def test_near_duplicate_groups(documents):
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(documents).collect()}
    assert [got[i].component_id for i in range(len(TEXTS))] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10, 11, 10, 13, 14, 15, 16, 17]
    assert [got[i].n_shingles for i in (5, 6, 7, 8, 9)] == [0, 0, 0, 1, 1]
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())


@pytest.mark.parametrize("part_docs", [512, 7])
def test_near_duplicates_are_found_in_a_family_whose_first_member_is_like_nobody(spark, monkeypatch, part_docs):
    monkeypatch.setattr(near_dedup, "PART_DOCS", part_docs)
    # Made up from one template with endings of their own: only the last two, whose endings are shorter, are 80 % alike.
    common = " ".join(f"w{k}" for k in range(600))
    texts = [common + "".join(f" own{i}x{k}" for k in range(100 if i < 60 else 65)) for i in range(62)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(df).collect()}
    assert got == {i: i for i in range(61)} | {61: 60}


def test_signatures_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(2)
    for n in (5, 40, 4000):
        agree = []
        for _ in range(60):
            both = rng.integers(0, 2**63, n).astype(np.uint64)
            more = rng.integers(0, 2**63, n // 4 or 1).astype(np.uint64)
            a, b = near_dedup.signature(np.sort(both), 160), near_dedup.signature(np.sort(np.concatenate([both, more])), 160)
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - n / (n + (n // 4 or 1))) < 0.05


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 2), (3, 2), (None, 5)]
    found = {r.doc_id: r.label for r in components.smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 120)}


def test_shards_of_a_table_with_odd_columns(documents):
    rows = sharding.shard_records(documents, "doc_id", [1.0, 1.0])
    assert set(documents.columns) < set(rows.columns) and rows.where("start = 'own' and place = 'own'").count() == len(TEXTS)


def test_shards_are_stable_and_weighted(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key").unionByName(spark.createDataFrame([(None,), (5,)], "key bigint"))
    got = sharding.shard_records(rows, "key", [1.0, 1.0, 2.0, 0.0]).collect()
    sizes = [sum(r.shard == s for r in got) for s in range(4)]
    assert sizes[3] == 0 and abs(sizes[2] / sum(sizes) - 0.5) < 0.02
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s]))


def test_encoding_equals_the_library(documents):
    library, tokenizer = Tokenizer.from_file(TOKENIZER), word_bpe.read_tokenizer(TOKENIZER)
    for row in word_bpe.decode_ids(word_bpe.encode_texts(documents, tokenizer), tokenizer).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_are_cached(documents, tmp_path, monkeypatch):
    library, cache = Tokenizer.from_file(TOKENIZER), str(tmp_path / "cache")
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents, TOKENIZER, cache).collect()} == want
    stored = documents.sparkSession.read.parquet(cache).count()
    assert stored == len({t or "" for t in TEXTS})
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents, TOKENIZER, cache).collect()} == want
    assert documents.sparkSession.read.parquet(cache).count() == stored


def test_chats_of_all_layouts_come_back(spark):
    odd = ["plain", "", "<|im_start|>user\nhi<|im_end|>\n", "\\z \\b \\n \\\\ <\\z|", "</s>[INST] ok [/INST]", ' "q": {"a": 1}, ', "é😀<|", ', "a": 1}', "} ]", "]", ': "', '"', '\\"', ':"":"']
    records = []
    for text in odd:
        t = __import__("json").dumps(text)
        records += [
            (text, f'{{"prompt": {t}, "response": {t}}}', ["user", "assistant"]),
            (text, f'{{"output": {t}, "instruction": {t}}}', ["user", "assistant"]),
            (text, f'{{"instruction": {t}, "input": {t}, "output": {t}}}', ["system", "user", "assistant"]),
            (text, f'{{"messages": [{{"role": "user", "content": {t}}}, {{"role": "assistant", "content": {t}}}]}}', ["user", "assistant"]),
            (text, f'{{"conversations": [{{"from": "gpt", "value": {t}}}, {{"from": "human", "value": {t}}}]}}', ["assistant", "user"]),
        ]
    records += [("", '{"unknown": 1}', None), ("", "not json", None), ("", None, None)]
    df = spark.createDataFrame([(*r, "own") for r in records], "said string, record string, roles array<string>, parsed string")
    back = chat_format.read_formatted(chat_format.format_chats(chat_format.canonical_turns(df)))
    assert "parsed" in back.columns
    for r in back.collect():
        if r.roles is None:
            assert r.formatted is None
        else:
            assert [(t.role, t.text) for t in r.turns] == [(role, r.said) for role in r.roles] and r.loss_text == r.said


def arc_file(version: str, pages: list[tuple[int, bytes]]) -> bytes:
    """A made-up archive: version 1 has five fields in a header line, version 2 ten."""
    about = f"{version} 0 made-up\nURL ...\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about + b"\n"
    for key, payload in pages:
        block = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload
        more = b"" if version == "1" else b"200 - - 0 t.arc "
        out += b"http://made-up.example/%d 192.0.2.1 20200102030405 text/html " % key + more + b"%d\n" % len(block) + block + b"\n"
    return out


def test_archives_become_warc_with_revisits(spark, tmp_path):
    large = b"<p>\r\n\r\nWARC/1.1\r\n\xff" + b"z" * 1000
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc_file("1", [(1, large), (2, b"small"), (3, b"")]))
    (tmp_path / "arc" / "b.arc.gz").write_bytes(__import__("gzip").compress(arc_file("2", [(4, large), (5, b"small"), (6, large)])))
    key = arc_convert.F.regexp_extract(arc_convert.F.col("http_header").cast("string"), r"X-Key: (\d+)", 1).cast("int")
    records = arc_convert.with_revisits(arc_convert.read_arc(spark, str(tmp_path / "arc")).withColumn("key", key), "key")
    arc_convert.write_warc(records, str(tmp_path / "warc"), records_per_file=2)
    back = {r.key: r for r in arc_convert.read_warc(spark, str(tmp_path / "warc")).withColumn("key", key).collect()}
    assert {k: r.record_type for k, r in back.items()} == {1: "revisit", 2: "response", 3: "response", 4: "revisit", 5: "response", 6: "response"}
    assert back[1].refers_to_id == back[4].refers_to_id == back[6].record_id and len({r.record_id for r in back.values()}) == 6
    assert all(back[k].payload_bytes == len(large) and back[k].payload_digest == hashlib.sha1(large).hexdigest() for k in (1, 4, 6))


def test_languages_are_told_apart(spark):
    made_up = {"aa": "karo belun tisa morek", "bb": "schnufel grotz brakt ünver", "cc": "éoila quemant treaux viré"}
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(rng.choice(made_up[lang].split(), 30)), lang) for k, lang in enumerate(list(made_up) * 40)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = language_id.train_language_filter(df.where("doc_id < 60"))
    assert all(r.lang_pred == rows[r.doc_id][2] and 0 <= r.score <= 1 for r in language_id.predict_languages(df, known).collect())
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "123 !?"), (3, "k")], "doc_id bigint, text string")
    assert [r.lang_pred for r in sorted(language_id.predict_languages(odd, known).collect())][:3] == ["und"] * 3
    assert {r.lang_pred for r in language_id.predict_languages(odd, language_id.train_language_filter(df.limit(0))).collect()} == {"und"}


def test_perplexity_is_a_distribution_and_rejects_gibberish(spark):
    codes = np.unique(np.random.default_rng(1).integers(0, 256**6, 5000))
    model = quality.KneserNey(codes, np.random.default_rng(2).integers(1, 9, len(codes)))
    for context in (int(codes[0]) >> 8, 12345):
        assert abs(np.exp(model.log_probability((context << 8) + np.arange(256))).sum() - 1) < 1e-6
    rng = np.random.default_rng(4)
    gibberish = " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 7)) for _ in range(300))
    df = spark.createDataFrame([(k, prose(k, 300), "en") for k in range(100)] + [(100, gibberish, "en")], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in quality.quality_verdicts(df).collect() if not r.kept} == {100}


def test_stored_scores_equal_one_model_of_all_texts(spark):
    texts = [None, "", "short", *(prose(k, 80) for k in range(30)), "né à Zoë " * 9, prose(3, 80)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    grams = [[int.from_bytes(b[k : k + 6]) for k in range(len(b) - 5)] for b in ((t or "").encode() for t in texts)]
    n, n_docs = Counter(g for one in grams for g in one), Counter(g for one in grams for g in set(one))
    codes = np.array(sorted(n))
    shared = np.array([g for g in codes if n_docs[g] > 1])
    stored = {r.gram: r.score for r in spark.read.parquet(quality.store_perplexity_model(df)).collect()}
    assert sorted(stored) == codes.tolist()
    # Discounts come from each group's own counts, so single scores differ a little from those of one large model.
    whole = quality.KneserNey(shared, np.array([n[g] for g in shared])).log_probability(codes)
    assert np.abs(np.array([stored[g] for g in codes]) - whole).mean() < 0.3
    model = quality.store_perplexity_model(df)
    assert np.allclose(quality._look_up(model, codes[::-1]), [stored[g] for g in codes[::-1]])
    assert len(quality._look_up(model, codes[:0])) == 0


def test_every_stage_takes_odd_and_empty_tables(spark, documents, nothing, tmp_path):
    spark.createDataFrame([(1, BASE[100:200])], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        for table in (documents, nothing, documents.unionByName(documents.selectExpr("cast(null as bigint) doc_id", "text", "lang", "source", "n_chars", "label", "id", "spans", "packed", "start", "place"))):
            out = stage(spark, table, str(tmp_path))
            assert out.count() <= table.count(), name
            assert name == "token ids" or out.columns == table.columns


def test_pipeline_keeps_documents_that_only_share_a_short_answer(spark, tmp_path):
    passage = "one two three four fünf six seven eight nine 10"
    spark.createDataFrame([(1, "Yes."), (2, passage), (3, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "They said yes."), (2, f"It says: {passage}!"), (3, passage[:-3]), (4, None)], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.decontamination_stage(spark, docs, str(tmp_path)).collect()) == [1, 3, 4]


def test_base_counts_equal_a_plain_version(documents):
    odd = documents.unionByName(documents.limit(1).withColumn("text", quality.F.lit("a b c a b c\n\na b c a b c\n \nx # $\nx # $ %é")).withColumn("doc_id", quality.F.lit(-1).cast("long")))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for r in quality.quality_verdicts(odd).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + i for k, w in enumerate(windows) if w in often for i in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)
