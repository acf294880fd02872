"""Corpus operators against plain Python versions, on small rows made for the tests."""

from __future__ import annotations

import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateweave.llm import (credentials, decontaminate, language, mixing, neardup, pagetext, quality, sharding, substrings,
                           textstats, warc)
from rateweave.session import fresh_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_texts() -> list[str | None]:
    """Word salad with copies, edited copies, shared passages, repeated lines, and odd cases."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    passage, base = words(45), words(120)
    texts = [" ".join(words(rng.randint(1, 150))) for _ in range(25)]
    texts += [" ".join(words(20) + passage + words(rng.randint(0, 40))) for _ in range(4)]
    for edits in (0, 0, 1, 2, 5, 20):
        edited = list(base)
        for _ in range(edits):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        texts.append(" ".join(edited))
    return texts + [None, "", " \t\n", "one", "One", "two words", "\n".join(["same line here"] * 9), "# $ % & |",
                    "a " * 5000, "x\x0by z w", " ".join(passage[:34])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"s{i % 4}" if i % 4 else None, 0) for i, text in enumerate(made_up_texts())]
    rows += [rows[3], (None, "a row without an id", None, None, None)]
    # Columns whose names the operators also use for results must not matter.
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("other") for name in ("size", "shard", "places", "key", "row", "content", "items", "secrets")}).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_secrets_match_regular_expressions():
    rng = random.Random(1)
    automaton = credentials.SecretAutomaton()
    rules = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0))) for r in automaton.rules]
    # Made-up pieces of credentials, none of them real.
    pieces = ["token", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "AKIA", "A1B2C3D4", "deadbeef" * 4, "é", "ł",
              "ghp_" + "z" * 36, "xoxb-" + "1" * 12, "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "\n", "k"]
    import codecs
    codecs.register_error("one_byte_each", credentials._one_byte_each)
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        expected = sorted((m.start(), i, m.end()) for i, (rule, regex) in enumerate(rules) for m in regex.finditer(text)
                          if len(m[rule.counted_group]) >= rule.min_chars)
        assert automaton.find(text) == [(rules[i][0].name, start, end) for start, i, end in expected], text


def test_secrets_of_a_table(spark):
    # A made-up credential after a character that takes two bytes.
    found = credentials.find_secrets(spark.createDataFrame(
        [(1, 'é token = "abcdefgh1"'), (1, None), (None, "")], "doc_id bigint, text string")).collect()
    assert [[tuple(s) for s in r.secrets] for r in found] == [[("assign", 2, 20)], [], []]


def test_text_measures(docs, texts):
    rows = docs.select("doc_id", *(measure(F.col("text")).alias(name) for name, measure in quality.TEXT_MEASURES.items()))
    for row, (_, text) in zip(rows.collect(), texts, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), text


def test_different_runs_of_a_long_text_are_not_taken_as_repeated(spark):
    # The hashes of "a b k22493712" and "a b k41141053" agree in their lower 47 bits.
    text = " ".join(["a b k22493712", *(f"w{i}" for i in range(100_000)), "a b k41141053"])
    table = spark.createDataFrame([(1, text), (2, text + " a b k22493712")], "id int, text string")
    found = table.select("id", textstats.repeated_run_words(F.col("text")).alias("n")).collect()
    assert {r.id: r.n for r in found} == {1: 0, 2: 6}


def test_cascade_order_does_not_change_what_is_kept(docs):
    rules = quality.BASE_RULES + quality.FURTHER_RULES
    kept = [sorted(r.doc_id for r in docs.where(quality.passes(order, quality.of_text())).collect() if r.doc_id is not None)
            for order in (rules, rules[::-1])]
    assert kept[0] == kept[1] and 10 < len(kept[0]) < 40
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_passages_of_items(spark, docs, texts):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    long = next(t for _, t in texts if t and len(t.split()) > 60)
    items = [(1, long[:200].upper()), (2, "TWO, words"), (3, None), (4, "one"), (None, "a row"), (5, "nowhere to be found")]
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    windows = [(i, w[k:k + 10]) for i, t in items for w in [split((t or "").lower())] for k in range(max(len(w) - 9, 1)) if w]
    expected = []
    for doc, text in texts:
        words, hit, ids = split((text or "").lower()), set(), set()
        for item, window in windows:
            for start in range(len(words) - len(window) + 1):
                if words[start:start + len(window)] == window:
                    hit |= set(range(start, start + len(window)))
                    ids |= {item} - {None}
        expected.append((doc, len(words), len(hit), sorted(ids)))
    key = repr
    assert sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()), key=key) == sorted(expected, key=key)
    assert sum(row[2] > 0 for row in expected) >= 4


def test_short_items_contaminate_nothing(spark):
    docs = spark.createDataFrame([(1, "yes, yes and yes again"), (2, "So what is the capital of France?")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "What is the capital of France")], "item_id bigint, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [1]


def test_contaminated_rows_go_whatever_their_id(spark):
    hit, clean = "So what is the capital of France?", "Nothing of the kind."
    docs = spark.createDataFrame([(None, hit), (None, clean), (1, hit), (1, clean), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "What is the capital of France")], "item_id bigint, text string")
    kept = {tuple(r) for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert kept == {(None, clean), (1, clean), (2, None)}


def test_near_duplicates_are_exact(docs, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return frozenset(tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))) if words else frozenset()
    sets = {doc: shingles(text) for doc, text in texts if doc is not None}
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = neardup.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == root | {None: None} and len(found) == len(texts)
    assert sum(doc != r for doc, r in root.items()) >= 4


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_pairs_at_the_threshold_meet_in_a_bucket(percent):
    sketch, rng = neardup.BandSketch.finding(percent), np.random.default_rng(3)
    for _ in range(1000):
        codes = rng.integers(0, 2 ** 64, 1000, np.uint64)
        own = (100 - percent) * 5  # half of what the two sets don't share
        assert (sketch.keys(np.sort(codes[own:])) == sketch.keys(np.sort(codes[:-own]))).any()


def test_large_neighbourhoods_are_compared_in_blocks(spark, docs, monkeypatch):
    whole = sorted(map(repr, neardup.near_duplicates(docs, 3, 85).collect()))
    monkeypatch.setattr(neardup, "_BLOCK_DOCUMENTS", 2)
    assert sorted(map(repr, neardup.near_duplicates(docs, 3, 85).collect())) == whole


def test_repeated_passages_go(docs, texts):
    words = [(text or "").encode().split() for _, text in texts]
    starts = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (doc, _), w in zip(texts, words, strict=True):
        gone = {i + k for i in range(len(w) - 34) if starts[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    assert sorted(map(repr, (tuple(r) for r in substrings.remove_repeated_passages(docs).collect()))) == sorted(map(repr, expected))


def test_parts_grow_with_the_corpus(spark):
    texts = spark.createDataFrame([("x" * 1000,), (None,)], "text string").crossJoin(spark.range(100))
    assert [substrings.part_count(texts, size) for size in (1 << 20, 5000)] == [4, 20]
    assert substrings.part_count(texts.where("false")) == 4


def test_mix_meets_its_targets(docs):
    mix = mixing.DocumentMix(docs, block_words=8)
    rows = mix.taken().collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        taken = sum(r.taken for r in rows if r.target == target)
        sources = len({r.source_size for r in rows if r.target == target})
        assert abs(taken - sources * target) <= 8 * sources
    assert sum(r.words for r in mix.blocks().collect()) == sum(r.taken for r in rows)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.DocumentMix(docs.repartition(3), block_words=8).taken().collect()))


def test_a_single_source_is_taken_once(spark):
    rows = [(1, "a b", "s"), (None, "c d", "s"), (2, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(map(repr, map(tuple, mixing.DocumentMix(docs).whole_documents().collect()))) == sorted(map(repr, rows))


def test_repeated_empty_documents_stay_apart(spark):
    rows = [(1, "a b c", "s"), (2, None, "s"), (2, None, "s"), (None, " ", "s"), (None, " ", "s")]
    taken = mixing.DocumentMix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).taken()
    assert sorted(r["size"] for r in taken.collect()) == [0, 0, 0, 0, 3]


def test_targets_are_shared_out_again_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 10, 3), ("c", 100, 1)], "source string, source_size long, weight int")
    assert {r.source: r.target for r in mixing.source_targets(sizes, 2).collect()} == {"a": 20.0, "b": 20.0, "c": 80.0}


def test_shards_are_a_permutation(docs):
    rows = sharding.shard_rows(docs.drop("shard"), "doc_id", ["doc_id", "text"], 8).collect()
    assert sorted((r.slot, r.shard) for r in rows) == [divmod(i, 8) for i in range(len(rows))]


def test_archives_round_trip_and_detect_damage(spark):
    pages = [(i, f"http://x/ü?{i}", "é" * 60 if i % 3 else f"page {i}") for i in range(9)] + [(9, None, None), (None, "u", "é" * 60)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = fresh_dir(spark, "warc-test")
    records = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, folder), folder).collect()}
    assert len(records) == 11 and records["1"].record_type == "response" and bytes(records["0"].payload) == b"page 0"
    assert {r.refers_to for r in records.values() if r.record_type == "revisit"} == {"1"} and records["2"].payload_bytes == 120
    record = warc.record_bytes("1", None, b"text", "0" * 64, None, "2024-01-01T00:00:00Z")
    for damaged in (record, record[:-9]):  # a wrong digest, and a record that is cut off
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))


def test_language_of_held_out_documents(spark, small_dir):
    from rateweave.llm.tables import load
    truth = {r.doc_id: r.lang for r in load(spark, small_dir, "documents").collect()}
    held_out = [r for r in language.document_languages_job(spark, small_dir).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out) > 100
    many = language.codewords(40)
    assert min((a != b).sum() for i, a in enumerate(many) for b in many[:i]) > 15


def test_odd_texts_have_no_language(spark, docs):
    model = language.fit_language_model(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.identify_language(docs, model).collect()} == {"und"}


def test_main_text():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a>Menu</a></ul></nav><div class="side ad-box"><div>Buy</div> now</div>
      <main><h1>A &amp; B</h1><p>one <b>bo</b>ld<br>two &lt; three<div id="comments"><p>First!</p></div><p>a < b</main>
      <footer>&copy; x</footer>"""
    assert pagetext.main_text(page) == "A & B one bold two < three a < b"
    plain = "<p>Title</p><p>" + "it was the best of times and it was the worst of times " * 3 + "</p><p><a>About us</a></p>"
    assert pagetext.main_text(plain).startswith("Title it was") and "About" not in pagetext.main_text(plain)
    assert [pagetext.main_text(t) for t in (None, "", "<", "<p", "<!-- x", "<script>x")] == ["", "", "", "", "", ""]


@pytest.mark.parametrize("page", [
    "<head><title>T</title><body><article>{}</article>",
    "<head><title>T<body><article>{}</article>",
    "<head><title>The <p> tag</title><article>{}</article>",
    "<div class='content-sidebar-wrap'><article>{}</article><div class=sidebar>Side</div></div>",
    "<div class='page has-sidebar'><p>{}</p></div><div class='site-footer'>Foot</div>",
    "<div class=widget><article>{}</article></div>",
    "<form><nav>Menu</nav><main>{}</main></form>",
    "<form><nav>Menu</nav><h1>{}</h1></form>",
    "<article>{}</article><div id=comments><article>First!</article></div><form>Your name</form>",
])
def test_wrappers_do_not_hide_the_main_text(page):
    text = "It was the best of times and it was the worst of times, and we had it all before us."
    assert pagetext.main_text(page.format(text)) == text


def test_main_text_without_markup_for_it():
    around = "<nav><a>Menu</a></nav>{}<footer>Imprint</footer>"
    polish = "Komisja poinformowała we wtorek, że ponownie rozważy plany budowy nowego mostu, które skrytykowali mieszkańcy."
    russian = "Комиссия сообщила во вторник, что снова рассмотрит планы строительства моста, которые критиковали жители."
    for text in (polish, russian):
        assert pagetext.main_text(around.format(f"<h1>Most</h1><p>{text}</p>")) == f"Most {text}"
    assert pagetext.main_text(around.format("<h1>Opening hours</h1><p>Daily from nine.</p>")) == "Opening hours Daily from nine."
    assert pagetext.main_text("<p><a>Home</a></p><h1>Closed</h1><p>Back soon.</p><p><a>About</a></p>") == "Closed Back soon."
    prose = "It was the best of times and it was the worst of times, and we had it all before us. " * 3
    tags = "<p>" + "bridges rivers engineering concrete steel " * 3 + "</p>"
    assert pagetext.main_text(f"<p>{prose}</p>{tags}") == prose.strip()


def test_near_copies_are_not_all_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(12)
    base = [f"word{i}" for i in range(150)]
    texts = []
    for i in range(600):
        edited = list(base)
        edited[rng.randrange(150)] = f"edit{i}"
        texts.append(" ".join(edited))
    texts.append(" ".join(base[:130]))  # a partner that isn't similar enough to all others
    monkeypatch.setattr(neardup, "_BLOCK_DOCUMENTS", 20)
    sent, groups = [], neardup.groups_across_parts
    monkeypatch.setattr(neardup, "groups_across_parts", lambda *args: sent.append(groups(*args)) or sent[-1])
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {row["component_id"] for row in found.collect()} == {0}
    assert sent[0].count() < 3 * len(texts)  # comparing all blocks in pairs takes 30 copies of each text


def test_broken_tags_and_signs_lose_no_text():
    # Made-up markup with stray and unclosed quotes.
    page = '<article><a title="5" tall">Alpha</a> middle text is here <a title="6" tall">Beta</a> end</article>'
    assert pagetext.main_text(page) == "Alpha middle text is here Beta end"
    assert pagetext.main_text("<article><p data-x=it's>One</p> two <p data-y=it's>three</p></article>") == "One two three"
    assert pagetext.main_text('<article><p title="a > b">One</p><p title="never closed>two</p></article>') == "One two"
    prose = "It was the best of times and it was the worst of times, and we had it all before us. "
    assert "1999" in pagetext.main_text(f"<p>{prose}The \N{COPYRIGHT SIGN} 1999 notice was in it.</p><p>\N{COPYRIGHT SIGN} 2020 Us</p>")
    assert "2020" not in pagetext.main_text(f"<p>{prose}</p><p>\N{COPYRIGHT SIGN} 2020 Us</p>")


def test_text_rules_decide_most_blocks(data_root):
    import pyarrow.parquet as pq
    reasons = Counter(reason for page in pq.read_table(f"{data_root}/sf0.01/pages.parquet").column("html").to_pylist()
                      for _, reason in pagetext.label_blocks(pagetext.page_blocks(page or "")))
    assert reasons["text"] > 0.6 * sum(reasons.values()) > 1000


def test_long_page_of_short_blocks():
    page = "<ul>" + "<li>one<p>" * 100_000 + "</ul><p>" + "and so it was with them " * 9 + "</p>"
    assert pagetext.main_text(page).count("one") == 100_000


def test_different_words_never_count_as_equal(spark):
    # "plumless" and "buckeroo" have the same CRC-32.
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join([*words[:20], word, *words[20:34]]) for word in ("plumless", "buckeroo")] + ["plumless", "buckeroo"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {row["n_removed"] for row in substrings.remove_repeated_passages(docs).collect()} == {0}
    found = neardup.near_duplicates(docs.where("doc_id > 1")).collect()
    assert all(row["doc_id"] == row["component_id"] for row in found)


def test_empty_tables(spark, docs):
    none, items = docs.where("false"), spark.createDataFrame([], "item_id bigint, text string")
    results = [credentials.find_secrets(none), quality.keep_good_documents(none), neardup.near_duplicates(none),
               decontaminate.find_benchmark_passages(none, items), mixing.DocumentMix(none).taken(),
               substrings.remove_repeated_passages(none), sharding.shard_rows(none.select("doc_id", "text"), "doc_id", ["doc_id"], 8)]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontaminate.find_benchmark_passages(docs, items).where("n_hit > 0").count() == 0
