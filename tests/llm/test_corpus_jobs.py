"""Whole corpus jobs over stored tables: every column against a plain Python version or the law it obeys."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from rateweave.llm import credentials, decontaminate, language, mixing, neardup, pagetext, quality, sharding, substrings, warc
from rateweave.llm.tables import load

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_root):
    """The tables with nulls and repeated rows where they exist, else the smallest ones."""
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {row.doc_id: row for row in load(spark, folder, "documents").collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def by_id(result, documents, id_col="doc_id"):
    rows = result.collect()
    found = {row[id_col]: row for row in rows}
    assert len(rows) == len(documents) and found.keys() == documents.keys()
    return found


def test_secret_findings(spark, folder, documents):
    kinds = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    for doc_id, row in by_id(credentials.secret_findings_job(spark, folder), documents).items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern) in enumerate(kinds.items())
                 for m in re.finditer(pattern, documents[doc_id].text or "", re.ASCII) if len(m[1]) >= least[kind]]
        listed = [span for _, _, span in sorted(spans)]
        counts = Counter(span.split(":")[0] for span in listed)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind in kinds)
        assert row.base_sha256 == digest(",".join(listed))
        assert set(listed) <= set(row.spans.split(","))


def test_benchmark_passages(spark, folder, documents):
    def item_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item in load(spark, folder, "benchmark").collect():
        found = item_words(item.text)
        for start in range(max(len(found) - 10, 0) + 1 if found else 0):
            windows[tuple(found[start:start + 10])].add(str(item.item_id))
    lengths = {len(window) for window in windows}
    for doc_id, row in by_id(decontaminate.benchmark_passages_job(spark, folder), documents).items():
        found, hit, items = item_words(documents[doc_id].text), set(), set()
        for length in lengths:
            for start in range(len(found) - length + 1):
                window = tuple(found[start:start + length])
                if window in windows:
                    hit.update(range(start, start + length))
                    items |= windows[window]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(found), len(hit), len(items), bool(hit))
        assert row.items_sha256 == digest(",".join(sorted(items)))


def test_mixed_documents(spark, folder, documents):
    sizes = Counter()
    for row in documents.values():
        sizes[row.source] += len(words(row.text))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    full, targets = set(), {}
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        shared = sum(weights[s] for s in sources if s not in full)
        targets = {s: 3 * sizes[s] if s in full else rest * weights[s] / shared for s in sources}
        above = {s for s in sources if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    taken = Counter()
    for doc_id, row in by_id(mixing.mixed_documents_job(spark, folder), documents).items():
        source = documents[doc_id].source
        assert (row["size"], row.source_size) == (len(words(documents[doc_id].text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row["size"]
        taken[source] += row.taken
    for source in sources:
        assert taken[source] == pytest.approx(targets[source], rel=0.01, abs=1)


def test_quality_measures(spark, folder, documents):
    kept = 0
    for doc_id, row in by_id(quality.quality_measures_job(spark, folder), documents).items():
        text = documents[doc_id].text or ""
        found = words(text)
        lines = Counter(line for line in text.split("\n") if words(line))
        runs = list(zip(found, found[1:], found[2:], strict=False))
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered))
        assert row.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert not (row.base_failed and row.kept)
        kept += row.kept
    assert kept > len(documents) / 2


def test_repeated_passages(spark, folder, documents):
    found = {doc_id: words(row.text) for doc_id, row in documents.items()}
    windows = Counter(tuple(w[i:i + 35]) for w in found.values() for i in range(len(w) - 34))
    for doc_id, row in by_id(substrings.repeated_passages_job(spark, folder), documents).items():
        own = found[doc_id]
        gone = {i + k for i in range(len(own) - 34) if windows[tuple(own[i:i + 35])] > 1 for k in range(35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_sha256 == digest(" ".join(word for i, word in enumerate(own) if i not in gone))


def test_document_shards(spark, folder, documents):
    rows = by_id(sharding.document_shards_job(spark, folder), documents)
    slots = defaultdict(list)
    for doc_id, row in rows.items():
        text = (documents[doc_id].text or "").encode()
        size = 1 if documents[doc_id].text is None else len(text) + 1
        assert (row["size"], row.text_crc32, row.law) == (size, zlib.crc32(text), "rows")
        assert row.grown_shard is None
        slots[row.shard].append(row.slot)
    assert slots.keys() <= set(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    counts = [len(slots[shard]) for shard in range(8)]
    assert max(counts) - min(counts) <= 1


def test_archived_pages(spark, folder):
    pages = {row.page_id: (row.html or "").encode() for row in load(spark, folder, "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    for page_id, row in by_id(warc.archived_pages_job(spark, folder), pages, "page_id").items():
        payload = pages[page_id]
        original = first[payload] if len(payload) >= 100 else page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if original == page_id else ("revisit", original))


def test_document_languages(spark, folder, documents):
    right = known = 0
    learned = {row.lang for row in documents.values() if row.lang is not None}
    for doc_id, row in by_id(language.document_languages_job(spark, folder), documents).items():
        text, lang = documents[doc_id].text, documents[doc_id].lang
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert row.lang_pred == "und"
            continue
        assert row.lang_pred in learned
        if row.held_out and lang is not None:
            known += 1
            right += row.lang_pred == lang
    assert right >= 0.9 * known


def test_near_duplicates(spark, folder, documents):
    shingles = {}
    for doc_id, row in documents.items():
        own = words((row.text or "").translate(LOWER))
        shingles[doc_id] = {tuple(own[i:i + 3]) for i in range(max(len(own) - 2, 1))} if own else set()
    smallest = {doc_id: doc_id for doc_id in documents}

    def root(doc_id):
        while smallest[doc_id] != doc_id:
            doc_id = smallest[doc_id]
        return doc_id

    ordered = sorted((doc_id for doc_id in documents if shingles[doc_id]), key=lambda d: len(shingles[d]))
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if 100 * len(shingles[a]) < 85 * len(shingles[b]):
                break
            shared = len(shingles[a] & shingles[b])
            if 100 * shared >= 85 * (len(shingles[a]) + len(shingles[b]) - shared):
                low, high = sorted((root(a), root(b)))
                smallest[high] = low
    for doc_id, row in by_id(neardup.near_duplicates_job(spark, folder), documents).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(shingles[doc_id]), root(doc_id), root(doc_id) == doc_id)


def test_page_texts(spark, folder):
    pages = {row.page_id: row for row in load(spark, folder, "pages").collect()}
    with_text = 0
    for page_id, row in by_id(pagetext.page_texts_job(spark, folder), pages, "page_id").items():
        assert (row.url, row.n_chars) == (pages[page_id].url, len(row.text))
        assert row.text == " ".join(row.text.split(" ")).strip()
        assert not re.search(r"</?(p|div|script|style|a)\b", row.text)
        with_text += bool(row.text)
    assert with_text >= 0.9 * sum(bool(page.html) for page in pages.values())
