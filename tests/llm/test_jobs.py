"""The columns of the corpus jobs on a small folder of tables, against plain Python readings.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from oddsframe.llm import jobs


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(count))


SHARED = words(100, 45)
TEXTS = {0: None, 1: "", 2: "Zwei Wörter", 3: SHARED + " " + words(3, 30), 4: words(4, 20) + "\n" + SHARED,
         5: "same line here\nsame line here\n" + words(5, 60), 6: "# $$ | x " * 30, 7: words(7, 80).title(),
         **{i: words(i, 70) for i in range(8, 40)}}
ITEMS = {1: SHARED.upper(), 2: "zwei  wörter!", 10: SHARED + " more", 3: None, 4: "?"}
PAGES = {1: None, 2: "<p>ü</p>" * 30, 3: "short", 4: "<p>ü</p>" * 30, 5: "short", 6: "<b>" * 40}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in [
            ("documents", list(TEXTS.items()), "doc_id long, text string"),
            ("benchmark", list(ITEMS.items()), "item_id long, text string"),
            ("labels", [(i, int(i != 6)) for i in TEXTS], "doc_id long, quality int"),
            ("pages", [(i, f"http://x/{i}", h) for i, h in PAGES.items()],
             "page_id long, url string, html string")]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_carry_sizes_and_checksums(spark, tables):
    found = by_id(jobs.shard_documents(spark, tables))
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in TEXTS.items()}
    places = collections.defaultdict(list)
    for r in found.values():
        places[r["shard"]].append(r["slot"])
    assert set(places) == set(range(8)) and {len(p) for p in places.values()} == {5}
    assert all(sorted(p) == list(range(5)) for p in places.values())


def test_contamination_counts_words_and_items(spark, tables):
    def plain(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    owners = collections.defaultdict(set)
    for item, text in ITEMS.items():
        w = plain(text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            owners[tuple(w[i:i + 10])].add(str(item))
    for doc, r in by_id(jobs.benchmark_contamination(spark, tables)).items():
        w, hit, items = plain(TEXTS[doc]), set(), set()
        for i in range(len(w)):
            for size in {len(k) for k in owners}:
                if tuple(w[i:i + size]) in owners:
                    hit |= set(range(i, min(i + size, len(w))))
                    items |= owners[tuple(w[i:i + size])]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_token_digests_equal_the_tokenizers_library(spark, tables):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, r in by_id(jobs.document_tokens(spark, tables)).items():
        ids = library.encode(TEXTS[doc] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha(np.array(ids, "<u4").tobytes()),
            sha(library.decode(ids, skip_special_tokens=False)))


def test_removed_passages_are_counted(spark, tables):
    split = {i: (t or "").split() for i, t in TEXTS.items()}
    count = collections.Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    for doc, r in by_id(jobs.repeated_passage_removal(spark, tables)).items():
        w = split[doc]
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(w), len(gone), sha(kept))


def test_quality_is_scored_for_all_and_learned_from_two_thirds(spark, tables):
    found = by_id(jobs.document_quality(spark, tables))
    assert set(found) == set(TEXTS)
    for doc, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(doc).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_rules_report_counts_and_fixed_limits(spark, tables):
    for doc, r in by_id(jobs.document_rules(spark, tables)).items():
        text = TEXTS[doc] or ""
        w, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        runs = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        again = {i + j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_archived_pages_refer_to_the_first_copy(spark, tables):
    for page, r in by_id(jobs.archived_pages(spark, tables), "page_id").items():
        payload = (PAGES[page] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), sha(payload))
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if page == 4 else ("response", None))
