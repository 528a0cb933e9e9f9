"""The corpus operators on small tables with odd rows, against plain Python readings.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import gzip
import hashlib
import io
import json
import math
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddsframe.llm import (bpe, decontamination, language_model, line_dedup, near_duplicates,
                           quality_classifier, quality_rules, repeated_passages, sharding,
                           text_statistics, web_archive)

SCHEMA = "doc_id long, text string, n_words string, score string, lang string"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base, shared = words(1, 120), words(2, 60)
    changed = base.split()
    changed[60] = "other"
    return {1: base, 2: " ".join(changed), 3: base, 4: shared + " " + words(3, 40) + "\nThe end",
            5: words(4, 30) + "\n" + shared + "\n" + shared, 6: "", 7: None, 8: "one two", 9: " \t\n ",
            10: "é" * 50 + " " + words(5, 3000), 11: "a a a a a a", 12: words(6, 200).upper()}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Texts with a column that clashes with the operators' own, as null and filled."""
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    rows = spark.createDataFrame([(i % 90 or None, "same") for i in range(203)],
                                 "doc_id long, word string")
    found = sharding.shard_rows(rows, "doc_id", 8, seed=3)
    slots = collections.defaultdict(list)
    for r in found.collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [25] * 5 + [26] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_rows(rows.repartition(7), "doc_id", 8, seed=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))
    assert sharding.shard_rows(rows.limit(0), "doc_id", 8).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 10, 97, 1000])
def test_permutation_reaches_every_place_once(spark, total):
    places = spark.range(total).select(sharding.permuted(F.col("id"), F.lit(total), 5)).collect()
    assert sorted(p[0] for p in places) == list(range(total))


def test_repeated_lines_match_brute_force(documents, texts, nothing):
    seen, expected = [], {}
    for doc, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            w = line.split()
            runs = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
            if not (runs and any(len(runs & s) >= 0.8 * len(runs | s) for s in seen)):
                kept.append(line)
            if runs:
                seen.append(runs)
        expected[doc] = None if text is None else "\n".join(kept)
    found = by_id(line_dedup.remove_repeated_lines(documents))
    assert {k: r["text"] for k, r in found.items()} == expected
    assert found[3]["n_removed_lines"] == 1 and found[3]["n_words"] == "x"
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_repeated_short_lines_go(spark):
    rows = [(1, "Read more\n\none two three four"), (2, "Read more\n\nRead\nRead more now"),
            (3, "one  two three four\nRead\none two three four five\n")]
    found = by_id(line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: r["text"] for k, r in found.items()} == {
        1: rows[0][1], 2: "\nRead\nRead more now", 3: "one two three four five\n"}


def test_rows_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    rows = [(i, t) for i in (None, 7) for t in (f"first {i}\nshared {i}", f"shared {i}\nlast {i}")]
    found = line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lines = [line for r in found for line in r["text"].split("\n") if line]
    assert sorted(lines) == sorted({line for _, t in rows for line in t.split("\n")})
    assert sum(r["n_removed_lines"] for r in found) == 2


def test_lines_of_one_family_match_brute_force(spark):
    """Lines changed a little, a lot and around a shared passage; column names that clash."""
    draw, rows = random.Random(5), []
    base = [words(i, 30 + 40 * i).split() for i in range(4)]
    for doc in range(60):
        lines = []
        for line in draw.sample(base, 3):
            line = list(line)
            for _ in range(draw.choice((0, 1, 1, 2, 4))):
                line[draw.randrange(len(line))] = "new%d" % draw.randrange(9)
            lines.append(" ".join(line[draw.choice((0, 0, 9)):]))
        rows.append((doc, "\n".join(lines), "x", "y"))
    seen, expected = [], {}
    for doc, text, *_ in rows:
        kept = []
        for line in text.split("\n"):
            w = line.split()
            runs = {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
            if not any(5 * len(runs & s) >= 4 * len(runs | s) for s in seen):
                kept.append(line)
            seen.append(runs)
        expected[doc] = "\n".join(kept)
    found = by_id(line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string, gone string, text_key string")))
    assert {k: r["text"] for k, r in found.items()} == expected
    assert {(r["gone"], r["text_key"]) for r in found.values()} == {("x", "y")}


def test_benchmark_text_is_found_whole_and_in_blocks(spark, documents, texts, nothing):
    items = [(0, " ".join(texts[4].split()[:30]).upper()), (1, "Two!"), (2, None), (3, "..."),
             (4, words(99, 50)), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = by_id(decontamination.find_benchmark_text(documents, benchmark))
    blocks = by_id(decontamination.find_benchmark_text(documents, benchmark, index_bytes=100))
    for found in (whole, blocks):
        assert [tuple(s) for s in found[4]["hit_spans"]] == [(0, 30)]
        assert [tuple(s) for s in found[5]["hit_spans"]] == [(30, 60), (90, 120)]
        assert [tuple(s) for s in found[8]["hit_spans"]] == [(0, 2)] and found[8]["item_ids"] == ["1"]
        assert found[7]["n_words"] == 0 and found[1]["hit_spans"] == [] and found[5]["item_ids"] == ["0"]
    clean = decontamination.remove_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and {r["n_words"] for r in clean.collect()} == {"x"}
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - {4, 5, 8}
    cut = by_id(decontamination.remove_contaminated(documents, benchmark, whole_documents=False))
    assert cut[8]["text"] == "" and cut[1]["text"] == texts[1] and len(cut) == len(texts)
    assert decontamination.find_benchmark_text(nothing, benchmark.limit(0)).count() == 0


def test_window_index_equals_a_plain_scan():
    draw = random.Random(7)

    def text(most):
        return " ".join(draw.choices(["a", "b", "B.", "cd", "é", "--"], k=draw.randrange(most)))

    for _ in range(300):
        items = [(str(i % 5), text(9).encode()) for i in range(draw.randrange(7))]
        doc = text(30).encode()
        found, hit, owners = text_words(doc), set(), set()
        for name, item in items:
            w = text_words(item)
            size = min(4, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(found)):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    owners.add(name)
        count, spans, names = decontamination.WindowIndex(items, 4).scan(doc)
        assert (count, names) == (len(found), owners)
        assert {i for a, b in spans for i in range(a, b)} == hit


def text_words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.decode().lower())


def test_language_model_counts_are_exact(documents, texts, nothing):
    found = by_id(language_model.score_texts(documents, F.col("doc_id") == 2))
    tokens = {i: (t or "").lower().split() + ["\n"] for i, t in texts.items()}
    count = collections.Counter(w for i, ws in tokens.items() if i != 2 for w in ws)
    total = sum(count.values())
    for doc, ws in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws)
        assert found[doc]["base_score"] == pytest.approx(base)
        assert found[doc]["n_known"] == sum(w in count for w in ws)
        assert found[doc]["train_tokens"] == total and found[doc]["score"] < 0
        assert found[doc]["held_out"] == (doc == 2)
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_language_model_predicts_held_out_texts(spark):
    """Ten common words are each followed by words of their own."""
    draw = random.Random(0)
    pairs = [[f"w{c} x{c}{draw.randrange(9)}" for c in draw.choices(range(10), k=50)]
             for _ in range(300)]
    rows = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pairs)],
                                 "doc_id long, text string")
    held = language_model.score_texts(rows, F.col("doc_id") % 10 == 0).where("held_out")
    base, score, tokens = held.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    # Knowing the word before, a following word is one of nine rather than of ninety.
    assert (score - base) / tokens > 0.4


def test_language_model_knows_what_follows_rare_words(spark):
    """Each of 900 words is always followed by the same word, and makes up less than a 2000th of all."""
    rows = [(i, f"a{i % 900} b{i % 900}") for i in range(9000)]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    held = language_model.score_texts(rows, F.col("doc_id") < 900).where("held_out")
    base, score = held.agg(F.avg("base_score"), F.avg("score")).first()
    # Of three tokens only the first is hard to foresee.
    assert score - base > 2.5


@pytest.mark.parametrize("block", [24 << 20, 400])
def test_language_model_probabilities_add_up_to_one(spark, monkeypatch, block):
    """Held-out texts of up to two words give all transitions, up to a change of scale that
    keeps eigenvalues; the largest is one if the words after every word add up to one."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    draw, known = random.Random(3), [f"w{i}" for i in range(8)]
    train = [" ".join(draw.choices(known, range(1, 9), k=20)) for _ in range(60)]
    every = [*known, "unknown"]
    asked = ["", *every, *[f"{a} {b}" for a in every for b in every]]
    rows = spark.createDataFrame(list(enumerate(asked + train)), "doc_id long, text string")
    found = by_id(language_model.score_texts(rows, F.col("doc_id") < len(asked)))
    chance = {t: 10 ** found[i]["score"] for i, t in enumerate(asked)}
    moves = np.array([[chance[""], *[chance[b] for b in every]],
                      *[[1, *[chance[f"{a} {b}"] / chance[a] for b in every]] for a in every]])
    assert max(abs(np.linalg.eigvals(moves))) == pytest.approx(1, abs=1e-5)


def test_near_duplicates_match_brute_force(spark, documents, texts, nothing):
    found = by_id(near_duplicates.find_near_duplicates(documents))
    sets = {i: set(near_duplicates.shingles((t or "").encode()).tolist()) for i, t in texts.items()}
    for a in texts:
        links = [b for b in texts if b != a and sets[a]
                 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
        assert found[a]["n_links"] == len(links) and found[a]["class_id"] == min([a, *links])
    kept = near_duplicates.keep_one_of_each(documents)
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {2, 3}
    assert near_duplicates.find_near_duplicates(nothing).count() == 0
    odd = spark.createDataFrame([(None, texts[1]), (5, texts[1]), (5, texts[2])],
                                "doc_id long, text string")
    assert [r["class_id"] for r in near_duplicates.find_near_duplicates(odd).collect()] == [5] * 3


def test_blocks_of_a_large_group_find_the_same_links(documents, monkeypatch):
    whole = sorted(near_duplicates.find_near_duplicates(documents).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 1)
    assert sorted(near_duplicates.find_near_duplicates(documents).collect()) == whole


def test_documents_are_signed_together_as_each_alone(monkeypatch, texts):
    """Many small documents take one pass of the hash functions; those without words take none."""
    passes, band_keys = [], near_duplicates.band_keys
    monkeypatch.setattr(near_duplicates, "add_columns", lambda frame, fields, sign, **_: sign)
    monkeypatch.setattr(near_duplicates, "band_keys",
                        lambda sets, *shape: passes.append(len(sets)) or band_keys(sets, *shape))
    sign = near_duplicates.sign_documents(None, 24, 5)
    batch = [(t or "").encode() for t in texts.values()]
    nodes, keys = sign(batch)
    assert passes == [len(texts) - 3]
    keys = dict(zip(texts, keys, strict=True))
    assert [i for i in texts if keys[i] is None] == [6, 7, 9]
    assert set(keys[1]) == set(keys[3]) and set(keys[1]) & set(keys[2])
    assert not set(keys[1]) & set(keys[12])
    monkeypatch.setattr(near_duplicates, "SIGN_SHINGLES", 1)
    alone = sign(batch)
    assert len(passes) == 1 + len(texts) - 3 and alone[0] == nodes
    assert str(alone[1]) == str([*keys.values()])
    assert sign([]) == [[], []]


def test_distinct_shingles_are_sorted(texts):
    repeated = near_duplicates.shingles(" ".join([texts[1]] * 3).encode())
    assert (repeated[1:] > repeated[:-1]).all() and len(repeated) == 120
    assert len(near_duplicates.shingles(b"a a a a a a")) == len(near_duplicates.shingles(b"a")) == 1


def test_chosen_bands_reach_the_recall():
    bands, rows = near_duplicates.band_shape(0.8, 0.9999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= 0.9999
    with pytest.raises(ValueError):
        near_duplicates.band_shape(0.1, 0.9999, 10)


def test_tokens_equal_the_tokenizers_library(spark, documents, texts, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), bpe.load_encoder(spark, path)
    odd = documents.unionByName(spark.createDataFrame(
        [(99, "It's 12  new lines\r\n\n <|endoftext|>x \x1c\x85 \U0001F600", "", "", "")], SCHEMA))
    for row in bpe.decode_tokens(bpe.encode_texts(odd, encoder), encoder).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded_text"] == (row["text"] or "")
    assert bpe.token_digests(nothing, encoder).count() == 0


@pytest.mark.parametrize("block", [20_000, 1])
def test_repeated_passages_match_brute_force(documents, texts, nothing, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    split = {i: (t or "").split() for i, t in texts.items()}
    count = collections.Counter(tuple(w[i:i + 35]) for w in split.values()
                                for i in range(len(w) - 34))
    for doc, row in by_id(repeated_passages.remove_repeats(documents)).items():
        w, stay = split[doc], [True] * len(split[doc])
        for i in range(len(w) - 34):
            if count[tuple(w[i:i + 35])] > 1:
                stay[i:i + 35] = [False] * 35
        assert row["kept_text"] == " ".join(x for x, s in zip(w, stay) if s)
        assert row["n_removed"] == stay.count(False)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_statistics_of_odd_texts():
    def counts(text):
        return dict(zip(text_statistics.COUNTS, text_statistics.describe(text.encode())))
    assert set(counts("").values()) == {0}
    assert counts("a a a a")["n_repeat_words"] == 4 and counts("a b c a b")["n_repeat_words"] == 0
    assert counts("é# b\n\né# b\n")["n_dup_lines"] == 1 and counts("é# b")["word_chars"] == 3


def labelled(spark):
    rows = [(i, words(i, 80) if i % 4 else "$$$ " * (20 + i), int(i % 4 > 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return frame.drop("quality"), frame.drop("text")


def test_classifier_separates_held_out_texts(spark, documents, nothing):
    texts, labels = labelled(spark)
    model = quality_classifier.fit_quality_model(texts.where("doc_id < 160"), labels.where("doc_id < 160"))
    scores = quality_classifier.score_quality(texts.where("doc_id >= 160"), model).join(labels, "doc_id")
    assert scores.where("(score >= 0.5) != (quality = 1)").count() == 0
    odd = quality_classifier.score_quality(documents, model)
    assert odd.where("score between 0 and 1").count() == documents.count()
    blank = quality_classifier.fit_quality_model(nothing, labels.limit(0))
    assert quality_classifier.score_quality(documents, blank).where("score = 0.5").count() == 12


def test_fit_reaches_the_least_non_negative_risk(spark):
    """The risk is convex, so no change of the weights in any direction may lower it."""
    draw = np.random.default_rng(1)
    values, trusted = draw.random(400), np.arange(400) < 150
    values[trusted] = np.sqrt(values[trusted])
    measured = spark.createDataFrame([(float(v), bool(t)) for v, t in zip(values, trusted)],
                                     "upper_share double, trusted boolean")
    ramps = [("upper_share", 0.0, 0.5), ("upper_share", 0.5, 0.5)]
    x = np.stack([np.clip(values / 0.5, 0, 1), np.clip((values - 0.5) / 0.5, 0, 1), np.ones(400)], 1)

    def risk(weights, prior):
        wrong = np.logaddexp(0, x @ weights)
        return (prior * np.logaddexp(0, -x @ weights)[trusted].mean()
                + max(0, wrong.mean() - prior * wrong[trusted].mean())
                + quality_classifier.DECAY / 2 * weights @ weights)

    for prior in (0.4, 0.95):
        best = quality_classifier.fit_risk(measured, ramps, prior)
        others = [best + size * draw.normal(size=3) for size in (0.01, 0.1, 1) for _ in range(100)]
        assert risk(best, prior) <= min(risk(o, prior) for o in others) + 1e-4


def test_rules_separate_texts_and_read_as_conditions(spark, documents, nothing):
    texts, labels = labelled(spark)
    rules = quality_rules.learn_rules(texts, labels)
    judged = quality_rules.apply_rules(texts, rules).join(labels, "doc_id")
    assert judged.where("(rejected_by is null) != (quality = 1)").count() == 0
    assert str(rules).startswith("reject if ") and str(rules).endswith("else keep")
    none = quality_rules.learn_rules(nothing, labels)
    assert quality_rules.apply_rules(documents, none).where("rejected_by is null").count() == 12


def test_archives_return_what_was_written(spark, tmp_path):
    long, folder = "<p>é</p>" * 40, f"file://{tmp_path}/archives"
    rows = [(3, "http://a/{x} y\r\n", long), (1, None, long), (2, "b", None), (4, "c", "short"),
            (5, "d", "short"), (6, "e", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = web_archive.write_archives(web_archive.refer_repeats(pages), folder).checkpoint()
    records = web_archive.read_archives(written)
    payloads = {int(r["page_id"]): r["payload"] for r in records.collect()}
    assert payloads == {i: (h or "").encode() if i not in (3, 6) else None for i, _, h in rows}
    for r in web_archive.describe_records(records).collect():
        payload = (dict((i, h) for i, _, h in rows)[int(r["page_id"])] or "").encode()
        assert r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert r["payload_bytes"] == len(payload)
        assert r["refers_to"] == ("1" if r["page_id"] in "36" else None)
    empty = web_archive.write_archives(web_archive.refer_repeats(pages.limit(0)), folder + "2")
    assert web_archive.read_archives(empty).count() == 0


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data, body = io.BytesIO(), os.urandom(500)
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("archive/a.warc.gz", body)
        archive.writestr("indexes/i.cdxj", "x 1 " + json.dumps({"offset": 7, "length": 20}))
    file = pa.PythonFile(io.BytesIO(data.getvalue()), "r")
    (start, length), = web_archive.record_places(file, len(data.getvalue()))
    assert data.getvalue()[start:start + length] == body[7:27]


def test_archives_of_other_layouts_are_read(spark, tmp_path):
    """Two record members, one of them not gzipped, a compressed index with a secondary one."""
    def record(name, kind, media, block):
        return (f"WARC/1.0\r\nWARC-Type:{kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\n"
                f"Content-Type: {media}\r\nContent-Length: {len(block)}\r\n\r\n"
                ).encode() + block + b"\r\n\r\n"
    http = record("a", "response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\nbody")
    first = gzip.compress(record("0", "warcinfo", "text/plain", b"x")) + gzip.compress(http)
    second = record("b", "resource", "text/plain", b"one\r\n\r\ntwo")
    skipped = len(gzip.compress(record("0", "warcinfo", "text/plain", b"x")))
    lines = [{"offset": skipped, "length": len(first) - skipped, "filename": "one.warc.gz"},
             {"offset": "0", "length": str(len(second)), "filename": "two.warc"}]
    index = "".join(f"com,example)/ 2020 {json.dumps(line)}\n" for line in lines).encode()
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as archive:
        archive.writestr("archive/one.warc.gz", first)
        archive.writestr("archive/two.warc", second)
        archive.writestr("indexes/index.cdx.gz", gzip.compress(index))
        archive.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
        archive.writestr("indexes/index.idx", '!meta 0 {"format": "cdxj-gzip-1.0"}\n'
                         'com,example)/ 2020 {"offset": 0, "length": 9, "filename": "index.cdx.gz"}\n')
    found = web_archive.read_archives(spark.createDataFrame([(f"file://{tmp_path}/a.wacz",)], "archive string"))
    assert sorted((r["page_id"], r["record_type"], bytes(r["payload"])) for r in found.collect()) == [
        ("urn:uuid:a", "response", b"body"), ("urn:uuid:b", "resource", b"one\r\n\r\ntwo")]
