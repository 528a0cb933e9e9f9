"""Scoring texts with a hierarchical Pitman-Yor language model of the corpus itself.

The model is a Chinese restaurant franchise (Teh, 2006). Every word has a
restaurant for the words that follow it; these restaurants share one parent
restaurant, which draws on a uniform choice of words.

Texts are dealt into blocks, distinct (context, word) pairs into shards and
words into parts. Each sweep of the sampler seats the customers of all pairs,
shard by shard; parts then add up the tables of every restaurant and every word
over all shards, and all shards go on with the same totals. What crosses the
network is one entry per distinct pair or word of a block or shard, however
often it repeats.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.texts import word_hashes, write_down

# The pairs of a context with this share of the tokens are spread over all shards.
SPREAD_SHARE = 1 / 512
BLOCK_BYTES = 24 << 20
STRENGTH = 1.0
SWEEPS, KEPT = 5, 3
# Ends every text; no word holds white space.
END = b"\n"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What blocks, shards and parts send each other: packed arrays, and numbers to add up.
_MESSAGE = ("kind string, target long, sender long, a binary, b binary, c binary, d binary, "
            "numbers array<long>")


def _packed(array: np.ndarray) -> bytes:
    """An array's size in bytes, then its compressed bytes; nothing for an empty array."""
    if not len(array):
        return b""
    return array.nbytes.to_bytes(8, "little") + pa.compress(array.tobytes(), "zstd", asbytes=True)


def _array(packed: bytes, kind: type) -> np.ndarray:
    if not packed:
        return np.empty(0, kind)
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), kind)


def _messages(rows: list[tuple]) -> pa.Table:
    kind, target, sender, arrays, numbers = zip(*rows) if rows else [()] * 5
    blobs = [[_packed(x[i]) if i < len(x) else b"" for x in arrays] for i in range(4)]
    return pa.table({
        "kind": pa.array(kind, pa.string()), "target": pa.array(target, pa.int64()),
        "sender": pa.array(sender, pa.int64()),
        **{name: pa.array(blob, pa.binary()) for name, blob in zip("abcd", blobs)},
        "numbers": pa.array(numbers, pa.list_(pa.int64()))})


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([_array(b, kind) for b in table[column].to_pylist()]
                          or [np.empty(0, kind)])


def _parted(values: np.ndarray, table: pa.Table, column: str, width: int) -> list[np.ndarray]:
    """``values`` cut into as many as each row holds in ``column``, of ``width`` bytes each."""
    sizes = [int.from_bytes(b[:8], "little") // width for b in table[column].to_pylist()]
    return np.split(values, np.cumsum(sizes, dtype=np.int64)[:-1]) if sizes else []


def _of_kind(table: pa.Table, kind: str) -> pa.Table:
    return table.filter(pc.equal(table["kind"], kind))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    found = coded.dictionary.to_numpy(zero_copy_only=False)
    order = np.argsort(found)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return found[order], rank[coded.indices.to_numpy(zero_copy_only=False)]


def _distinct_pairs(first: np.ndarray, second: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The sorted distinct pairs of numbers below ``count``, and the place of each pair."""
    pairs, at = np.unique(first.astype(np.int64) * count + second, return_inverse=True)
    at = at.astype(np.int32)
    return (*(x.astype(np.int32) for x in np.divmod(pairs, max(count, 1))), at)


def _range_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` equal ranges each hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _spans(ranges: np.ndarray, count: int) -> list[tuple[int, slice]]:
    """The ranges that occur in a sorted array, and where each lies."""
    starts = np.searchsorted(ranges, np.arange(count + 1))
    return [(int(r), slice(starts[r], starts[r + 1])) for r in np.flatnonzero(np.diff(starts))]


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs (``word``, ``n``); A-Z count as a-z."""
    words = F.split(F.translate("text", _UPPER, _LOWER), "[\\x20\\x09-\\x0D]+")
    return (texts.select(F.explode(words).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count("*").alias("n")))


def _spread_contexts(texts: DataFrame) -> np.ndarray:
    """Contexts too common for one shard, judged by a 64th of the texts.

    This decides only where pairs are counted, not the result.
    """
    some = count_words(texts.where(F.pmod(F.xxhash64("text"), F.lit(64)) == 0))
    total = some.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = some.where(F.col("n") >= total * SPREAD_SHARE).select("word").collect()
    return word_hashes([*(r["word"].encode() for r in common), END])


def seat(customers: np.ndarray, chance: np.ndarray, discount: float, weight: np.ndarray,
         draw: np.random.Generator) -> np.ndarray:
    """Seat the customers of many dishes, each dish in turn from its first customer on.

    Returns the number of tables per dish. A customer opens a table with
    probability proportional to ``weight * chance`` (the parent's probability
    of the dish) and joins one in proportion to the customers already there,
    less ``discount`` per table. Past the first 64, customers come in groups of
    a 32nd of those seated.
    """
    tables = np.minimum(customers, 1)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        group = np.minimum(max(1, seated // 32) if seated > 64 else 1, customers[left] - seated)
        fresh = weight[left] * chance[left]
        opened = fresh / (fresh + seated - discount * tables[left])
        tables[left] += draw.binomial(group, opened)
        seated += max(1, seated // 32) if seated > 64 else 1
        left = left[customers[left] > seated]
    return tables


def _discount(once: int, twice: int) -> float:
    """The usual estimate from the numbers of dishes with one and with two customers."""
    return min(max(once / max(1, once + 2 * twice), 0.1), 0.95)


class _Block:
    """The tokens of a block of texts as places in its distinct words and pairs."""

    def __init__(self, table: pa.Table, shards: int, spread: np.ndarray):
        each = [word_hashes([*t.lower().split(), END])
                for t in table["text"].cast(pa.binary()).to_pylist()]
        self.lengths = np.array([len(e) for e in each])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words, self.word = _distinct(np.concatenate(each))
        # A text's first word follows the end of a text.
        before = np.roll(self.word, 1)
        before[self.starts] = np.searchsorted(self.words, word_hashes([END])[0])
        self.context, self.follower, self.pair = _distinct_pairs(before, self.word,
                                                                 len(self.words))
        near = np.where(np.isin(self.words, spread)[self.context], self.follower, self.context)
        shard = _range_of(self.words, shards)[near]
        # Pairs in the order of their shards.
        self.order = np.argsort(shard, kind="stable")
        self.shard = shard[self.order]


def _collect_pairs(table: pa.Table, parts: int) -> pa.Table:
    """Add up the pairs that blocks report to a shard.

    Tells each block where its pairs are (0: not in training, 1: there once, from 2 on:
    the pairs that occur repeatedly), and each part the first tables, one per pair.
    What blocks report on words goes on unchanged.
    """
    shard, reports = table["target"][0].as_py(), _of_kind(table, "words")
    table = _of_kind(table, "asked")
    contexts, context = _distinct(_joined(table, "a", np.uint64))
    words, word = _distinct(_joined(table, "b", np.uint64))
    context, word, at = _distinct_pairs(context, word, len(words))
    counts = np.bincount(at, _joined(table, "c", np.uint32), len(word)).astype(np.int64)
    again = counts > 1
    places = np.where(again, np.cumsum(again) + 1, counts).astype(np.int32)[at]
    rows = [("places", shard, block, [part], [])
            for block, part in zip(table["sender"].to_pylist(), _parted(places, table, "a", 8))]
    rows.append(("pairs", shard, shard, [contexts[context[again]], words[word[again]],
                                         counts[again].astype(np.uint32)],
                 [int((counts == 1).sum()), int((counts == 2).sum())]))
    once = counts == 1
    rows += _tables_by_part("once", shard, contexts[context[once]], words[word[once]],
                            np.ones(once.sum(), np.int64), parts)
    rows += _tables_by_part("tables", shard, contexts[context[again]], words[word[again]],
                            np.ones(again.sum(), np.int64), parts)
    sent = _messages(rows)
    return pa.concat_tables([sent, reports.select(sent.column_names).cast(sent.schema)])


def _tables_by_part(kind: str, shard: int, contexts: np.ndarray, words: np.ndarray,
                    tables: np.ndarray, parts: int) -> list[tuple]:
    """How many tables each word has as a restaurant and as a dish."""
    known, at = _distinct(np.concatenate([contexts, words]))
    owned = np.bincount(at[:len(contexts)], tables, len(known)).astype(np.uint32)
    served = np.bincount(at[len(contexts):], tables, len(known)).astype(np.uint32)
    return [(kind, part, shard, [known[s], owned[s], served[s]], [])
            for part, s in _spans(_range_of(known, parts), parts)]


def _first_words(table: pa.Table) -> pa.Table:
    """The words of a part with their count and their tables from pairs that occur once."""
    words, _ = _distinct(_joined(table, "a", np.uint64))
    asked, once = _of_kind(table, "words"), _of_kind(table, "once")
    place = np.searchsorted(words, _joined(asked, "a", np.uint64))
    counts = np.bincount(place, _joined(asked, "b", np.uint32), len(words)).astype(np.uint32)
    place = np.searchsorted(words, _joined(once, "a", np.uint64))
    owned, served = (np.bincount(place, _joined(once, c, np.uint32), len(words)).astype(np.uint32)
                     for c in "bc")
    part = table["target"][0].as_py()
    return _messages([("known", part, part, [words, counts, owned, served],
                       [int(counts.sum()), int((counts > 0).sum())])])


def _add_tables(known: pa.Table, tables: pa.Table, vocabulary: int, discount: float,
                parent_tables: int, seed: int) -> pa.Table:
    """Add up the tables of a part's words over all shards, and seat them in the parent.

    Shards name words by their hashes first, later by the steps between their
    places in the part, which they are told.
    """
    words, owned, served = (_joined(known, c, k) for c, k in
                            (("a", np.uint64), ("c", np.uint32), ("d", np.uint32)))
    if seed:
        place = np.concatenate([np.cumsum(_array(b, np.uint32), dtype=np.int64)
                                for b in tables["a"].to_pylist()] or [np.empty(0, np.int64)])
    else:
        place = np.searchsorted(words, _joined(tables, "a", np.uint64))
    owned = owned + np.bincount(place, _joined(tables, "b", np.uint32), len(words)).astype(np.int64)
    guests = served + np.bincount(place, _joined(tables, "c", np.uint32),
                                  len(words)).astype(np.int64)
    part = known["target"][0].as_py()
    top = seat(guests, np.full(len(words), 1 / (vocabulary + 1)), discount,
               np.full(len(words), STRENGTH + discount * parent_tables),
               np.random.default_rng([seed, part]))
    totals = [x.astype(np.uint32) for x in (owned, guests, top)]
    rows = [("totals", part, part, totals,
             [int(guests.sum()), int(top.sum()), int((guests == 1).sum()),
              int((guests == 2).sum())])]
    rows += [("told", shard, part, [*[t[p] for t in totals],
                                    np.diff(p, prepend=0).astype(np.uint32)], [])
             for shard, p in zip(tables["sender"].to_pylist(), _parted(place, tables, "b", 4))]
    return _messages(rows)


def _chance(guests: np.ndarray, top: np.ndarray, parent: tuple) -> np.ndarray:
    """The parent's probability of words, from their tables below it and in it."""
    vocabulary, discount, everyone, tables = parent
    share = (STRENGTH + discount * tables) / (vocabulary + 1)
    return (guests - discount * top.astype(float) + share) / (STRENGTH + everyone)


def _seat_pairs(pairs: pa.Table, told: pa.Table, discount: float, parent: tuple,
                seed: int) -> pa.Table:
    """Seat the customers of a shard's repeated pairs anew, given all restaurants' totals."""
    contexts, words, counts = (_joined(pairs, c, k) for c, k in
                               (("a", np.uint64), ("b", np.uint64), ("c", np.uint32)))
    if not len(counts):
        return _messages([])
    shard, told = pairs["target"][0].as_py(), told.sort_by("sender")
    owned, guests, top = (_joined(told, c, np.uint32) for c in "abc")
    known, at = _distinct(np.concatenate([contexts, words]))
    context, word = np.split(at, 2)
    tables = seat(counts.astype(np.int64), _chance(guests, top, parent)[word], discount,
                  (STRENGTH + discount * owned)[context], np.random.default_rng([seed, shard]))
    owned, served = (_parted(np.bincount(x, tables, len(known)).astype(np.uint32), told, "a", 4)
                     for x in (context, word))
    steps = [_array(b, np.uint32) for b in told["d"].to_pylist()]
    return _messages([("seated", shard, shard, [tables.astype(np.uint32)], []),
                      *[("tables", part, shard, list(sent), []) for part, *sent in
                        zip(told["sender"].to_pylist(), steps, owned, served)]])


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model learned from the texts that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per input row. Tokens are the words (without regard to ASCII case)
    and one end. ``base_score`` is the log10 probability under add-0.1 word
    counts, ``score`` that of the model; ``10 ** (-score / n_tokens)`` is a
    text's perplexity. ``n_known`` counts tokens seen in training. A null text
    is empty: one end. A null ``held_out`` means false.

    Gibbs sampling: in each sweep the customers of every pair leave and are
    seated anew, given all restaurants' tables and the parent's probabilities
    of the sweep before. Predictions are averaged over the last ``KEPT`` sweeps.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    spread = _spread_contexts(texts) if blocks > 1 else word_hashes([END])

    def ask(table: pa.Table) -> pa.Table:
        own, block = _Block(table, blocks, spread), table["block"][0].as_py()
        train = np.repeat(~table["held_out"].to_numpy(), own.lengths)
        counts = np.bincount(own.pair, train, len(own.context)).astype(np.uint32)
        times = np.bincount(own.word, train, len(own.words)).astype(np.uint32)
        rows = []
        for shard, s in _spans(own.shard, blocks):
            at = own.order[s]
            rows.append(("asked", shard, block, [own.words[own.context[at]],
                                                 own.words[own.follower[at]], counts[at]], []))
        rows += [("words", part, block, [own.words[s], times[s]], [])
                 for part, s in _spans(_range_of(own.words, blocks), blocks)]
        return _messages(rows)

    def of(messages: DataFrame, *kinds: str) -> DataFrame:
        return messages.where(F.col("kind").isin(*kinds))

    def numbers(messages: DataFrame, kind: str, count: int) -> list[int]:
        return list(of(messages, kind).agg(*[
            F.coalesce(F.sum(F.col("numbers")[i]), F.lit(0)) for i in range(count)]).first())

    def meet(left: DataFrame, right: DataFrame, answer) -> DataFrame:
        return (left.groupBy("target").cogroup(right.groupBy("target"))
                .applyInArrow(answer, _MESSAGE))

    asked = dealt.groupBy("block").applyInArrow(ask, _MESSAGE)
    found = write_down(asked.groupBy("target").applyInArrow(
        lambda table: _collect_pairs(table, blocks), _MESSAGE), "lm-pairs")
    known = write_down(of(found, "words", "once").groupBy("target")
                       .applyInArrow(_first_words, _MESSAGE), "lm-words")
    tokens, vocabulary = numbers(known, "known", 2)
    discount, pairs = _discount(*numbers(found, "pairs", 2)), of(found, "pairs")

    def add_tables(tables: DataFrame, parent_discount: float, top: int, sweep: int):
        """The totals of all words, and what the parent's probabilities need of them."""
        totals = write_down(meet(known, of(tables, "tables"), lambda words, sent: _add_tables(
            words, sent, vocabulary, parent_discount, top, sweep)), "lm-totals")
        everyone, top, once, twice = numbers(totals, "totals", 4)
        return totals, (vocabulary, parent_discount, everyone, top), _discount(once, twice)

    def seat_all(totals: DataFrame, parent: tuple, sweep: int) -> DataFrame:
        return write_down(meet(pairs, of(totals, "told"), lambda mine, told: _seat_pairs(
            mine, told, discount, parent, sweep)), "lm-tables")

    totals, parent, parent_discount = add_tables(found, 0.5, vocabulary, 0)
    seated, summed, parents = [], [], []
    for sweep in range(1, SWEEPS + 1):
        tables = seat_all(totals, parent, sweep)
        totals, parent, parent_discount = add_tables(tables, parent_discount, parent[-1], sweep)
        if sweep > SWEEPS - KEPT:
            seated.append(of(tables, "seated"))
            summed.append(of(totals, "totals").withColumn("kind", F.lit(f"totals {len(parents)}")))
            parents.append(parent)

    def answer_pairs(places: pa.Table, kept: pa.Table) -> pa.Table:
        """What each pair's customers count for, less the discount of their tables."""
        counts = _joined(_of_kind(kept, "pairs"), "c", np.uint32)
        tables = _joined(_of_kind(kept, "seated"), "a", np.uint32).reshape(KEPT, len(counts))
        worth = np.concatenate([[0, 1 - discount], counts - discount * tables.mean(axis=0)])
        return _messages([("pairs", block, shard, [worth[_array(at, np.int32)]
                                                   .astype(np.float32)], [])
                          for block, shard, at in zip(*(places[c].to_pylist()
                                                        for c in ("sender", "target", "a")))])

    def answer_words(sent: pa.Table, kept: pa.Table) -> pa.Table:
        """Each word's count, and its totals in every kept sweep."""
        mine = _of_kind(kept, "known")
        words, counts = _joined(mine, "a", np.uint64), _joined(mine, "b", np.uint32)
        kept = kept.filter(pc.not_equal(kept["kind"], "known")).sort_by("kind")
        sums = [_joined(kept, c, np.uint32).reshape(KEPT, -1) for c in "abc"]
        rows = []
        for block, part, asked in zip(*(sent[c].to_pylist() for c in ("sender", "target", "a"))):
            at = np.searchsorted(words, _array(asked, np.uint64))
            rows.append(("words", block, part, [counts[at], *[s[:, at] for s in sums]], []))
        return _messages(rows)

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = _Block(table, blocks, spread), answers.sort_by("sender")
        words = _of_kind(answers, "words")
        seen = _joined(words, "a", np.uint32).astype(float)
        owned, guests, top = (
            np.concatenate([_array(b, np.uint32).reshape(KEPT, -1) for b in words[c].to_pylist()],
                           axis=1) for c in "bcd")
        mean = np.empty(len(own.context))
        mean[own.order] = _joined(_of_kind(answers, "pairs"), "a", np.float32)
        for i, parent in enumerate(parents):
            mean += ((STRENGTH + discount * owned[i])[own.context]
                     * _chance(guests[i], top[i], parent)[own.follower]) / KEPT
        logs = np.log10(mean / (STRENGTH + seen[own.context]))[own.pair]
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (vocabulary + 1)))[own.word]
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"],
            "n_tokens": pa.array(own.lengths, pa.int64()),
            "n_known": np.add.reduceat((seen > 0)[own.word].astype(np.int64), own.starts),
            "train_tokens": pa.array([tokens] * len(own.lengths), pa.int64()),
            "base_score": np.add.reduceat(base, own.starts),
            "score": np.add.reduceat(logs, own.starts)})

    answers = meet(of(found, "places"), reduce(DataFrame.unionAll, seated, pairs), answer_pairs)
    # Written down, so that what was shuffled for the answers is gone when the texts are.
    answers = write_down(answers.unionAll(
        meet(of(found, "words"), reduce(DataFrame.unionAll, summed, known), answer_words)),
        "lm-answers")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("target")).applyInArrow(
        add_up, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                "train_tokens long, base_score double, score double")
