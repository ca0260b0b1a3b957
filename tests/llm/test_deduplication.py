"""Repeat removal and near-duplicate groups against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wardwatch.llm import near_duplicates, repeats
from wardwatch.llm.near_duplicates import group_near_duplicates
from wardwatch.llm.text import prepare

SCHEMA = "doc_id long, text string, n_removed string, kept string, lang string"


def _frame(spark, rows):
    prepare(spark)
    return spark.createDataFrame([(i, t, "clash", "clash", "en") for i, t in rows], SCHEMA).repartition(3)


def _corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 150))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:9], texts[9:18])]
    texts += [texts[3], texts[3], texts[7][:200] + "!" + texts[7][200:], "ab" * 400, "line one two\n" * 30, "", "x"]
    ids = list(range(0, 3 * len(texts), 3))
    rng.shuffle(ids)
    return [*zip(ids, texts), (1000, None)]


def test_removed_bytes_equal_brute_force(spark):
    rows, seen, expected = sorted(_corpus()), set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) > 0))
        expected[doc] = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    got = repeats.remove_repeated_bytes(_frame(spark, rows)).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert sum(e[1] for e in expected.values()) > 1000


def test_removed_words_equal_brute_force(spark):
    rows, first, expected = sorted(_corpus()), {}, {}
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc) != doc:
                gone[i:i + 50] = [True] * 50
        kept = [w for w, g in zip(words, gone) if not g]
        expected[doc] = (len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
    got = repeats.remove_repeated_words(_frame(spark, rows)).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_common_phrase_with_many_surroundings_is_dealt_by_windows(spark, monkeypatch):
    rng = np.random.default_rng(3)
    phrase = "this phrase stands in very many otherwise different texts of the table"
    texts = [f"{rng.integers(1e15)} {phrase} {rng.integers(1e15)}" for _ in range(30)]
    texts += [f"{'q' * 20}{t}" for t in texts[:5]]
    rows = list(enumerate(texts))
    usual = {r[0]: tuple(r[1:]) for r in repeats.remove_repeated_bytes(_frame(spark, rows)).collect()}
    monkeypatch.setattr(repeats, "CROWDED", 5)
    crowded = {r[0]: tuple(r[1:]) for r in repeats.remove_repeated_bytes(_frame(spark, rows)).collect()}
    assert usual == crowded and sum(r[1] > 0 for r in usual.values()) == 5


def test_longest_previous_factors_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(150):
        n = int(rng.integers(1, 50))
        data, place = rng.integers(0, 3, n).astype(np.uint8), rng.permutation(n)
        limit = int(rng.integers(1, 20))
        least = int(rng.integers(1, limit + 1))

        def common(i, j):
            k = 0
            while k < limit and max(i, j) + k < n and data[i + k] == data[j + k]:
                k += 1
            return k

        expected = [max([common(i, j) for j in range(n) if place[j] < place[i]], default=0) for i in range(n)]
        got = repeats.longest_previous_factors(data, place, limit, least)
        assert got.tolist() == [e if e >= least else 0 for e in expected]


@pytest.mark.parametrize("remove", [repeats.remove_repeated_bytes, repeats.remove_repeated_words])
def test_empty_table_and_null_or_repeated_ids(spark, remove):
    assert remove(_frame(spark, [])).count() == 0
    text = " ".join(f"word{i}" for i in range(80))
    rows = sorted(remove(_frame(spark, [(None, text), (1, text), (1, text), (2, text)])).select("doc_id", "n_removed").collect(),
                  key=lambda r: (r[0] is None, r[0] or 0))
    assert [r[0] for r in rows] == [1, 1, 2, None] and [r[1] > 0 for r in rows] == [False, False, True, True]


@pytest.mark.parametrize("remove", [repeats.remove_repeated_bytes, repeats.remove_repeated_words])
def test_texts_that_share_an_id_lose_only_their_own_repeats(spark, remove):
    passage, other = (" ".join(f"{w}{i}" for i in range(80)) for w in ("word", "other"))
    for doc in (None, 7):
        rows = remove(_frame(spark, [(1, passage), (doc, passage), (doc, other)])).select("n_removed", "kept").collect()
        assert sorted((r["n_removed"] > 0, r["kept"]) for r in rows) == [(False, other), (False, passage), (True, "")]


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    base = [rng.choices(words, k=200) for _ in range(20)]
    rows, group = [(i, " ".join(b)) for i, b in enumerate(base)], {i: i for i in range(20)}
    for n in range(60):  # near copies of the first three texts: three words of 200 differ
        copy = list(base[n % 3])
        for k in rng.sample(range(200), 3):
            copy[k] = "edited"
        rows.append((100 + n, " ".join(copy)))
        group[100 + n] = n % 3
    rows += [(200, rows[5][1]), (201, "two words"), (202, "two words"), (203, ""), (204, None), (None, rows[6][1])]
    group |= {200: 5, 201: 201, 202: 201, 203: 203, 204: 204, None: 6}
    got = group_near_duplicates(_frame(spark, rows)).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == group
    assert sorted(r["doc_id"] for r in got if r["kept"]) == sorted(set(group.values()))


def _edited_copies() -> list[tuple[int, str]]:
    rng = random.Random(4)
    original, rows = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)], []
    for n in range(150):
        copy = list(original)
        for k in rng.sample(range(200), 3):
            copy[k] = f"edit{n}x{k}"
        rows.append((n, " ".join(copy)))
    return rows


def test_near_duplicates_equal_brute_force_when_the_original_is_missing(spark):
    rows = _edited_copies()
    docs, group = _frame(spark, rows), list(range(150))
    weights = near_duplicates.count_documents(docs)
    elements = near_duplicates.text_elements([text.encode() for _, text in rows])
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similarity(elements[i], elements[j], weights) >= near_duplicates.SIMILARITY:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["group_id"] for r in group_near_duplicates(docs).collect()} == dict(enumerate(group))


def test_texts_far_apart_in_every_order_are_still_linked_through_their_buckets(spark, monkeypatch):
    docs = _frame(spark, _edited_copies())
    usual = {r["doc_id"]: r["group_id"] for r in group_near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 0)
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 20)
    assert {r["doc_id"]: r["group_id"] for r in group_near_duplicates(docs).collect()} == usual


def test_near_duplicates_of_an_empty_table(spark):
    assert group_near_duplicates(_frame(spark, [])).count() == 0


def test_suffix_rank_is_the_number_of_smaller_suffixes():
    data = b"abracadabra-abracadabra"
    for width, rank in repeats.suffix_ranks(np.frombuffer(data, np.uint8), 10)[3:]:
        heads = [data[i:i + width] for i in range(len(data))]
        assert rank.tolist() == [sum(h < head for h in heads) for head in heads]
