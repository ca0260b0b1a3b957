"""Scoring, filtering, token storage and packing. All texts and labels are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wardwatch.llm import boosted_trees, contamination, language, language_model, packing, quality, toxicity, wavelet
from wardwatch.llm.text import prepare
from wardwatch.llm.tokens import encoder, read_tokenizer

ODD = ["", None, " \n", "a  b", "a   b\n \nc", "don't 's\x1c!\x1cfoo Ünïcode STRASSE 中文 字", "<|endoftext|> a", "x \n\ny  ", "12 3.5 #*$"]


def _docs(spark, texts, first=0):
    prepare(spark)
    return spark.createDataFrame([(first + i, t, 7, "en") for i, t in enumerate(texts)], "doc_id long, text string, score int, lang string")


def _texts(n, seed=1, letters="abcdeé"):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(rng.randint(0, 400))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    definition = read_tokenizer(name)
    whole, code = Tokenizer.from_str(definition), encoder(definition)
    for text in [*ODD, *_texts(20)]:
        ids = np.frombuffer(code.encode(text and text.encode()), code.dtype).tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids


def test_shards_hold_all_ids_in_order(spark, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_TOKENS", 3000)
    texts, definition = ODD + _texts(30), read_tokenizer("word_bpe_49k.json")
    shards = wavelet.write_shards(_docs(spark, texts).repartition(4), definition, 1)
    code, start = Tokenizer.from_str(definition), 0
    got = {r["doc_id"]: r for r in wavelet.read_shards(shards).collect()}
    for doc, text in enumerate(texts):
        ids = code.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(got[doc])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert wavelet.read_shards(wavelet.write_shards(_docs(spark, []), definition, 1)).count() == 0


def test_wavelet_matrix_answers_without_decoding():
    ids = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and [matrix[i] for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    for value in (0, 17, 39, 63, 900):
        places = np.flatnonzero(ids == value)
        assert matrix.count(value) == len(places) and matrix.count(value, 100, 1700) == (ids[100:1700] == value).sum()
        assert [matrix.find(value, k) for k in range(0, len(places), 9)] == places[::9].tolist()
        assert matrix.find(value, len(places)) == -1


def test_packing_places_every_token_once_without_padding(spark):
    texts, definition = ODD + _texts(60), read_tokenizer("byte_bpe_50k.json")
    pieces = packing.pack_documents(_docs(spark, texts), definition, 0).toPandas()
    code = encoder(definition)
    for doc, text in enumerate(texts):
        ids = np.append(np.frombuffer(code.encode(text and text.encode()), code.dtype), 0).astype("<u4")
        at = 0
        for p in pieces[pieces.doc_id == doc].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    lengths = []
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        lengths.append(int(sequence.length.sum()))
    assert max(lengths) <= 1024 and all(n & (n - 1) == 0 for n in lengths)
    assert packing.pack_documents(_docs(spark, []), definition, 0).count() == 0


def test_leaks_are_found_in_long_texts(spark):
    items = _texts(12, seed=3)
    items = [" ".join(t.split()[:40]) for t in items if len(t.split()) > 40]
    filler = _texts(40, seed=4)
    cut = items[1].split()
    texts = [f"{' '.join(filler)} {items[0].upper()}! {filler[1]}", " ".join(cut[:-6]), " ".join(cut[:20]), *ODD, *filler[:5]]
    bench = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate([*items, None, "too short"])], "item_id string, text string")
    found = contamination.find_items(_docs(spark, texts), bench, group_size=3).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, "q0"), (1, "q1")]
    assert contamination.find_items(_docs(spark, texts), bench.limit(0)).count() == 0


def test_language_scores_generalise(spark):
    # Two invented languages that use the same letters in another order.
    rng = random.Random(6)
    word = {"aa": ["stra", "lun", "ker"], "bb": ["arts", "nul", "rek"]}
    rows = [(i, " ".join("".join(rng.choices(word[lang], k=2)) for _ in range(12)), lang)
            for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    prepare(spark)
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, F.col("doc_id") < 100)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows)
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_context_trees_give_a_distribution():
    tree = language.ContextTree([b"abracadabra abra", b"cadabra"])
    for context in (b"abr", b"zzz", b"  a"):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint32)
        assert 0.3 < (2.0 ** -tree.bits(codes)).sum() <= 1 + 1e-9


def test_swaps_keep_identity_terms_neutral():
    abusive = [f"those women are awful trash number{i % 7}".encode() for i in range(40)]
    kind = [f"the people met at the market number{i % 7}".encode() for i in range(80)]
    texts, labels = abusive + kind, [1] * 40 + [0] * 80
    neutral = [b"the women met at the market", b"the people met at the market"]
    plain_model = toxicity.fit_words(texts, labels, swap_penalty=0)
    fair_model = toxicity.fit_words(texts, labels)
    gap = lambda m: abs(np.subtract(*toxicity.score_texts(neutral, m)))
    assert gap(fair_model) < gap(plain_model) / 3
    scores = toxicity.score_texts([b"awful trash", b"market", b"", None], fair_model)
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]


def test_document_counts_equal_brute_force():
    texts = [*ODD, "a b c d e a b c d e f", "x y\nx y\n\n\nx y\r\n z", *_texts(10, letters="ab")]
    n_words, chars, symbols, lines, repeated, _ = quality.text_statistics([t and t.encode() for t in texts])
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        filled = [line for line in (text or "").encode().split(b"\n") if line.split()]
        assert (n_words[i], chars[i], symbols[i], lines[i], repeated[i]) == (
            len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(filled) - len(set(filled)), len(covered))


def test_boosted_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(4)
    x = rng.random((3000, 3))
    y = (x[:, 0] + np.sin(6 * x[:, 1]) > 1 + rng.normal(0, 0.2, 3000)).astype(float)
    model = boosted_trees.fit(x[:2000], y[:2000], np.array([1, 0, -1]))
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(x[:50], 40, 0)
        line[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(model.probability(line).reshape(50, 40)) >= -1e-12).all()


def test_word_probabilities_are_exact_and_context_helps(spark):
    texts = [*ODD, *_texts(30, letters="ab"), *["the same sentence comes again and again in this corpus"] * 20]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0, ["doc_id"]).collect()}
    split = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, s in enumerate(split) if i % 3 for w in s)
    total = sum(counts.values())
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert tuple(got[i][c] for c in ("n_tokens", "n_known", "train_tokens")) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i]["base_score"] == pytest.approx(base)
    assert got[len(texts) - 1]["score"] > got[len(texts) - 1]["base_score"] + 3
    assert language_model.score_texts(docs.limit(0), F.lit(True), ["doc_id"]).count() == 0


def test_scores_follow_quantised_pair_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 700)
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", 2000)
    texts = [*ODD, *_texts(40, letters="ab")]
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(_docs(spark, texts), F.col("doc_id") % 3 != 0, ["doc_id"]).collect()}
    split = [[b"", *(t or "").encode().lower().split(), b""] for t in texts]
    words = Counter(w for i, s in enumerate(split) if i % 3 for w in s[1:])
    pairs = Counter(p for i, s in enumerate(split) if i % 3 for p in zip(s, s[1:]))
    events, tokens, excess = words.total() + len(words) + 1, 0, 0.0
    for i, s in enumerate(split):
        plain = 0.0
        for a, b in zip(s, s[1:]):
            level = math.floor(math.log(pairs[a, b], 1.5) + 1e-9) if pairs[a, b] else None
            followed = 0 if level is None else min(math.ceil(1.5 ** level), words[a])
            weight = 0.25 if words[a] else 0
            plain += math.log10((1 - weight) * (words[b] + 1) / events + weight * followed / max(words[a], 1))
        # The filter may take a pair for a more frequent one, but never for a rarer one.
        assert got[i] >= plain - 1e-6
        tokens, excess = tokens + len(s) - 1, excess + got[i] - plain
    assert excess / tokens < 0.01


def test_pairs_seen_once_in_training_count(spark):
    docs = _docs(spark, ["one two", "three four", "five", "one two", "one four"])
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 3, ["doc_id"]).collect()}
    # All words were seen equally often, but only "one two" in this order.
    assert scores[3] > scores[4] + 0.1


def test_clean_documents_without_an_id_stay_when_another_leaks(spark, tmp_path):
    item, clean = (" ".join(f"{w}{i}" for i in range(60)) for w in ("asked", "other"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"so {item}"), (None, clean), (3, item), (3, clean)], "doc_id long, text string")
    left = corpus_pipeline.decontaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, clean), (3, clean)]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    clean = [t for t in _texts(25, seed=9, letters="abcdefghij") if len(t.split()) > 60]
    item = " ".join(_texts(3, seed=10, letters="klmnop")[2].split()[:40])
    rows = [*clean, clean[0], clean[0].replace(clean[0].split()[30], "edited", 1), f"{clean[1][:50]} {item}", None, "123"]
    prepare(spark)
    docs = spark.createDataFrame([(i, t, "aa", i) for i, t in enumerate(rows)] + [(0, rows[0], "aa", 0)], "doc_id long, text string, lang string, score long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == list(enumerate(clean))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(len(clean)))
