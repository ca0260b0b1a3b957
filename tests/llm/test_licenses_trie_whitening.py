"""License notices, conversation tries and whitening against plain versions. All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardwatch.llm import licenses, prefix_trie, whitening
from wardwatch.llm.queries import license_notices
from wardwatch.llm.text import prepare


def _license_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [w for t in licenses.TEMPLATES for w in licenses._words(t) if w] + ["garden", "Straße", "river", "7"]
    texts: list[str | None] = [None, "", " \n", "MIT  license", "the mit-LICENSE, cc_by and cc by", "Apache. License apache license"]
    for template in licenses.TEMPLATES:
        parts = template.split(" ")
        for missing in (0.1, 0.3):
            kept = [p for p in parts if rng.random() > missing]
            texts.append(" ".join(rng.choices(words, k=rng.randint(0, 90)) + kept + rng.choices(words, k=rng.randint(0, 90))))
    return texts


def _plain_notices(text: str | None, containment: float) -> set:
    words = [w for w in licenses._words(text or "") if w]
    found = set()
    for template, label in licenses.TEMPLATES.items():
        wanted = [w for w in licenses._words(template) if w]
        for start in range(0, max(len(words), 1), len(wanted)):
            block = words[start:start + 2 * len(wanted)]
            share = len(set(block) & set(wanted)) / len(set(wanted))
            if share >= containment:
                found.add((label, start, len(block), round(share, 9)))
    return found


def test_notices_equal_all_blocks_compared(spark):
    texts = _license_texts()
    prepare(spark)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, notices string").repartition(3)
    got = {r["doc_id"]: r for r in licenses.find_licenses(docs, ["doc_id"]).collect()}
    matched = 0
    for i, text in enumerate(texts):
        expected = _plain_notices(text, licenses.CONTAINMENT)
        assert {(n["label"], n["first_word"], n["n_words"], round(n["containment"], 9)) for n in got[i]["notices"]} == expected
        matched += len(expected)
    assert matched > 10


def test_license_names(spark, tmp_path):
    rows = [(1, None), (2, "MIT  license"), (3, "the mit-LICENSE, cc_by and cc by"), (4, "amit license"), (5, "GNU General Public Licénse")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:6] for r in license_notices(spark, str(tmp_path)).collect()}
    assert got == {1: (0, 0, None, None, ""), 2: (2, 1, 0, 0, "mit"), 3: (8, 3, 1, 6, "cc-by,mit"), 4: (2, 0, None, None, ""),
                   5: (4, 0, None, None, "")}


def test_no_documents_or_templates(spark):
    prepare(spark)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(docs, ["doc_id"]).count() == 0
    one = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    assert licenses.find_licenses(one, ["doc_id"], templates={"--": "none"}).first()["phrase_labels"] == ["mit"]


def _plain_trie(turns: list[tuple]) -> set:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    nodes = defaultdict(list)
    for conv, said in own.items():
        path = tuple(t[2:] for t in sorted(said))
        for d in range(len(path) + 1):
            nodes[path[:d]].append((conv, d == len(path)))
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(members) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(m)[0], len(p), min(nodes[p[:-1]])[0] if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest()) for p, m in nodes.items()}


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_trie_equals_plain_version(spark, block_rows):
    rng = random.Random(block_rows)
    turns = [(None, 0, "user", "no conversation")]
    for conv in rng.sample(range(500), 120):
        # Few distinct turns, so that many conversations share openings, end inside others or are the same.
        turns += [(conv, t or None, rng.choice(["user", None]), rng.choice(["é", "b" * 9, None]) if t else "hello") for t in range(rng.randint(1, 6))]
    turns += [(conv, t, "user", "copied") for conv in range(1000, 1060) for t in range(3)]
    turns += [(2000, t, "user", str(t % 7)) for t in range(300)] + turns[5:9]
    prepare(spark)
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    got = [tuple(r) for r in prefix_trie.build_trie(prefix_trie.order_turns(df), block_rows).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_trie(turns)


def test_trie_of_nothing(spark):
    prepare(spark)
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("kind", ["spread", "repeated", "flat"])
def test_eigenvectors_are_numbered_and_exact(kind):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = {"spread": np.geomspace(1e6, 1e-3, 40), "repeated": np.repeat([9.0, 5.0, 1.0, 0.0], 10), "flat": np.ones(40)}[kind]
    matrix = basis * values @ basis.T
    found, vectors = whitening.leading_eigenvectors((matrix + matrix.T) / 2, 32)
    assert np.allclose(found, values[:32][values[:32] > 1e-8], atol=1e-12 * values[0], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * values[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e6
    data[:, 5] = data[:, 0]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*data.tolist(), *odd])]
    prepare(spark)
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>, whitened string").repartition(4)
    model = whitening.fit_whitening(vectors, "v")
    whitened = whitening.whiten(vectors, "v", model, ["vec_id"])
    got = {r["vec_id"]: r["whitened"] for r in whitened.collect()}
    assert model.n == 300 and sorted(got) == list(range(300)) and len(got[0]) == 5
    table = np.array([got[i] for i in range(300)])
    assert np.abs(table.T @ table / 300 - np.eye(5)).max() < 1e-4 and whitening.identity_error(whitened) < 1e-4
    exact = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    assert np.allclose(model.explained, exact[:5] / exact.sum(), rtol=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    prepare(spark)
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
    model = whitening.fit_whitening(vectors, "v")
    whitened = whitening.whiten(vectors, "v", model, ["vec_id"])
    assert all(r["whitened"] == [] for r in whitened.collect()) and whitening.identity_error(whitened) is None
