"""Manifest, hard negatives and resemblance against plain Python versions, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from specklepair.llm import hard_negatives, merkle, resemblance


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Top digest, and for each leaf its (before, after) pairs from the bottom up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[at:at + 16] for at in range(0, len(nodes), 16)]
        for r, run in enumerate(runs):
            for j in range(len(run)):
                for leaf in below[16 * r + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        below = [sum(below[at:at + 16], []) for at in range(0, len(nodes), 16)]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def signed(spark):
    """300 documents of one source, 17 of another, one without a source; every third altered."""
    rows = [(i, "hot" if i < 300 else "é" if i < 317 else None, None if i % 5 else "en", None, f"Text {i}" * (i % 4), 9)
            for i in range(318)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, rank int")
    received = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.leaf_digest(*merkle.FIELDS).alias("leaf"),
                         merkle.leaf_digest(*merkle.FIELDS[:-1], received).alias("received"))
    return rows, {r["doc_id"]: r for r in merkle.verify(leaves).collect()}


def test_manifest_equals_a_plain_tree(signed):
    rows, got = signed

    def leaf(row, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    groups = [[r for r in rows if r[1] == s] for s in (None, "hot", "é")]
    trees = [plain_tree([leaf(r, r[4]) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    for group, (subroot, paths), up in zip(groups, trees, above):
        for row, path in zip(group, paths):
            found, digest = got[row[0]], leaf(row, row[4].lower() if row[0] % 3 == 0 else row[4])
            for before, after in path + up:
                digest = sha(before + digest + after)
            assert (found["leaf"], found["subroot"], found["root"]) == (leaf(row, row[4]), subroot, root)
            assert found["proof_sha256"] == sha("".join(a + b for a, b in path + up))
            assert (found["folded_root"], found["verified"]) == (digest, digest == root)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, leaf string, received string"
    assert merkle.verify(spark.createDataFrame([], schema)).count() == 0
    alone = merkle.verify(spark.createDataFrame([(1, None, "a", "a")], schema)).first()
    assert alone["root"] == alone["subroot"] == "a" and alone["proof_sha256"] == sha("") and alone["verified"]
    repeated = merkle.verify(spark.createDataFrame([(None, "s", "a", "a")] * 20 + [(2, "s", "b", "c")], schema)).collect()
    assert len(repeated) == 21 and sorted(r["verified"] for r in repeated) == [False] + [True] * 20


def plain_negatives(rows):
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, label, v in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor % 10 == 0:
            ranked = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
            for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
                out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_a_full_search(spark, spread):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 20))
    rows = [(i, int(draw.integers(3)), (centres[i % 4] + spread * draw.normal(size=20)).round(3).tolist())
            for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(30)] + [(2000, 1, [1.0]), (2001, 1, [0.5]), (2002, 2, [0.45])]
    odd = [(3000, None, rows[0][2]), (3010, 1, None), (3020, 1, [None] * 20), (3030, 1, [float("nan")] * 20),
           (None, 1, rows[0][2]), (3040, 1, [1e300] * 20)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, window int, vector string")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_pruned_scores_are_exact_and_whole():
    draw = np.random.default_rng(1)
    scale = 200 * 0.8 ** np.arange(40)
    anchors, rows = (np.floor(draw.normal(size=(n, 40)) * scale) for n in (7, 500))
    low = np.quantile(anchors @ rows.T, 0.99, axis=1)
    scores, used = hard_negatives.scores_above(anchors, rows, low)
    whole = anchors @ rows.T
    assert (scores == whole[:, used]).all() and len(used) < 250
    assert set(np.flatnonzero((whole >= low[:, None]).any(axis=0))) <= set(used)


def plain_groups(texts, percent=80):
    """(set size, smallest id reachable) of each text."""
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words)} if 0 < len(words) < 2 else set(zip(words, words[1:])))
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and least[j] < least[i] and 100 * len(a & b) >= percent * len(a | b):
                    least[i], changed = least[j], True
    return [(len(s), m) for s, m in zip(sets, least)]


@pytest.mark.parametrize("block", [40, 1024])
def test_resembling_groups_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(resemblance, "BLOCK", block)
    monkeypatch.setattr(resemblance, "BLOCK_SHINGLES", block * 40)
    monkeypatch.setattr(resemblance, "SMALL_GRAPH", 0 if block == 40 else 10_000)
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    first = draw.choices(vocabulary, k=60)
    texts = [None, "", "  \t", "one", "one", "a b", "b a", " ".join(first)]
    # chains of edits: neighbours resemble each other, the ends do not
    words = list(first)
    for _ in range(15):
        words[draw.randrange(60)] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    for share in (0.02, 0.05, 0.08, 0.12) * 12:
        texts.append(" ".join(draw.choice(vocabulary) if draw.random() < share else w for w in first))
    texts += [" ".join(draw.choices(vocabulary, k=40)) for _ in range(40)] + ["x y z " * 3000]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[-1:] + [(None, "one", "n", 1)],
                                  "doc_id long, text string, node string, size int")
    got = resemblance.resembling_groups(table, words=2).collect()
    assert len(got) == len(texts) + 2
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got}
    assert found.pop(None) == (1, 3)
    assert [found[i] for i in range(len(texts))] == plain_groups(texts)
    assert resemblance.resembling_groups(table.limit(0)).count() == 0


def test_registers_merge_and_follow_resemblance():
    draw = np.random.default_rng(2)
    hashes = draw.integers(0, 2 ** 63, 3000, np.uint64) * np.uint64(2)
    a, b = hashes[:2500], hashes[500:]
    assert (np.maximum(resemblance.registers(a), resemblance.registers(b)) == resemblance.registers(hashes)).all()
    agree = np.mean([(resemblance.registers(resemblance._mixed(a + np.uint64(i))) ==
                      resemblance.registers(resemblance._mixed(b + np.uint64(i)))).mean() for i in range(30)])
    assert abs(agree - 2000 / 3000) < 0.04


def test_pairs_at_the_threshold_are_never_ruled_out():
    draw = np.random.default_rng(3)
    for size in (20, 90, 900):
        for _ in range(300):
            shared, own = draw.integers(0, 2 ** 63, 8 * size, np.uint64), draw.integers(0, 2 ** 63, 2 * size, np.uint64)
            a, b = (resemblance.registers(np.append(shared, part)) for part in (own[:size], own[size:]))
            assert resemblance.may_resemble(*(np.array([v]) for v in ((a > b).sum(), (a < b).sum(), 9 * size, 9 * size)), 80)
