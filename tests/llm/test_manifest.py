"""The Merkle manifest against a tree built level by level. All records are made up for the tests."""

from hashlib import sha256

import pytest

from playstats.llm import manifest

TABLE = "doc_id long, text string, lang string, received string, record int, n int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("leaves", [*range(1, 18), 255, 256])
def test_log_holds_every_node_at_its_place(leaves):
    levels = levels_over([digest(str(i)) for i in range(leaves)])
    log = manifest.grown_log(levels[0], len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    assert all(log[manifest.log_place(h, i, leaves)] == node for h, level in enumerate(levels) for i, node in enumerate(level))


def test_proofs_match_a_tree_built_by_hand(spark):
    rows = [(i, f"text {i} é", ("en", "de", None)[min(i % 7, 2)], f"text {i} é" if i % 5 else "changed", 0, 0) for i in range(1200)]
    rows += [(3, "again", "en", "again", 0, 0), (3, "again", "en", "again", 0, 0), (None, None, "en", None, 0, 0), (7000, "", "fr", "", 0, 0), (7001, None, "", "x", 0, 0)]
    found = manifest.audit(spark.createDataFrame(rows, TABLE), ["doc_id", "text"], {"text": "received"}, "lang", "doc_id").collect()

    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((float("inf") if r[0] is None else r[0], leaf_of(r[0], r[1])))
    levels = {lang: levels_over([leaf for _, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    order = sorted(levels, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = levels_over([levels[lang][-1][0] for lang in order])
    subroots = {leaf: levels[lang][-1][0] for lang in order for leaf in levels[lang][0]}

    assert sorted(r.leaf for r in found) == sorted(leaf_of(r[0], r[1]) for r in rows)
    assert {r.root for r in found} == {top[-1][0]} and all(r.subroot == subroots[r.leaf] for r in found)
    intact = {leaf_of(r[0], r[1]) for r in rows if r[1] == r[3]}
    assert all(r.verified == (r.leaf in intact) for r in found)
    for r in found:
        node = r.leaf
        for step in r.proof:
            node = digest(step.digest + node if step.left else node + (step.digest or ""))
        assert node == r.root


def test_small_manifests(spark):
    one = spark.createDataFrame([(1, "a", "en", "a", 0, 0)], TABLE)
    (only,) = manifest.audit(one, ["text"], {}, "lang", "doc_id").collect()
    assert only.leaf == only.subroot == only.root == leaf_of("a") and only.proof == [] and only.verified
    assert manifest.audit(one.limit(0), ["text"], {}, "lang", "doc_id").count() == 0
