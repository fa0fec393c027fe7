"""Small tables against brute force, round trips and odd rows. All texts are made up for the tests."""

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playstats.llm import (
    decontamination,
    graph,
    language_model,
    license_rules,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_spans,
    sharding,
    vector_search,
    words,
)

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "two words"), (5, "é" * 3000 + " x"), (6, "a b c " * 9000)]


def made_up_text(rng, n, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_words_match_split():
    texts = ["Ab  c", None, "", "x\x00y ÉÀ z", " lead", "trail "] + ["same"] * 2
    found = words.words_of(pa.array(texts), words.FOLDED)
    cut = [found.data[a:b].tobytes().lower() for a, b in zip(found.starts, found.ends, strict=True)]
    assert cut == [w for t in texts for w in (t or "").encode().lower().split()]
    assert np.diff(found.offsets).tolist() == [len((t or "").encode().split()) for t in texts]
    assert len(set(found.hashes.tolist())) == len(set(cut))
    joined = words.words_of(pa.array(["q " * words.BLOCK_BYTES + "Ab"]), words.FOLDED)
    assert joined.hashes[-1] == found.hashes[0] and len(set(joined.hashes.tolist())) == 2


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    root = {n: n for link in links for n in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(n, n) == r for n, r in root.items())


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        text = made_up_text(rng, rng.randrange(1, 400))
        rows += [(3 * i, text), (3 * i + 1, text + " tail"), (3 * i + 2, text.upper())]
    rows += [(1000, None), (1001, "  ")]
    prints = {i: near_duplicates.simhash(t, 3) for i, t in rows}
    root = dict(zip(prints, prints, strict=True))
    close = [(a, b) for a, b in combinations(prints, 2) if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2]
    for _ in range(5):
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(docs(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.fingerprint for r in found} == prints


def test_repeats_match_brute_force(spark, docs):
    rng = random.Random(8)
    passages = [made_up_text(rng, rng.randrange(10, 60)) for _ in range(12)]
    rows = []
    for i in range(80):
        text = [made_up_text(rng, rng.randrange(30), 5 if i % 9 == 0 else 900) for _ in range(3)]
        text[1:1] = [rng.choice(passages) for _ in range(i % 3)]
        rows.append((i, " \n".join(text)))
    rows += [(100, rows[5][1]), (101, "ha " * 400), (102, "ha " * 90), (103, None), (104, "é\x85x " * 20), (None, rows[7][1])]
    first = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    expected = {}
    for i, text in rows:
        w = (text or "").encode().split()
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] != i for j in range(k, k + 13)}
        expected[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = repeated_spans.without_repeats(docs(rows).selectExpr("*", "1 AS edge", "2 AS spans"))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


@pytest.mark.parametrize("vocabulary, common_pairs", [(1 << 19, 1 << 19), (12, 5)])
def test_language_model_scores(spark, docs, monkeypatch, vocabulary, common_pairs):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        text, w = [], 0
        for _ in range(rng.randrange(60)):
            w = (w * 3 + rng.choice([0, 0, 0, 1, 2])) % 40 if rng.random() < 0.97 else rng.randrange(40, 400)
            text.append(f"W{w}")
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, t) for i, (_, t) in enumerate(ODD[:5])] + [rows[3]]
    fit = language_model.fit
    monkeypatch.setattr(language_model, "fit", lambda texts: fit(texts, vocabulary))
    table = docs(rows)
    found = language_model.score_texts(table, table["doc_id"] % 10 > 0, common_pairs=common_pairs).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts, n = {}, 0
    for i, _ in rows:
        for w in tokens[i] if i % 10 else []:
            counts[w], n = counts.get(w, 0) + 1, n + 1
    for r in found:
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]), n)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in found if not r.in_training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) * (0.85 if vocabulary > 99 else 1.0)
    # After any word, the probabilities of all words and of one unknown word add up to 1.
    words = [w for w in counts if w] + ["unheard"]
    after = docs([(i, t) for i, t in rows if i % 10] + [(10 * k, f"w0 {w}") for k, w in enumerate(words, 1000)] + [(10, "w0"), (20, "w0 w1"), (30, "w1")])
    got = {r.doc_id: r.score for r in language_model.score_texts(after, after["doc_id"] % 10 > 0, common_pairs=common_pairs).collect()}
    model, _, pairs = fit(docs([r for r in rows if r[0] % 10]).select("text"), vocabulary)
    seen = dict(pairs.collect())
    for first in range(0, len(model.log_single), 7):
        total = 0.0
        for word in range(len(model.log_single)):
            pair = np.array([first << language_model.ID_BITS | word])
            gain = model.log_seen(pair, np.array([seen[int(pair[0])]]))[0] if int(pair[0]) in seen else 0
            total += 10 ** (model.log_backoff[first] + model.log_single[word] + gain)
        assert total == pytest.approx(1, abs=1e-6)
    assert all(np.isfinite(s) and s < 0 for s in got.values())


def test_shards_are_gapless_whole_and_stable(spark, docs, tmp_path):
    rows = [(i, f"text {i % 7}") for i in range(400)] + ODD
    table = docs(rows).selectExpr("*", "'a' AS shard", "1 AS slot", "2 AS record")
    found = sharding.write_shards(table, str(tmp_path / "out"), shards=5, bucket_bytes=500).collect()
    assert sorted((str(r.record.doc_id), str(r.record.text)) for r in found) == sorted((str(i), str(t)) for i, t in rows)
    for shard in {r.shard for r in found}:
        slots = sorted((r.slot, r.record.doc_id) for r in found if r.shard == shard)
        assert [s for s, _ in slots] == list(range(len(slots)))
    assert [i for _, i in slots] != sorted(filter(None, (i for _, i in slots)))
    assert {r.grown_shard for r in found if r.grown_shard != r.shard} == {5}
    grown = sharding.shuffled_shards(table, shards=6, bucket_bytes=500).collect()
    assert {(r.record.doc_id, r.shard) for r in grown} == {(r.record.doc_id, r.grown_shard) for r in found}


def test_frequent_ids_and_repeated_records_spread_over_buckets(spark, docs, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_AT_ONCE", 7)
    rows = [(1, f"text {i}") for i in range(300)] + [(None, "same")] * 300 + [(i, "other") for i in range(2, 300)]
    table = sharding.shuffled_shards(docs(rows), shards=3, bucket_bytes=500)
    found = table.withColumn("part", F.spark_partition_id()).collect()
    assert sorted((str(r.record.doc_id), r.record.text) for r in found) == sorted((str(i), t) for i, t in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    for hot in (1, None):
        assert len({r.shard for r in found if r.record.doc_id == hot}) == 1
        parts = [r.part for r in found if r.record.doc_id == hot]
        assert max(map(parts.count, set(parts))) < 150


def test_license_phrases_and_rules(spark, docs):
    texts = {
        1: "Released under the MIT License.", 2: "mit-license, MIT licence; the mit license", 3: None, 4: "nothing here",
        5: "GNU General Public License, version 3. General public license", 6: "SPDX-License-Identifier: Apache-2.0",
        7: "Dual: MIT License or " + "filler " * 40 + "the Apache License, Version 2.0",
    }
    found = {r.doc_id: r for r in licenses.license_notices(docs(list(texts.items()))).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in found.items()} == {
        1: (5, 1, 3, 3, "mit"), 2: (7, 2, 0, 5, "mit"), 3: (0, 0, None, None, ""), 4: (2, 0, None, None, ""),
        5: (9, 2, 1, 6, "gpl"), 6: (6, 0, None, None, ""), 7: (50, 2, 1, 45, "apache,mit")}
    assert found[1].labels == "mit" and found[6].labels == "apache-2.0" and "gpl-3.0" in found[5].labels
    assert found[6].score == 1.0 and found[4].score == 0.0


def test_licenses_are_found_without_other_words_around_them(spark, docs):
    texts = {
        "This tool is GPLv3.": "gpl-3.0", "Code: Apache 2.0": "apache-2.0", "apache2": "apache-2.0", "See Apache 1.1": "apache-1.1",
        "Released under\nCC BY 4.0": "cc-by-4.0", "placed into the public\ndomain": "public-domain", "released to the public domain": "public-domain",
        "All rights\nreserved": "proprietary", "GNU General\tPublic v2": "gpl-2.0", "general public3": "gpl-3.0", "gpl 1": "gpl-1.0",
        "AGPLv3": "agpl-3.0", "Affero General Public 3": "agpl-3.0", "LGPL-2.1": "lgpl-2.1", "Lesser General Public 3.0": "lgpl-3.0",
        "MPL 1.1": "mpl-1.1", "Mozilla Public 2.0": "mpl-2.0", "EPL-1.0": "epl-1.0", "Eclipse Public 2.0": "epl-2.0",
        "Artistic 1.0": "artistic-1.0", "artistic2.0": "artistic-2.0", "Open Software 3.0": "osl-3.0", "PHP 3.01": "php-3.01",
        "a simple example, open to the general reader": None}
    found = {r.doc_id: r.labels.split(",") for r in licenses.license_notices(docs(list(enumerate(texts)))).collect()}
    for i, (text, label) in enumerate(texts.items()):
        assert label is None or label in found[i], (text, found[i])
    assert found[len(texts) - 1] == [""]


def plain_labels(text):
    """All matches of all rules in the whole text, less those inside a match that outranks them."""
    padded = f" {' '.join(re.findall('[a-z0-9]+', text.lower()))} "
    hits = [(r.label, r.priority, m.start(), m.end() + 1) for s in license_rules.signatures() for r in s.rules
            for m in re.finditer(r.pattern[:-1] + "(?= )", padded)]
    return {label for label, priority, start, end in hits if not any(
        a <= start and end <= b and (other > priority or other == priority and b - a > end - start) for _, other, a, b in hits)}


def test_license_rules_match_brute_force_over_whole_texts(spark, docs):
    assert all(keyword in words.split() or "(" in words for _, keyword, words in license_rules.TEXTS)
    assert all(len(words.split()) <= license_rules.MAX_WORDS for _, _, words in license_rules.TEXTS)
    parts = ["Mozilla Public License version 2.0", "under", "MIT License", "released under the terms of the", "Apache License", "Apache License, Version 2.0",
             "GNU Lesser General Public License v3", "SPDX-License-Identifier: GPL-2.0", "BSD 3-clause license", "license", "All rights reserved."]
    parts += [words for _, _, words in license_rules.TEXTS if "(" not in words]
    rng = random.Random(8)
    texts = [words for _, _, words in license_rules.TEXTS if "(" not in words]
    apart = [f"under {'x ' * n}mozilla public license version 2.0" for n in range(30)]
    texts += apart
    texts += [" ".join(rng.choice(parts) + " x" * rng.choice([0, 0, 1, 5, 12]) for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    found = {r.doc_id: r for r in licenses.license_notices(docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        base = set(found[i].base_labels.split(",")) - {""}
        assert set(found[i].labels.split(",")) - {""} == plain_labels(text) | base, text
    assert {found[texts.index(text)].labels for text in apart} == {"mpl-2.0"}


def test_seeds_survive_two_changed_words():
    for changed in combinations(range(decontamination.MIN_WORDS), 2):
        assert any(all(i + k not in changed for k, c in enumerate(seed) if c == "1")
                   for seed in decontamination.SEEDS for i in range(decontamination.MIN_WORDS - len(seed) + 1))


def test_seeds_survive_a_changed_fifth():
    masks = [(len(seed), int(seed[::-1], 2)) for seed in decontamination.SEEDS]
    for n in range(decontamination.MIN_WORDS, 2 * decontamination.MIN_WORDS - 1):
        placed = [mask << i for size, mask in masks for i in range(n - size + 1)]
        for changed in combinations([1 << i for i in range(n)], n // 5):
            gone = sum(changed)
            assert any(not mask & gone for mask in placed), (n, bin(gone))


def test_passages_with_changed_words_are_long_enough_wherever_the_changes_are():
    for n in range(decontamination.MIN_WORDS, 21):
        item = np.arange(n)
        for changed in [*combinations(range(n), 1), *combinations(range(n), 2)]:
            doc = np.concatenate([np.full(30, -1), item, np.full(30, -1)])
            doc[[30 + i for i in changed]] = -2
            first, length, equal = decontamination.agreeing_stretch(doc, item, 30)
            assert length >= decontamination.MIN_WORDS and 5 * equal >= 4 * length, (n, changed)
            assert equal == (item[first:first + length] == doc[30 + first:30 + first + length]).sum()
    assert decontamination.agreeing_stretch(np.where(np.arange(15) % 4, np.arange(15), -1), np.arange(15), 0) == (0, 0, 0)


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs):
    rng = random.Random(5)
    items = [(i, made_up_text(rng, 20)) for i in range(30)] + [(90, None), (91, "too short")]
    rows, planted = [], set()
    for i in range(90):
        text = made_up_text(rng, 200).split()
        if i % 3 == 0:
            passage = items[i // 3][1].upper().split()
            passage[4] = passage[11] = "changed"
            text[50:50] = [w + "," for w in passage]
            planted.add((i, i // 3))
        rows.append((i, " ".join(text)))
    found = decontamination.contaminated(docs(rows + [(900 + i, t) for i, (_, t) in enumerate(ODD)]), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted
    assert {(r.doc_word, r.item_word, r.n_words, r.n_equal) for r in found.collect()} == {(50, 0, 20, 18)}


def test_leaks_in_rows_with_null_and_shared_ids(spark, docs):
    rng = random.Random(6)
    items = [(i, made_up_text(rng, 20)) for i in range(4)]
    clean, leaks = made_up_text(rng, 60), [f"{made_up_text(rng, 30)} {text}" for _, text in items]
    rows = [(None, leaks[0]), (None, clean), (7, leaks[1]), (7, leaks[2]), (7, clean), (8, leaks[3]), (8, leaks[3])]
    corpus = docs(rows).withColumns({"row": F.lit(1), "start": F.lit("x"), "item_id": F.lit(None)})
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.contaminated(corpus, tests).collect()]
    assert sorted(found, key=str) == sorted([(None, 0), (7, 1), (7, 2), (8, 3)], key=str)
    kept = decontamination.without_leaks(corpus, tests)
    assert kept.columns == corpus.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(None, clean), (7, clean)], key=str)


def plain_entities(text):
    """The four base patterns applied directly."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)]
    return [(k, *m.span()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))]


def test_entities_match_plain_patterns():
    rng = random.Random(7)
    parts = ["a@b.c", "@", ".", "@x.y", "1.2.3.4", "999", "256", "4111 1111 1111 1111", "4111111111111112", "+", "(", ")", " ", "-", "0", "é", "_%", "+1 (555) 010-9999"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert [s for s in personal_data.find_entities(text) if s[0] < 4] == plain_entities(text), text


def test_disclosing_terms_go_with_their_entity(spark, docs):
    rng = random.Random(2)
    rows = [(i, f"{made_up_text(rng, 30)} ask Zebulon at boss@corp.example about {made_up_text(rng, 30)}") for i in range(6)]
    rows += [(i, f"{made_up_text(rng, 30)} ask somebody about it") for i in range(10, 40)]
    rows += [(900 + k, text) for k, (_, text) in enumerate(ODD)]
    found = {r.doc_id: r for r in personal_data.personal_data(docs(rows)).collect()}
    for i in range(6):
        spans = [s.split(":") for s in found[i].spans.split(",")]
        assert found[i].n_email == 1 and "Zebulon" in [rows[i][1][int(a):int(b)] for k, a, b in spans if k == "term"]
        assert "ask" not in [rows[i][1][int(a):int(b)] for _, a, b in spans]
    assert all(found[i].spans == "" for i in range(10, 40))
    clean = personal_data.sanitised(docs(rows).selectExpr("*", "1 AS spans", "2 AS record"))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == ["doc_id", "text", "spans", "record"] and clean.count() == len(rows)
    assert "[EMAIL]" in texts[0] and "Zebulon" not in texts[0] and texts[10] == dict(rows)[10]


def test_disclosing_terms_are_found_far_from_their_entity(docs):
    rng = random.Random(3)
    rows = [(i, f"{made_up_text(rng, 20)} ask Zebulon at boss@corp.example, {made_up_text(rng, 20)}") for i in range(6)]
    rows += [(10, "Zebulon was here. é Zebulon"), (11, "Zebulon was here. é Zebulon"), (12, "nobody was here"), (None, "so was zebulon")]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs(rows)).collect()}
    assert found[10] == found[11] == "term:0:7,term:20:27" and found[12] == "" and found[None] == "term:7:14"
    assert {r.text for r in personal_data.sanitised(docs(rows)).where("doc_id is null or doc_id > 9").collect()} == {
        "[TERM] was here. é [TERM]", "nobody was here", "so was [TERM]"}


@pytest.mark.parametrize("name", ["token", "apikey", "API-KEY", "accesskey", "access_key", "Passwd"])
def test_secrets_without_digits_are_found(docs, name):
    (row,) = personal_data.personal_data(docs([(1, f"{name}=ABCDEFGHIJKLMNOPQRST")])).collect()
    assert row.spans == f"secret:{len(name) + 1}:{len(name) + 21}"


def test_terms_count_once_in_each_text(spark, docs):
    texts = ["a b a", "a b a", "b c", "c", "", "c d"]
    terms = docs([(1, t) for t in "abcx"]).select(personal_data._terms(F.array_join(F.array("text"), ""))[0].alias("term"), "text")
    counted = personal_data._texts_with(docs(list(enumerate(texts))), terms.select("term"))
    assert {r.text: r.n_texts for r in counted.join(terms, "term").collect()} == {"a": 2, "b": 3, "c": 3}


def test_repeated_spans_of_texts_that_share_an_id(docs):
    rng = random.Random(4)
    passage, other = made_up_text(rng, 20), made_up_text(rng, 15)
    rows = [(1, f"x {passage} y"), (2, f"{other} {passage} z"), (2, "short"), (2, other), (None, f"{passage} v"), (None, "w"), (None, f"u {other}")]
    found = repeated_spans.without_repeats(docs(rows)).collect()
    expected = [(1, f"x {passage} y"), (2, f"{other} z"), (2, "short"), (2, other), (None, "v"), (None, "w"), (None, "u")]
    assert sorted((r.doc_id or 9, r.kept) for r in found) == sorted((i or 9, t) for i, t in expected)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 20]) for i in range(300)]
    rows += [(301, None), (302, [1.0, None]), (303, [float("nan")] * 5), (304, [float("inf")] * 5), (None, [1.0] * 5), (305, [2.0])]
    usable = {i: np.floor(np.pad(np.array(v, float), (0, 5 - len(v))) * 64).astype(int) for i, v in rows[:300] + rows[-1:]}
    expected = []
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = vector_search.top_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_vectors_that_share_an_id_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_BATCH", 4)
    rng = np.random.default_rng(2)
    rows = [(i % 50, [float(x) for x in rng.integers(-9, 10, 6)]) for i in range(130)]
    rows += [rows[20]] * 3 + [(0, rows[7][1])] * 30
    expected = []
    for own, (q, query) in enumerate(rows):
        if q % 20 == 0:
            best = sorted((-int(np.dot(query, v)), i) for row, (i, v) in enumerate(rows) if row != own)[:20]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS row", "0 AS id", "1 AS block", "2 AS share")
    found = vector_search.top_vectors(table, "id % 20 = 0", scale=1)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_word_cache_gives_the_tokenizers_ids(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    for text in ["It's 12 O'CLOCK,, café É́ x y z", "\x1c a\x01b ΣΑΣ İ ", "", "a <|endoftext|> b", "don't can't!!... $5.00"]:
        assert packing.token_ids(text, tokenizer).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_new_words_of_letters_are_encoded_together(tokenizer, monkeypatch):
    plain, encoded = Tokenizer.from_file(tokenizer), []

    class Counting:
        model, get_vocab = plain.model, plain.get_vocab

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(packing, "_tokenizer", lambda path: Counting())
    packing._known_words(tokenizer).clear()
    # Made-up words; in the last text some letters come apart when lower-cased or normalised.
    for text, most in [("Qwopli zarnitu, blévoßen. ΣΑΣ 漢字 zarnitu qwopli", 3), ("vİlmo \u0958arn drelmo", 4)]:
        encoded.clear()
        assert packing.token_ids(text, tokenizer).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoded) <= most
    packing._known_words(tokenizer).clear()


def test_packing_is_whole_and_tight(spark, docs, tokenizer):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, rng.randrange(200))) for i in range(200)] + ODD
    pieces = packing.token_pieces(docs(rows), tokenizer, length=256).cache()
    placed = packing.packed(pieces.drop("ids"), 256, group_pieces=40).collect()
    assert len(placed) == pieces.count()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(by_sequence) <= 1.02 * sum(r.length for r in placed) / 256 + 1
    crc = packing.pack_documents(docs([(1, "hello world")]), tokenizer).first()
    ids = [*Tokenizer.from_file(tokenizer).encode("hello world", add_special_tokens=False).ids, 0]
    assert crc.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    whole = packing.sequences(docs([(1, "hello world")]), tokenizer).first()
    assert whole.ids == ids


def test_bin_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        assert packing.fewest_bins(lengths, 100) <= len(packing.best_fit(lengths, 100)[2])
    assert packing.fewest_bins(np.array([60, 60, 60]), 100) == 3
    for length, per_bin in ((700, 2), (600, 3), (420, 4), (1024, 2)):
        assert packing.fewest_bins(np.full(1000, length), 2048) == -(-1000 // per_bin)


@pytest.mark.parametrize("lengths, fewest", [([700], 500), ([700, 600, 5], 223), ([1000, 40], 255)])
def test_packing_in_many_small_groups(spark, lengths, fewest):
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", f"element_at(array({', '.join(map(str, lengths))}), int(id % {len(lengths)}) + 1) AS length")
    placed = packing.packed(pieces, 2048, group_pieces=60).collect()
    assert len(placed) == len({r.doc_id for r in placed}) == 1000
    end = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 2048 and len(end) <= fewest * 1.05


def test_classifier_on_held_out_texts(spark, docs):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1500):
        text = [made_up_text(rng, 12) + "." for _ in range(6)]
        kind = i % 5
        if kind == 1:
            text = [t.upper() for t in text]
        elif kind == 2:
            text = ["buy buy buy buy buy buy"] * 6
        elif kind == 3:
            text[3] += f" zzgrim{rng.randrange(99)} zzgrim{rng.randrange(99)}"
        rows.append((i, " ".join(text)))
        if i < 1200:
            labels.append((i, int(kind not in (1, 2)), int(kind == 3)))
    found = quality.score_documents(docs(rows + [(5000 + i, t) for i, (_, t) in enumerate(ODD)]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    right = [r.keep == (r.doc_id % 5 in (0, 4)) for r in found.collect() if 1200 <= r.doc_id < 1500]
    assert len(right) == 300 and np.mean(right) > 0.97
    unaided = quality.score_documents(docs(rows)).collect()
    assert np.mean([r.keep == (r.doc_id % 5 not in (1, 2)) for r in unaided]) > 0.95


def test_documents_without_a_verdict_teach_the_scorer_however_many_have_one(spark, docs):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, 30) + ".") for i in range(1600)]
    rows = [(i, t.upper() if i % 4 == 0 else t) for i, t in rows[:1100]] + [(i, f"{t} zzgrim #### #### ####" if i % 2 else t) for i, t in rows[1100:]]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(1100)], "doc_id long, quality int, toxic int")
    scorer = quality.fit_scorer(docs(rows), labels)
    plain = made_up_text(rng, 30)
    without, with_word = scorer.unfit(pa.array([f"{plain}.", f"{plain} zzgrim."]))
    assert with_word > 2 * without


@pytest.mark.parametrize("operator", [
    licenses.license_notices, near_duplicates.near_duplicate_groups, repeated_spans.without_repeats, personal_data.personal_data, personal_data.sanitised,
    sharding.shuffled_shards, quality.score_documents, quality.keep_fit])
def test_odd_and_empty_tables(spark, docs, operator):
    table = docs(ODD).selectExpr("*", "'x' AS lang", "1 AS fingerprint", "2 AS start")
    assert operator(table).count() == len(ODD)
    assert operator(table.limit(0)).count() == 0


def test_empty_tables_of_the_other_operators(spark, docs, tokenizer):
    none = docs([])
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert decontamination.contaminated(none, none, item_key="doc_id").count() == 0
    assert vector_search.top_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "id > 0").count() == 0
