"""Near duplicates, licences, fingerprints, archives and classifiers on small tables."""

from __future__ import annotations

import base64
import hashlib
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
import xxhash

from strata.llm import license_signatures, licenses, order_minhash, packing, quality, simhash, toxicity, vectors, warc
from strata.llm.components import components
from strata.llm.files import new_folder


def smallest(links, nodes):
    """The smallest node that each node reaches."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components(spark):
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (180, 2))] + [(i, i + 1) for i in range(400, 460)]
    links += [(500, i) for i in range(501, 560)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: c for n, c in smallest(links, range(600)).items() if n in nodes}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "One  two", "one two", "É é\x0bÀ"]
    for _ in range(12):
        words = rng.choice(vocabulary, 300).tolist()
        for change in range(8):
            texts.append(" ".join(words))
            words[int(rng.integers(300))] = f"x{change}"
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 2]
    assert len({prints[i] ^ prints[j] for i, j in links}) > 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS fingerprint")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    groups = smallest(links, range(len(texts)))
    assert found == {i: (p, groups[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_all_links_up_to_a_distance(spark, distance):
    rng = np.random.default_rng(distance)
    some = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 40)] + [0, -1]
    for x in some[:30]:
        flipped = sum(1 << int(b) for b in rng.choice(63, int(rng.integers(1, 7)), replace=False))
        some.append(x ^ flipped)
    expected = {(min(a, b), max(a, b)) for a in some for b in some if 0 < ((a ^ b) % 2**64).bit_count() <= distance}
    found = simhash.links(spark.createDataFrame([(x,) for x in sorted(set(some))], "p long"), distance)
    assert {tuple(r) for r in found.collect()} == expected


def test_licenses(spark):
    texts = {
        0: None,
        1: "",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "Under the MIT license under the mit-license!",
        4: "This is cc-by-nc-sa 4.0, licensed under CC BY-NC-SA 4.0",
        5: "GNU General Public License, version 3. SPDX-License-Identifier: MIT",
        6: "mit der Lizenz; sunder the mit license",
        7: "É under the mit licenseé",
        8: "cc by nc cc by nc",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS words")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {i: r.n_words for i, r in rows.items()} == {0: 0, 1: 0, 2: 8, 3: 8, 4: 16, 5: 10, 6: 7, 7: 5, 8: 6}
    phrases = {i: [(d.start, d.label) for d in r.detections if d.phrase] for i, r in rows.items()}
    assert phrases[2] == [(3, "apache-2")] and phrases[3] == [(0, "mit"), (4, "mit")]
    assert phrases[8] == [(0, "cc-by-nc"), (3, "cc-by-nc")] and not phrases[6] and not phrases[7]
    assert rows[2].labels == ["apache-2"] and rows[4].labels == ["cc-by-nc", "cc-by-nc-sa"]
    assert rows[5].labels == ["gpl-3", "mit"] and rows[5].score == 1.0 and rows[1].score == 0.0


def test_columns_named_like_helpers_are_kept(spark):
    docs = spark.createDataFrame([(1, "under the mit license")], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS _text", "2 AS _words", "3 AS _hinted", "4 AS _present", "5 AS _REST", "6 AS _row", "7 AS length")
    found = licenses.scan_licenses(docs).first()
    assert (found["_text"], found["_words"], found["_hinted"], found["_present"], found["_REST"], found.labels) == (1, 2, 3, 4, 5, ["mit"])
    printed = simhash.fingerprints(docs).first()
    assert printed["_text"] == 1 and printed.fingerprint != 0
    placed = packing.pack(docs, 10).first()
    assert placed["_row"] == 6 and placed.offset == 0


def spellings(pattern):
    """All texts that a pattern of literals, [..], (?:..|..) and ? matches."""
    group = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|([^()])(\?)", pattern)
    if not group:
        return {pattern}
    inner, some, chars, any_char, char, maybe = group.groups()
    choices = inner.split("|") if inner is not None else expand(chars) if chars else [char]
    choices = [*choices, *([""] if some or any_char or maybe else [])]
    return {text for c in choices for text in spellings(pattern[: group.start()] + c + pattern[group.end() :])}


def expand(chars):
    """The characters of a class such as sc or 1-4."""
    return re.sub("(.)-(.)", lambda m: "".join(map(chr, range(ord(m[1]), ord(m[2]) + 1))), chars)


def test_every_spelling_of_a_licence_holds_its_keyword():
    for keyword, name in license_signatures.NAMES.values():
        found = spellings(name)
        assert all(re.fullmatch(name, text) and keyword in f" {text} " for text in found), name
    assert "gnu general public license version 3" in spellings(license_signatures.NAMES["gpl-3"][1])


def test_spellings_of_licences(spark):
    texts = {
        "Licensed under the General Public License, version 3": ["gpl-3"],
        "FreeBSD license": ["bsd-2-clause"],
        "Zero clause BSD license": ["0bsd"],
        "licensed under the Creative Commons Attribution-Share Alike 3.0": ["cc-by-sa"],
        "licensed under the Creative Commons Attribution-Non-Commercial": ["cc-by-nc"],
        "AGPLv3, see the license": ["agpl-3"],
        "Released as Apache 2.0": ["apache-2"],
        "CC0 1.0": ["cc0"],
        "EUPL 1.2": ["eupl-1.2"],
        "CDDL 1.0": ["cddl-1"],
        "ODbL 1.0": ["odbl-1"],
        "AGPLv3": ["agpl-3"],
        "From OSL to Illinois, mit Apache": [],
        "License: EUPL": ["eupl-1.2"],
        "Licensed under GPLv3": ["gpl-3"],
        "Licensed under GPLv2": ["gpl-2"],
        "Licensed under LGPLv2.1": ["lgpl-2.1"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2"],
        "SPDX-License-Identifier: EPL-2.0": ["epl-2"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "Licensed under the Mozilla Public License v2.0": ["mpl-2"],
        "Apache License v2.0": ["apache-2"],
        "Available under GPL": ["gpl"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": ["isc"],
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": ["apache-2"],
        "TERMS AND CONDITIONS FOR COPYING, DISTRIBUTION AND MODIFICATION": ["gpl-2"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
        "Direct flights from OSL take under two hours": [],
        "provided under MIT supervision": [],
    }
    rows = licenses.scan_licenses(spark.createDataFrame([(t, t) for t in texts], "own string, text string")).collect()
    assert {r.own: r.labels for r in rows} == texts


def test_order_minhash_follows_edits():
    words = [f"word{i}" for i in range(400)]
    text = " ".join(words)
    own = order_minhash.fingerprint(text)
    near = order_minhash.fingerprint(text.replace("word7 ", "else "))
    turned = order_minhash.fingerprint(" ".join(words[200:] + words[:200]))
    assert order_minhash.likeness(own, own) == 1 > order_minhash.likeness(own, near) > 0.8
    assert order_minhash.likeness(own, turned) < order_minhash.likeness(own, near)
    assert order_minhash.likeness(own, order_minhash.fingerprint("z" * 9000)) < 0.1
    assert order_minhash.likeness(order_minhash.fingerprint(""), order_minhash.fingerprint("")) == 1


@pytest.mark.parametrize("count", [12, 36, 120, 900, 6000])
def test_order_counts_in_texts_of_any_length(count):
    rng = np.random.default_rng(count)
    text = "".join(rng.choice(list("abcdefghijklmnop"), count))
    own = order_minhash.fingerprint(text)
    turned = order_minhash.fingerprint(text[count // 2 :] + text[: count // 2])
    assert order_minhash.likeness(own, turned) < 0.68  # half of all pairs of runs change places
    assert order_minhash.likeness(own, order_minhash.fingerprint(text + "q")) > 0.6


def test_parts_are_the_smallest_runs_of_the_whole_text():
    """Against a plain version: texts have equal parts where the same two runs in the same order are smallest."""
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("ab c"), n)) for n in (3, 5, 6, 40, 200, 500)]

    def plain(text):
        hashes, places = (x.tolist() for x in order_minhash._runs(text))
        found = []
        for draw in order_minhash._DRAWS[:, 0].tolist():
            smallest = sorted(zip(hashes, places, strict=True), key=lambda run: run[0] * draw % 2**64)[:2]
            found.append(tuple(h for h, _ in sorted(smallest, key=lambda run: run[1])))
        return found

    texts += [t[:-1] for t in texts] + [t[3:] + t[:3] for t in texts]
    parts = [(plain(t), order_minhash.fingerprint(t)) for t in texts]
    for a, x in parts:
        for b, y in parts:
            assert np.isclose(np.mean([i == j for i, j in zip(a, b, strict=True)]), order_minhash.likeness(x, y))


@pytest.mark.parametrize("count", [0, 1, 2, 57])
def test_neighbours_by_descending_key(spark, count):
    texts = {7 * i - 30: None if i % 9 == 4 else f"é🙂{i} " * (i * i % 50) for i in range(count)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = order_minhash.compare_neighbours(docs).collect()
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        own, other = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        third = len(own) // 3
        assert r.text == own and r.edited == own[: len(own) - third] + other[:third]
        assert r.fingerprint == order_minhash.fingerprint(own)
        assert r.edited_fingerprint == order_minhash.fingerprint(r.edited)
        assert r.near_next == order_minhash.likeness(r.fingerprint, order_minhash.fingerprint(other))


def test_archives_come_back(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "WARC/1.1\r\n\r\nx", "z" * 3_000_000, "<p>é</p>", ""]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert rows[i].payload_bytes == len(data) and rows[i].refers_to == (None if first == i else first)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i].payload == (data if first == i else None)
    assert [r.page_id for r in warc.read_archives(spark, folder, {4, 99}).collect()] == [4]
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder, revisit_from=5)
    assert warc.read_archives(spark, folder).where("record_type = 'revisit'").count() == 2
    folder = new_folder(spark, "archives")
    warc.write_archives(pages.limit(0), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_a_damaged_payload_has_another_digest():
    digest = base64.b32encode(hashlib.sha1(b"<p>whole</p>").digest()).decode()
    whole = warc.record(1, "http://x/1", "2024-01-01T00:00:00Z", b"<p>whole</p>", digest, None)
    assert warc.parse(whole)[0]["payload_digest"] == digest
    damaged = whole.replace(b"whole", b"whale")  # damaged on purpose for this test
    assert warc.parse(damaged)[0]["payload_digest"] == base64.b32encode(hashlib.sha1(b"<p>whale</p>").digest()).decode()


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(500, 24))
    points[100:300] = points[rng.integers(0, 40, 200)] + rng.normal(size=(200, 24)) * rng.choice([0.05, 0.2, 0.33], (200, 1))
    points[300:340] = points[7]
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    groups = smallest(np.argwhere(near).tolist(), range(500))
    found = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert len(found) == 507 and near.sum() > 2500
    assert sum(found[i].n_links for i in range(500)) >= 0.99 * (near.sum() - 500)
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(500))
    assert np.mean([found[i].component_id == groups[i] for i in range(500)]) > 0.98
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 907))
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_links_are_found_where_few_lists_are_probed(spark):
    rng = np.random.default_rng(12)
    groups = np.repeat(rng.normal(size=(3000, 24)), 4, axis=0)
    points = (groups + rng.normal(size=groups.shape) * 0.15).astype("f4")
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    links = np.array([(unit[i : i + 1000] @ unit.T >= 0.95).sum(axis=1) for i in range(0, len(unit), 1000)]).ravel() - 1
    assert len(points) // vectors.LIST >= 2 * vectors.PROBES and links.sum() > 10_000
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(rows).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.9 * links.sum()


def test_a_dense_list_takes_little_memory():
    rng = np.random.default_rng(13)
    points = 1 + rng.normal(size=(5000, 64)) * 0.05
    own = pd.DataFrame({"id": range(5000), "copies": 1, "vector": list(points), "lists": [np.array([0])] * 5000, "list": 0})
    rows = pd.concat([own.assign(asks=False), own.assign(asks=True)])
    quantiser = vectors.Quantiser.fit(points[:500] / np.linalg.norm(points[:500], axis=1, keepdims=True), 1)
    tracemalloc.start()
    found = vectors._comparing(quantiser, 0.95)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["links"] == 4999).all() and (found["other"] == 0).all() and len(found) == 5000
    assert peak < 500e6


def test_a_link_counts_for_both_vectors():
    """Vector 1 looks into the list of 2 and 3; of these, only 3 looks into the list of 1."""
    lists, words = np.array([[1.0, 0.0], [0.8, 0.6]]), np.zeros((1, 2))
    compare = vectors._comparing(vectors.Quantiser(lists, (slice(0, 2),), (words,)), 0.9)
    unit = [np.array([1.0, 0.0]), np.array([0.96, 0.28]), np.array([0.96, -0.28])]
    rows = [(1, 5, unit[0], [0], 1, True), (2, 7, unit[1], [1], 1, False), (3, 9, unit[2], [1, 0], 1, False)]
    found = compare(pd.DataFrame(rows, columns=["id", "copies", "vector", "lists", "list", "asks"]))
    assert dict(zip(found["id"], found["links"], strict=True)) == {1: 16, 2: 5, 3: 0}
    assert set(found["other"]) == {1}


def made_up(rng, good=True, toxic=False):
    """A text of made-up words; a toxic one holds an inflected word of a made-up insult."""
    words = ["".join(rng.choice(list("aeioubdgklmnprst"), rng.integers(2, 9))) for _ in range(rng.integers(5, 60))]
    if toxic:
        words[int(rng.integers(len(words)))] = "zugrat" + str(rng.choice(["en", "ung", "a", "ost"]))
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    rows = [(i, made_up(rng, good=i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    rows += [(900, None, 1), (901, "", 0), (902, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(labelled.where("doc_id % 5 > 0"))
    scored = quality.score_quality(labelled.withColumn("score", labelled["doc_id"]), model).where("doc_id < 800 AND doc_id % 5 = 0").collect()
    assert np.mean([(r.score >= 0.7) == r.label for r in scored]) > 0.97
    one_label = quality.fit_quality(labelled.where("label = 1"))
    assert one_label.score("Words.") > 0.9 and quality.fit_quality(labelled.limit(0)).score("Words.") == 0.5


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(7)
    rows = [(i, made_up(rng, toxic=i % 5 == 0), int(i % 5 == 0), int(i % 10 == 0)) for i in range(900)]
    rows += [(1000, None, 0, 0), (1001, "", 0, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, even int")
    model = toxicity.fit_toxicity(labelled.where("doc_id % 7 > 0"), ("even", "toxic"))
    scored = toxicity.score_toxicity(labelled.withColumnRenamed("toxic", "truth"), model).where("doc_id % 7 = 0").collect()
    assert np.mean([(r.toxic >= 0.5) == r.truth for r in scored]) > 0.97
    nothing = toxicity.fit_toxicity(labelled.limit(0), ("even", "toxic"))
    assert toxicity.score_toxicity(labelled.limit(3), nothing).count() == 3


def test_kinds_of_toxicity_follow_the_labelled_texts(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(900):  # the insults are made up, in two invented languages
        insults = (("zugrat", "plomsk"), ("éñarqu", "übwölt"))[i % 2] if i % 6 < 2 else ()
        rows.append((i, " ".join([made_up(rng), *insults]), int(i % 6 < 2)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.where("doc_id % 7 > 0"), ("toxic",), kinds=("one", "two"))
    scored = toxicity.score_toxicity(labelled.drop("toxic"), model).where("doc_id % 7 = 0").collect()
    found = {(r.doc_id % 2 if r.doc_id % 6 < 2 else None, r.one >= 0.5, r.two >= 0.5, r.toxic >= 0.5) for r in scored}
    assert found in (
        {(None, False, False, False), (0, True, False, True), (1, False, True, True)},
        {(None, False, False, False), (1, True, False, True), (0, False, True, True)},
    )
    nothing = toxicity.fit_toxicity(labelled.limit(0), ("toxic",), kinds=("one", "two"))
    assert toxicity.score_toxicity(labelled.limit(3), nothing).count() == 3
