"""Each corpus operator against a brute-force version or an exact round trip, odd rows included."""

import hashlib
import os
import random
import re
import time
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (
    bpe,
    exact_dedup,
    html_extract,
    language,
    licenses,
    near_dedup,
    packing,
    quality_neighbours,
    quality_rules,
    suffix_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, n_bytes int"


def make_texts():
    """Invented texts: random words, copies, near copies, shared passages, odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh é", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(60)]
    for text in texts[:12]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text, text.upper().replace(" ", "\n")]
    shared = " ".join(rng.choices(vocabulary, k=25))
    texts += [f"{a} {shared} {b}" for a, b in zip(texts[20:26], texts[30:36], strict=True)]
    texts += [None, None, "", " \n", "one", "One", "two words", "x" * 60, "ab" * 90, "ü" * 40]
    return [*texts, " ".join(rng.choices(vocabulary, k=6000))]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also return."""
    rows = [(i, t, "xx", "a", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_match_sql(spark, docs, no_docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = con.sql(exact_dedup.FIND_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.find_copies(spark, docs).collect())) == sorted(expected)
    assert exact_dedup.find_copies(spark, no_docs).count() == 0


def test_digest_index_remembers_earlier_batches(spark, docs):
    first, second = docs.where("doc_id < 80"), docs.where("doc_id >= 70")
    exact_dedup.find_copies(spark, first, "remembered_texts")
    found = by_id(exact_dedup.find_copies(spark, second, "remembered_texts"))
    whole = by_id(exact_dedup.find_copies(spark, docs))
    assert all(not found[i]["kept"] for i in found if i >= 80 and whole[i]["keep_id"] < 80)
    assert spark.table("remembered_texts").count() == len({r["text_sha256"] for r in whole.values()})


def test_dropping_copies_keeps_one_of_repeated_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (None, "ab"), (None, "null id"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, exact_dedup.drop_copies(spark, docs).collect()), key=str)
    assert found == sorted([(1, "a b"), (1, "other"), (None, "null id"), (2, None)], key=str)


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_match_all_pairs(spark, docs, texts, words):
    sets = [shingles(t, words) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    found = by_id(near_dedup.find_near_copies(spark, docs, words=words))
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(sets))] == component
    assert all(found[i]["kept"] == (component[i] == i) for i in found)


@pytest.mark.parametrize("chunk", [3, 256])
def test_texts_that_drift_apart_stay_one_component(spark, monkeypatch, chunk):
    """Each invented text is close to the next ones only; a leader never sees them all."""
    monkeypatch.setattr(near_dedup, "CHUNK", chunk)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 101])) for i in range(60)]
    rows += [(100 + i, " ".join(words[200 + i : 130 + i : -1])) for i in (0, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(near_dedup.find_near_copies(spark, docs, words=2))
    assert {i: r["component_id"] for i, r in found.items()} == {i: 0 if i < 100 else i for i, _ in rows}


def test_near_copies_of_nothing(spark, no_docs):
    assert near_dedup.find_near_copies(spark, no_docs).count() == 0


def test_repeated_passages_match_brute_force(spark, docs, texts, no_docs):
    data, seen = [(t or "").encode() for t in texts], {}
    found = by_id(suffix_dedup.cut_passages(spark, docs))
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if seen.setdefault(text[at : at + 50], i) < i:
                gone[at : at + 50] = True
        left = bytes(np.frombuffer(text, np.uint8)[~gone])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected = (len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
        assert tuple(found[i])[1:] == expected, i
    assert suffix_dedup.cut_passages(spark, no_docs).count() == 0


def test_common_hashes_are_split_without_losing_matches(spark, monkeypatch):
    """Invented texts that hold one phrase everywhere, so many strings share its hash."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    texts = [" ".join(f"{w} of the same" for w in rng.choices(words, k=150)) for _ in range(60)]
    texts += [a[500:900] + b[300:700] for a, b in zip(texts[:20], texts[20:40], strict=True)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(map(tuple, suffix_dedup.cut_passages(spark, docs).collect()))
    assert sum(r[2] for r in whole) > 10000
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 1)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5000)
    large = suffix_dedup.large_values(docs, 50)
    assert large
    data = "".join(texts).encode()
    sizes = []
    for split in ((), large):
        _, _, size, value = suffix_dedup.cut_pieces(
            np.frombuffer(data, np.uint8), np.array([0, len(data)]), 50, split
        )
        sizes.append(np.bincount(np.unique(value, return_inverse=True)[1], size - 49).max())
    assert sizes[1] < sizes[0] / 5
    assert sorted(map(tuple, suffix_dedup.cut_passages(spark, docs).collect())) == whole


def test_large_shards_merge_their_arrays(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", 300)
    rng = np.random.default_rng(3)
    base = rng.integers(97, 100, 400).astype(np.uint8)
    pieces = [base[a : a + 80] for a in rng.integers(0, 300, 40)]
    doc = rng.permutation(40)
    sizes = np.full(40, 80)
    found = suffix_dedup.earlier_strings(np.concatenate(pieces), sizes, doc, 50)
    for k, piece in enumerate(pieces):
        for at in range(31):
            text = piece[at : at + 50].tobytes()
            earlier = any(text in p.tobytes() for p, d in zip(pieces, doc, strict=True) if d < doc[k])
            assert found[80 * k + at] == earlier


def test_token_ids_and_text_round_trip(spark, docs, texts, no_docs):
    from tokenizers import Tokenizer

    file = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    found = by_id(bpe.round_trip(docs, file, keep_ids=True))
    for i, text in enumerate(texts):
        assert found[i]["ids"] == whole.encode(text or "", add_special_tokens=False).ids
        assert found[i]["decoded"] == (text or "")
    assert bpe.round_trip(no_docs, file).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_joined_words_equal_whole_texts(name):
    table, rng = bpe.WordTable(tokenizer(name)), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(" \n\tab'sS1!é́　\x1c\x85Σ", k=rng.randint(1, 30)))
        ids = table.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(table.encode(text), "<u4").tolist() == ids, text


def test_packing_places_every_piece_once(spark, docs, texts, no_docs):
    file, capacity = tokenizer("word_bpe_49k.json"), 128
    rows = packing.pack(spark, docs, file, capacity).toPandas()
    table = bpe.WordTable(file)
    for i, text in enumerate(texts):
        ids = table.encode(text) + (1).to_bytes(4, "little")
        own = rows[rows.doc_id == i].sort_values("piece")
        parts = [ids[k : k + 4 * capacity] for k in range(0, len(ids), 4 * capacity)]
        assert own.length.tolist() == [len(p) // 4 for p in parts]
        assert own.start.tolist() == [capacity * k for k in range(len(parts))]
        assert own.ids_crc32.tolist() == [zlib.crc32(p) for p in parts]
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]]
        assert held.length.sum() <= capacity
    assert packing.pack(spark, no_docs, file).count() == 0


def test_packing_is_as_tight_as_exhaustive_search():
    def fewest(items, room):
        if not items:
            return 0
        head, rest = items[0], items[1:]
        best = 1 + fewest(rest, [*room, 10 - head])
        for k in {r: k for k, r in enumerate(room) if r >= head}.values():
            best = min(best, fewest(rest, [*room[:k], room[k] - head, *room[k + 1 :]]))
        return best

    rng = random.Random(4)
    for _ in range(300):
        items = sorted((rng.randint(1, 10) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = {n: items.count(n) for n in items}
        bins = packing.plan_bins(counts, 10)
        assert sorted(n for many, held in bins for n in held * many) == sorted(items)
        fixed = packing.reduce_dominated(counts, 10)
        rest = [n for n in sorted(counts, reverse=True) for _ in range(counts[n])]
        assert sum(many for many, _ in fixed) + fewest(rest, []) == fewest(items, [])


def test_packing_leaves_room_for_three():
    lengths = {27: 1, 16: 1, 15: 1, 12: 1, 8: 3}
    assert not packing.reduce_dominated(lengths, 50)


def test_rule_counts_match_plain_python(docs, texts, no_docs):
    found = by_id(quality_rules.judge(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = found[i]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated) and row["base_failed"] == failed
        assert not (failed and row["kept"])
    assert quality_rules.judge(no_docs).count() == 0


def test_clean_texts_of_other_languages_are_kept(spark):
    texts = [
        "Утром мы вышли из дома и пошли к реке, где на берегу стояла старая лодка. Вода была тихой, "
        "и солнце медленно поднималось над лесом, но ветер с севера нёс холод.",
        "Το πρωί φύγαμε από το σπίτι και πήγαμε στο ποτάμι, όπου μια παλιά βάρκα ήταν δεμένη στην όχθη. "
        "Το νερό ήταν ήσυχο και ο ήλιος ανέβαινε αργά πάνω από το δάσος.",
        "Sabah evden çıktık ve nehre doğru yürüdük; kıyıda eski bir tekne duruyordu. Su çok sakindi, güneş "
        "ormanın üzerinde yavaşça yükseliyordu ama kuzeyden gelen rüzgar soğuktu ve bu bizi üşüttü.",
        "في الصباح خرجنا من البيت ومشينا إلى النهر حيث كان قارب قديم يقف على الضفة وكان الماء هادئا "
        "والشمس ترتفع ببطء فوق الغابة لكن الريح كانت باردة جدا",
        "सुबह हम घर से निकले और नदी की ओर चले जहाँ किनारे पर एक पुरानी नाव खड़ी थी पानी शांत था और "
        "सूरज धीरे धीरे जंगल के ऊपर उठ रहा था",
        " ".join(f"keyword{chr(97 + i)}" for i in range(25)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(quality_rules.judge(docs))
    assert [found[i]["kept"] for i in range(len(texts))] == [True] * 5 + [False]


def test_main_text_of_invented_pages(spark):
    page = (
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p><b>First  line<br>"
        "<p>Second &lt;line&gt;\n goes on here.</p><div class='ad'>Buy now!</div><p>Third.</article>"
        "<section id='comments'><p>A reader says that this is a long and pleasant comment.</p></section>"
        "<footer>&copy; 2024</footer>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "<nav>menu</nav>"), (4, "u", "<p>Plain text.")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [r["text"] for r in html_extract.extract(pages).collect()]
    assert found == ["A & B\nFirst line\nSecond <line> goes on here.\nThird.", "", "", "", "Plain text."]


@pytest.mark.parametrize(
    "unread",
    [
        "<datalist><option value='a'><option value='b'></datalist>",
        "<select><option>One<option>Two</select>",
        "<select><option>One<option>Two",
        "<svg viewBox='0 0 1 1'/>",
        "<svg><title/><path d='M0 0'/><text>Drawn</text></svg>",
        "<svg><path d='M0 0'>",
        "<object data='a.swf'><p>No player</p></object>",
        "<object data='a.swf'>",
        "<script>'<p>'</script>",
    ],
)
def test_text_after_unread_elements_stays(unread):
    article = "<article><p>The first line of the text.</p><p>One <svg><path/></svg>more line.</p></article>"
    expected = "The first line of the text.\nOne more line."
    assert html_extract.main_text(f"<div>{unread}</div>{article}") == expected
    assert html_extract.main_text(f"{unread}{article}<svg></svg><select></select>") == expected


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id='aspnetForm'>",
        "<div class='site has-sidebar'>",
        "<div class='overflow-hidden'>",
        "<div class='page comments-open'>",
        "<div id='search-page'>",
    ],
)
@pytest.mark.parametrize("inner", ["<main><article>", "<div>"])
def test_articles_in_named_wrappers_stay(wrapper, inner):
    lines = [f"Line {i} of the text goes on for a while, as lines of articles do." for i in range(6)]
    ends = inner.replace("<", "</") if inner == "<div>" else "</article></main>"
    page = (
        f"<body>{wrapper}<nav><a href='/'>Home</a></nav>{inner}<h1>The heading</h1>"
        + "".join(f"<p>{x}</p>" for x in lines)
        + f"{ends}<div class='sidebar'><p>Other things that one may read here.</p></div>"
        "<div id='comments'><article><p>A reader says that this is a pleasant text.</p></article></div>"
    )
    assert html_extract.main_text(page) == "\n".join(["The heading", *lines])


LINES = [f"Line {i} of the text goes on for a while, and it's as long as lines are." for i in range(6)]


@pytest.mark.parametrize("start", ['<div class="x"">', "<img alt=it's src=a.png>", "<p title = 'a > b'>", "<a b==c d>"])
def test_quotes_in_tags_hide_no_text(start):
    page = f"<body><article>{start}" + "".join(f"<p>{x}</p>" for x in LINES) + "</article>"
    assert html_extract.main_text(page) == "\n".join(LINES)


@pytest.mark.parametrize("name", ["main-footer", "main-sidebar", "main-ad", "article-comments", "mainFooter"])
def test_parts_named_after_the_article_are_left_out(name):
    other = f"<div class='{name}'><p>Something else that one may read on this page.</p></div>"
    page = "<body><div class='main'>" + "".join(f"<p>{x}</p>" for x in LINES) + f"</div>{other}"
    assert html_extract.main_text(page) == "\n".join(LINES)


def test_stray_end_tags_cost_little():
    started = time.process_time()
    assert html_extract.main_text("<div>" * 20000 + "</b></x>" * 20000 + "The end.") is not None
    assert time.process_time() - started < 5


def test_cut_is_the_cheapest_of_all():
    rng = random.Random(6)
    for _ in range(50):
        n = 6
        source, sink = ([rng.randint(0, 5) for _ in range(n)] for _ in range(2))
        edges = [(i, j, rng.randint(0, 3)) for i in range(n) for j in range(i)]

        def cost(kept, source=source, sink=sink, edges=edges):
            own = sum(t if k else s for k, s, t in zip(kept, source, sink, strict=True))
            return own + sum(c for i, j, c in edges if kept[i] != kept[j])

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert cost([int(k) for k in html_extract.minimum_cut(source, sink, edges)]) == best


def test_language_on_held_out_documents(spark, data_dir, no_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 !?")], "doc_id long, text string")
    found = language.identify(spark, docs.unionByName(odd, allowMissingColumns=True)).toPandas()
    assert (found[found.doc_id < 0].lang_pred == "und").all()
    held = found[found.held_out & (found.doc_id >= 0)].merge(docs.toPandas(), on="doc_id")
    assert (held.lang_pred == held.lang).mean() > 0.97
    assert found.score.between(0, 1).all()
    assert language.drop_unknown(spark, no_docs).columns == no_docs.columns
    stay = language.drop_unknown(spark, docs.withColumn("score", F.lit("clash")))
    assert stay.columns == [*docs.columns, "score"]
    # Rows stay in Spark; only their texts go to Python.
    assert "MapInArrow" not in stay._jdf.queryExecution().executedPlan().toString()
    long = F.length("text") > 200
    assert stay.where(long).count() >= 0.998 * docs.where(long).count()


def test_texts_without_labels_stay(spark):
    rows = [(1, "Plain words.", None), (2, "Просто слова.", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in language.drop_unknown(spark, docs).collect()) == [1, 2]


def test_quality_on_held_out_documents(spark, data_dir, no_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality_neighbours.score_quality(spark, docs, labels).toPandas()
    held = found[found.held_out].merge(labels.toPandas(), on="doc_id")
    assert held[held.quality == 1].predicted.mean() > 0.97
    assert held[held.quality == 0].predicted.mean() < 0.4
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert quality_neighbours.score_quality(spark, odd, labels.limit(0)).count() == 2
    assert quality_neighbours.score_quality(spark, no_docs, labels).count() == 0


def test_licences_are_matched_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c.txt", "no notice"),
        ("a/b/own.txt", "text\nLicensed under the Apache License, Version 2.0."),
        ("ab/c.txt", "a licence of poetry"),
        ("ab/null.txt", None),
        (None, None),
    ]
    found = licenses.scan(spark, spark.createDataFrame(rows, "path string, text string")).collect()
    assert {(r["path"], r["licence"], r["found_in"]) for r in found} == {
        ("a/LICENSE", "MIT", "a/LICENSE"),
        ("a/b/c.txt", "MIT", "a/LICENSE"),
        ("a/b/own.txt", "Apache-2.0", "a/b/own.txt"),
        ("ab/c.txt", None, None),
        ("ab/null.txt", None, None),
        (None, None, None),
    }


def test_whole_licences_and_broken_headers_are_found(spark):
    go = "// Copyright 2009 The Authors.\n// Use of this source code is governed by a BSD-style\n// license that can be found"
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"
    lesser = (
        "# This library is free software; you can redistribute it and/or modify it under the terms of the GNU\n"
        "# Lesser General Public License as published by the Free Software Foundation; either version 2.1 of\n# the License"
    )
    prose = "The river was calm and the boat lay at the bank while we walked on through the wood. " * 5
    texts = {
        "bsd3/LICENSE": "Copyright (c) 2020, A\n\n" + licenses.BSD_2 + licenses.BSD_3 + licenses.WARRANTY,
        "bsd3/a.c": "int a;",
        "bsd2/LICENSE": "Copyright (c) 2020, A\n\n" + licenses.BSD_2 + licenses.WARRANTY,
        "mit/LICENSE": "Copyright (c) 2020 A\n\n" + licenses.MIT,
        "isc/LICENSE": licenses.ISC,
        "go/a.go": go,
        "mpl/a.js": mpl,
        "lgpl/a.h": lesser,
        "agpl/COPYING": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright (C) 2007 Free Software",
        "long/a.txt": f"{prose}Released under the MIT License. {prose}",
        "none/a.txt": f"{prose}He gave us permission to use the boat. {prose}",
    }
    found = licenses.scan(spark, spark.createDataFrame(list(texts.items()), "path string, text string"))
    assert {r["path"]: r["licence"] for r in found.collect()} == {
        "bsd3/LICENSE": "BSD-3-Clause",
        "bsd3/a.c": "BSD-3-Clause",
        "bsd2/LICENSE": "BSD-2-Clause",
        "mit/LICENSE": "MIT",
        "isc/LICENSE": "ISC",
        "go/a.go": "BSD-3-Clause",
        "mpl/a.js": "MPL-2.0",
        "lgpl/a.h": "LGPL-2.1",
        "agpl/COPYING": "AGPL-3.0",
        "long/a.txt": "MIT",
        "none/a.txt": None,
    }


def test_common_notices_are_found_in_any_corpus(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "licensed under the terms of the MIT license": "MIT",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "The identifier of the boat was 4, by and by.": None,
    }
    rows = [(str(i), text) for i, text in enumerate(notices)]
    for given in (rows, rows + [(f"more/{i}", f"Released under the MIT License {i}") for i in range(50)]):
        found = licenses.scan(spark, spark.createDataFrame(given, "path string, text string"))
        by_path = {r["path"]: r["licence"] for r in found.collect()}
        assert [by_path[path] for path, _ in rows] == list(notices.values())


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert len(rows) and not rows.duplicated(["doc_id", "piece"]).any()
    kept = {i for i, t in enumerate(make_texts()) if t and re.search(r"[^\W\d_]", t)}
    assert set(rows.doc_id) <= kept
