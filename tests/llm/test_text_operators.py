"""The text operators against plain restatements of what they compute, on small invented documents."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tradesight.llm import (decontaminate, exact_dedup, licenses, line_dedup, packing, pii, simhash, token_counts,
                            url_filter)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("ban", "dor", "fel", "gim", "hus", "jat")]
SCHEMA = "doc_id long, text string, lang string, key string, print string, row int"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark, texts):
    """Rows with extra columns named like the operators' own; a text may come with its id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "k", None, 1) for i, t in rows], SCHEMA)


ODD = [None, "", " \n\t ", "one", "É\x01é\U0001f600 x", prose(1, 20_000), prose(2, 60), prose(2, 60), (3, "one"), (None, "one"), (None, None)]


def test_exact_copies(spark):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.mark_copies(documents(spark, ODD)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {r for r in rows if r[4] == sha("one")} == {(3, 3, 3, True, sha("one")), (3, 3, 3, False, sha("one")), (None, 3, 3, False, sha("one"))}
    assert {r for r in rows if r[4] == sha("")} == {(0, 1, 3, False, sha("")), (1, 1, 3, True, sha("")), (None, 1, 3, False, sha(""))}
    kept = exact_dedup.drop_copies(documents(spark, ODD))
    assert kept.columns == documents(spark, ODD).columns
    assert kept.count() == len({t[1] if isinstance(t, tuple) else t or "" for t in ODD} - {None})
    assert exact_dedup.mark_copies(documents(spark, ODD).limit(0)).count() == 0


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    slots = exact_dedup.directory(keys, bucket_rows=100, max_depth=10)
    filled = keys.withColumn("slot", F.shiftrightunsigned("key", 54)).join(slots, "slot").groupBy("bucket").count()
    assert filled.agg(F.sum("count")).first()[0] == 5000
    assert filled.agg(F.max("count")).first()[0] <= 100


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words)] if 0 < len(words) < 3 else [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", " \n", "One", "A b", prose(3, 50), "Ä É\u00a0x y z", "a a a a a"):
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_near_links_in_a_crowded_segment(spark):
    """Thousands of fingerprints that agree on most bits, in many blocks, give the components of all pairs."""
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 14, 700).astype(np.uint64) << np.uint64(25))
    frame = spark.createDataFrame([(int(p),) for p in prints], "print long")
    root = {int(p): int(p) for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    def join(a, b):
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)

    for i, p in enumerate(prints):
        for other in prints[i + 1:][np.bitwise_count(prints[i + 1:] ^ p) <= 2]:
            join(int(p), int(other))
    want = {p: find(p) for p in map(int, prints)}
    root = {int(p): int(p) for p in prints}
    for link in simhash.near_links(frame, 2, block_rows=50).collect():
        assert want[link.src] == want[link.dst]
        join(link.src, link.dst)
    assert {p: find(p) for p in map(int, prints)} == want


def test_near_copies_of_odd_rows(spark):
    near = prose(2, 60).upper()
    found = {(r.doc_id, r.component_id) for r in simhash.near_copies(documents(spark, [*ODD, (50, near)])).collect()}
    assert {(50, 6), (7, 6), (0, 0), (1, 0), (2, 0), (None, 3), (None, 0)} <= found
    kept = [r.doc_id for r in simhash.drop_near_copies(documents(spark, [*ODD, (50, near)])).collect()]
    assert {0, 3, 4, 5, 6} <= set(kept) and not {1, 2, 7, 50} & set(kept)


def test_leaked_items_are_found_whole_and_alone(spark):
    items = [prose(s, n).replace(" ", ". ", 1) + ". " + prose(s + 1, 6) for s, n in ((10, 12), (20, 50), (30, 300))]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (8, "  "), (None, "x")], "item_id long, text string")
    texts = [None, "", prose(1, 500), prose(4, 700) + " " + items[0].upper() + "\n" + prose(5, 90), items[2] + prose(6, 3000) + " " + items[1],
             " ".join(items[1].split()[:25])]
    found = decontaminate.find_leaks(documents(spark, texts), bench).select("row.doc_id", "leaks.item_id").collect()
    assert {r.doc_id: r.item_id for r in found} == {0: [], 1: [], 2: [], 3: [0], 4: [1, 2], 5: []}
    assert decontaminate.drop_contaminated(documents(spark, texts), bench.limit(0)).count() == len(texts)


@pytest.mark.parametrize("sentences", [(13, 23), (40, 1), (4, 40), (1, 40), (20, 20, 2)])
def test_items_with_one_changed_word_are_found(sentences):
    item = " ".join(prose(50 + i, n) + "." for i, n in enumerate(sentences))
    words = item.split()
    index = decontaminate.ItemIndex([7], [item], 1, len(words), dict.fromkeys(decontaminate.words_of(item), 1))
    whole = decontaminate.shingles(decontaminate.words_of(item))
    for at in range(len(words)):
        edited = " ".join([*words[:at], "changed", *words[at + 1:]])
        share = len(whole & decontaminate.shingles(decontaminate.words_of(edited))) / len(whole)
        assert len(index.leaks(prose(1, 90) + " " + edited + " " + prose(2, 90))) == (share >= 0.8)


def test_search_returns_every_item_above_the_threshold():
    pick = random.Random(3)
    shares = {i: {w: pick.random() / 4 for w in pick.sample(range(60), 8)} for i in range(300)}
    part = decontaminate.LengthClass(16, shares, 60)
    for _ in range(50):
        words = set(pick.sample(range(60), 20))
        want = {i for i, s in shares.items() if sum(s.get(w, 0) for w in words) >= 0.7}
        assert {i for i, _ in part.retrieve(words, 0.7)} == want


def test_packed_ids_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    whole = Tokenizer.from_file(path)
    texts = [*ODD, "It's 'so 3.50$ ΟΔΟΣ İx <|endoftext|>a...b e\u0301E\u0301 don't\r\nGO!", "x\u2003y\u00a0z..'s"]
    rows = packing.pack_documents(documents(spark, texts), path, sequence_tokens=256).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id is not None and r.doc_id != 3:
            ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, got in ids.items():
        assert got == [*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in bins.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 256


def test_local_search_empties_bins():
    lengths = [50, 30, 30, 40, 40, 10]
    packed = packing.improve([[0, 1], [2, 3], [4, 5]], lengths, 100)
    assert sorted(p for b in packed for p in b) == list(range(6)) and len(packed) == 2
    assert all(sum(lengths[p] for p in b) <= 100 for b in packed)


def test_local_search_leaves_nothing_out():
    assert len(packing.improve([[0], [1]], [4090, 6], 4096)) == 1
    # One token is missing: only two pieces of 5 and 6 for the one of 10 bring it.
    lengths = [10, *[5] * 70, 6]
    filled = packing.improve([[0], list(range(1, 72))], lengths, 356)
    assert sorted(sum(lengths[p] for p in b) for b in filled) == [10, 356]
    lengths = [345, 10, 5, 6, 7]
    assert sorted(sum(lengths[p] for p in b) for b in packing.improve([[0, 1], [2, 3, 4]], lengths, 356)) == [17, 356]


def fewest_bins(lengths: list[int], room: int) -> int:
    """Exact: the best (bins, fill of the last) for every subset."""
    best = [(1, 0)] + [(99, 0)] * ((1 << len(lengths)) - 1)
    for chosen in range(1, len(best)):
        for i, length in enumerate(lengths):
            if chosen >> i & 1:
                bins, fill = best[chosen ^ 1 << i]
                best[chosen] = min(best[chosen], (bins, fill + length) if fill + length <= room else (bins + 1, length))
    return best[-1][0]


def test_sequences_are_as_few_as_in_an_exact_solution():
    pick = random.Random(11)
    extra = 0
    for _ in range(150):
        lengths = [pick.randint(5, 70) for _ in range(pick.randint(2, 10))]
        more = len(packing.pack_group(lengths, 100)) - fewest_bins(lengths, 100)
        assert more in (0, 1)
        extra += more
    assert extra <= 3


@pytest.mark.parametrize("shortest", [2100, 1366, 600])
def test_awkward_lengths_are_packed_in_seconds(shortest):
    pick = random.Random(shortest)
    lengths = [pick.randint(shortest, shortest + 500) for _ in range(10_000)]
    began = time.monotonic()
    packed = packing.pack_group(lengths, 4096)
    assert time.monotonic() - began < 20 and sorted(p for b in packed for p in b) == list(range(10_000))


@pytest.mark.parametrize("shortest", [1, 51])
def test_rounds_leave_no_group_with_a_sequence_of_its_own(spark, shortest):
    """Many groups need hardly more sequences than all pieces together, also where no sequence can be filled."""
    pick = random.Random(7)
    lengths = [pick.randint(shortest, 60) for _ in range(3001)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    rows = packing.pack(pieces, sequence_tokens=100, group_pieces=200).collect()
    fills = Counter()
    for r in rows:
        fills[r.sequence_id] += lengths[r.piece_id]
    assert sorted(r.piece_id for r in rows) == list(range(3001)) and max(fills.values()) <= 100
    assert len(fills) <= len(packing.pack_group(lengths, 100)) + 1


def test_personal_data_matches_plain_patterns(spark):
    # Invented contact details.
    texts = [None, "", "a.b+c@x-y.example.org.c@d.org, x@y 1.2.3.4.5.6.7.8 999.1.1.1 éé 001.2.3.255", "\U0001f600 4111 1111-1111 1111 and 4111111111111112",
             "+1 (415) 555-0100. +12 +1+123456789", "x\x01" + "9" * 5000 + " " + "w" * 50_000 + "@", "q@a..b.c@d.e.f@g.h"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit() and c.isascii()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")), "card": 12 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15}[kind]

    for row in pii.find_personal_data(documents(spark, texts)).collect():
        text = (texts[row.doc_id] or "").replace("w" * 50_000, "w")
        shift = len(texts[row.doc_id] or "") - len(text)
        want = sorted((m.start(), i, m.end(), k) for i, k in enumerate(patterns) for m in re.finditer(patterns[k], text) if valid(k, m[0]))
        assert shift == 0 or not want
        assert [tuple(s) for s in row.base] == want


def test_personal_data_in_other_forms(spark):
    """Plain data in many texts teaches the forms it is hidden in; all contact details are made up."""
    pick = random.Random(5)

    def card():
        digits = [4, *(pick.randrange(10) for _ in range(14))]
        check = -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10
        return "".join(map(str, [*digits, check]))

    plain = [f"{prose(i, 5)} {pick.choice(WORDS)}{i}@{pick.choice(WORDS)}.org {prose(i, 3)} 10.{i % 200}.7.{i % 90} or {card()} on +44 20 {i % 900 + 100} {i % 9000 + 1000}, "
             for i in range(500)]
    good = card()
    dotted = ".".join(good[i:i + 4] for i in (0, 4, 8, 12))
    wrong = dotted[:-1] + str((int(dotted[-1]) + 1) % 10)
    hidden = {"jo.ban [at] kadorus [dot] org": "email", "jo.ban(at)mail.kadorus(dot)org": "email", "me [at] noon": None, "10[.]20[.]30[.]40": "ip", "10:20:30:40": None,
              "10[.]20[.]30[.]400": None, dotted: "card", wrong: None, "0044 20 946 0123": "phone", "12 345 678 901": None, "0044207946a": None}
    texts = [*plain, *[f"é {prose(1, 4)} {h} {prose(2, 4)}" for h in hidden], None, ""]
    rows = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    found = {h: [(texts[500 + i][s.start:s.end], s.kind) for s in rows[500 + i].added] for i, h in enumerate(hidden)}
    assert found == {h: [(h, kind)] if kind else [] for h, kind in hidden.items()}
    assert len(rows) == len(texts) and not any(rows[i].added for i in range(500))


def test_texts_full_of_personal_data(spark):
    """50,000 invented addresses in one text take seconds, and keep their places over many chunks."""
    text = "é " + " ".join(f"10.{i % 200}.7.{i % 90}" for i in range(50_000))
    began = time.monotonic()
    (row,) = documents(spark, [text]).select(pii.matches(F.col("text"), pii.BASE["ip"]).alias("found")).collect()
    assert [(s.start, s.end, s.match) for s in row.found] == [(*m.span(), m[0]) for m in re.finditer(r"[0-9.]+", text)]
    assert time.monotonic() - began < 60


def test_caches_leave_long_words_out():
    counter = token_counts.UnigramCounter({"▁": -3.0, "a": -3.0})
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    lines = ["中" * 900 + str(i) for i in range(200)]
    assert counter.count([lines[0], "aa"]) == counter.count([lines[0], "aa"]) and set(counter.counts) == {"aa"}
    assert tokens.encode(" ".join(lines)) == b"".join(map(tokens.encode, lines)) and max(map(len, tokens), default=0) <= packing.CACHED_LETTERS


def test_large_sites_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARE_PAGES", 7)
    rows = [(i, f"http://a.org/{i}", f"<p>Menu</p><p>Text {i}</p>") for i in range(90)] + [(100, "http://b.org/", "<p>Menu</p>")]
    got = {r.page_id: r.text for r in line_dedup.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}" for i in range(90)} | {100: "Menu"}


def test_url_rules(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x", "http://example.org", "https://example.org/en/148#t", "http://x.com/fr/", "http://x.com/de/?q",
            "http://x.com/en/", "http://notexample.org/es/", "http://a.b://c.org/x"]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.rules_table(spark)).collect()}
    assert got == {0: ("", None, "allow"), 1: ("", None, "allow"), 2: ("a.example.org", "example.org/es/", "block"), 3: ("example.org", None, "allow"),
                   4: ("example.org", "example.org/en/1", "block"), 5: ("x.com", "com/fr/", "allow"), 6: ("x.com", "com/de/", "block"),
                   7: ("x.com", None, "allow"), 8: ("notexample.org", "org/", "allow"), 9: ("a.b:", None, "allow")}


def test_site_lines(spark):
    page = "<html><script>var t='</p>';</script><nav><a>Home</a></nav><p>Text <b>{}</b></p><p>Now</p></html>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(20)] + [(30, "http://b.org/", page.format(1)), (31, None, None)]
    got = {r.page_id: (r.text, r.lines, r.dropped) for r in line_dedup.drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == ("Text 3", 3, 2) and got[30] == ("Home\nText 1\nNow", 3, 0) and got[31] == ("", 0, 0)


def test_token_counts_are_the_best_segmentation():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -3.0, "b": -3.5, "ab": -4.0, "▁ab": -6.5, "bab": -5.0, "aba": -4.5}
    counter = token_counts.UnigramCounter(pieces)

    def best(text):
        ways = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(ways[end - 1][0] + counter.unknown * size, ways[end - 1][1] + size)]
            options += [(ways[at][0] + pieces[text[at:end]], ways[at][1] + 1) for at in range(end) if text[at:end] in pieces]
            ways.append(max(options, key=lambda o: (o[0], -o[1])))
        return ways[-1][1]

    words = ["a", "ab", "abab", "baba", "abc", "é", "aab", "babab" * 3]
    assert counter.count([" ".join(words), "", "ab ab"]) == [sum(best("▁" + w) for w in words), 0, 2 * best("▁ab")]


def test_licence_notices(spark):
    texts = [None, "", prose(1, 300).replace(" ", "\n", 9), prose(2, 30) + "\nReleased under the MIT license\n" + prose(3, 9), "Licensed under CC BY-NC 4.0.", "The software is free."]
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licenses.find_licences(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [(1, "MIT")], 4: [(0, "CC-BY-NC")], 5: []}


def test_licence_texts_in_any_layout(spark):
    """Full texts on wrapped, commented or single lines, and notices with other words around; the name is made up."""
    full = (Path(licenses.__file__).parent / "licence_texts" / "MIT.txt").read_text()
    texts = [full, "\n".join("# " + line for line in full.split("\n")), " ".join(full.split("\n\n")[0].split()),
             prose(1, 40) + "\nCopyright (c) 2021 Jane Doe. Released under the MIT License. " + prose(2, 40),
             "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."]
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licenses.find_licences(documents(spark, texts)).collect()}
    assert got == {0: [(0, "MIT"), (7, "MIT"), (10, "MIT")], 1: [(0, "MIT"), (7, "MIT"), (10, "MIT")], 2: [(0, "MIT")], 3: [(1, "MIT")], 4: [(0, "GPL")]}


def test_related_licences_are_told_apart(spark):
    """Notices of close relatives get their own family; denials and unknown licences none."""
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation"
    notices = {
        gnu.format("General Public"): "GPL", gnu.format("Lesser General Public"): "LGPL", gnu.format("Affero General Public"): "AGPL",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA", "Licensed under CC BY-ND 4.0": "CC-BY-ND", "Licensed under CC BY 4.0": "CC-BY", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA",
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "Released under the ISC license.": "ISC",
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL", "SPDX-License-Identifier: Zlib": None,
        "This software is not licensed under the Apache License, Version 2.0.": None, "It was not released under the MIT License.": None,
        "Licensed under the Made-Up Public License.": None,
    }
    texts = [prose(i, 30) + "\n" + notice + "\n" + prose(i + 50, 30) for i, notice in enumerate(notices)]
    got = {r.doc_id: {n.family for n in r.notices} for r in licenses.find_licences(documents(spark, texts)).collect()}
    assert {n: got[i] for i, n in enumerate(notices)} == {n: {family} - {None} for n, family in notices.items()}


def test_licence_sample_is_not_alphabetical(spark):
    rows = spark.createDataFrame([(f"{i:03}",) for i in range(190)], "paragraph string")
    picked = [r[0] for r in licenses.pick_sample(rows, 100).collect()]
    assert len(set(picked)) == 100 and max(picked) > "150"


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_keeps_whole_documents(spark, folder):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    assert 500 < rows.select("doc_id").distinct().count() <= 1000
