"""Corpus operators against brute-force versions and exact round trips, on rows made up here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from storeledger.llm import chat_format, decontaminate, html_text, licenses, line_dedup, lz_fingerprint, packing, repeats
from storeledger.llm import simhash, toxicity

DOCS = "doc_id long, text string, lang string, component_id string"


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    """Nonsense prose with copies, near copies, shared lines and odd texts."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéou", k=pick.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(count - 8)]
    shared = " ".join(words[:12])
    texts = [f"{t}\n  {shared.upper() if i % 2 else shared}\t" if i % 4 == 0 else t for i, t in enumerate(texts)]
    return [*texts, texts[3], texts[3] + " end", "", None, "a", "é" * 60, "x " * 4000, "\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(made_up_texts(60))]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(60)))


def test_simhash_matches_its_definition():
    for text in made_up_texts(20):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % (1 << 64) == bits


def test_fingerprints_within_three_bits_share_an_anchor():
    random_bits = np.random.default_rng(5)
    left = random_bits.integers(-(2**63), 2**63 - 1, 300)
    right = left.copy()
    for i in range(300):
        for bit in random_bits.choice(64, i % 4, replace=False):
            right[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    found = [set(zip(*(a.tolist() for a in simhash.anchors(bits, 3)), strict=True)) for bits in (left, right)]
    assert {row for row, _ in found[0] & found[1]} == set(range(300))


def test_near_duplicate_components(docs, texts):
    prints = {i: simhash.simhash(t) % (1 << 64) for i, t in texts.items()}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            near = [component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
            component[a] = min(near)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], component[i]) for i in prints}


def test_shared_lines_stay_in_their_last_document(docs, texts):
    holders: dict[str, set] = {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for row in line_dedup.dedup_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_repeated_passages_match_brute_force(docs, texts):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        windows = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, window in enumerate(windows):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(windows)
        assert bytes(found[i].kept) == bytes(c for c, x in zip(data, gone, strict=True) if not x)
        assert found[i].n_spans == len(re.findall(rb"\x01+", gone))


def test_lz_phrases_and_likeness(spark):
    assert lz_fingerprint.phrase_ends("aababcaab") == [1, 3, 6, 8, 9]
    long = " ".join(t for t in made_up_texts(60, 3)[:40] if t)
    rows = [(long, long), (long, long[: len(long) * 3 // 4]), (long, "zzz" * 500), ("", None)]
    pairs = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    sign = lz_fingerprint.lz_fingerprint
    same, near, far, empty = [r[0] for r in pairs.select(lz_fingerprint.likeness(sign("a"), sign("b"))).collect()]
    assert same == empty == 1 and 0.5 < near < 1 and far < 0.2


def test_benchmark_items_are_found_despite_edits(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(2000)]
    items = [" ".join(pick.choices(words, k=40)) for _ in range(30)]
    rows = [(99, None), (98, "")]
    for i, item in enumerate(items):
        changed = item.split()
        for at in pick.sample(range(40), 3):
            changed[at] = pick.choice(words)
        rows.append((i, " ".join([*pick.choices(words, k=50 + i), *changed, *pick.choices(words, k=30)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (77, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(30)} and len(found) >= 28
    assert decontaminate.edit_distance_within("kitten", "a sitting cat") == 2


def test_benchmark_items_are_found_up_to_the_allowed_share_of_edits(spark):
    pick = random.Random(11)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(3, 9))) for _ in range(3000)]
    items = [" ".join(pick.choices(words, k=pick.randint(4, 60))) for _ in range(60)]

    def characters(item: str, share: float) -> str:
        text = list(item)
        for at in pick.sample(range(len(text)), int(share * len(text))):
            text[at] = pick.choice(["", "k", "k" + text[at]])
        return "".join(text)

    def whole_words(item: str, share: float) -> str:
        text, left = item.split(), share * len(item)
        for at in pick.sample(range(len(text)), len(text)):
            if len(text[at]) <= left:
                left -= len(text[at])
                text[at] = "k" * len(text[at])
        return " ".join(text)

    # Deliberately corrupted copies of made-up items.
    edited = [[f(i, share) for i in items] for f in (characters, whole_words) for share in (0.05, 0.1, 0.2)]
    edited.append([" ".join("k" + w[1:] if n % 2 else w for n, w in enumerate(i.split())) for i in items])
    edited.append([i[len(i) // 6 :] for i in items])
    rows = [(k * 100 + n, " ".join([*pick.choices(words, k=30), t, *pick.choices(words, k=30)])) for k, own in enumerate(edited) for n, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    held = {
        (doc, item)
        for doc, text in rows
        for item in [doc % 100]
        if decontaminate.edit_distance_within(items[item], text) <= 0.2 * len(items[item])
    }
    assert len(held) > 450 and len(held - found) <= len(held) // 100


@pytest.mark.parametrize("every", [20, 10, 8, 7, 6, 5])
def test_benchmark_items_are_found_despite_evenly_spread_edits(spark, every):
    pick = random.Random(every)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(3000)]
    items = [" ".join(pick.choices(words, k=pick.randint(15, 60))) for _ in range(60)]
    # Deliberately corrupted copies of made-up items: a letter lost, added or changed in each stretch.
    edited = [
        "".join(pick.choice(["", "z", c + "z"]) if n % every == every - 1 else c for n, c in enumerate(item)) for item in items
    ]
    rows = [(n, " ".join([*pick.choices(words, k=40), text, *pick.choices(words, k=40)])) for n, text in enumerate(edited)]
    docs = spark.createDataFrame([*rows, *rows[:2], (None, rows[0][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = [tuple(r) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()]
    expected = {(doc, doc): decontaminate.edit_distance_within(items[doc], text) for doc, text in rows} | {(None, 0): None}
    assert all(edits == expected[doc, item] for doc, item, edits in found if doc is not None)
    assert len(found) == len({f[:2] for f in found}) >= 0.9 * len(expected)


def test_lower_bounds_of_edits_equal_the_edits_of_plain_letters():
    pick = random.Random(3)
    items = ["".join(pick.choices("abc ", k=pick.choice([1, 5, 63, 64, 65, 128, 200]))) for _ in range(300)]
    parts = ["".join(pick.choices("abc ", k=pick.randint(0, 300))) for _ in items]
    expected = [decontaminate.edit_distance_within(i, p) for i, p in zip(items, parts, strict=True)]
    assert decontaminate.least_edits(items, parts).tolist() == expected


def test_benchmark_items_are_compared_only_with_places_that_are_alike(spark):
    pick = random.Random(21)

    # Made-up prose of so few syllables that walks over unrelated texts often give the same keys.
    def prose() -> str:
        return " ".join("".join(pick.choices(["an", "th", "er", "ou", "is"], k=pick.randint(1, 3))) for _ in range(40))

    items = [prose() for _ in range(40)]
    rows = [(n, n, f"{prose()} {item[:60]}x{item[61:]} {prose()}") for n, item in enumerate(items)]
    plans = [decontaminate.Walks(decontaminate.PLANS[0])]
    keys = decontaminate.item_keys(spark.createDataFrame([*enumerate(items)], "item long, plain string"), plans)
    texts = spark.createDataFrame(rows, "doc_id long, digest long, plain string")
    shared = decontaminate.document_keys(texts, plans, decontaminate.key_bitmap(keys)).join(keys, "key")
    before = {(r.digest, r.item) for r in shared.select("digest", "item").distinct().collect()}
    after = {(r.digest, r.item) for r in decontaminate.alike_around_keys(shared, 0.2).select("digest", "item").distinct().collect()}
    assert {(n, n) for n in range(40)} <= after
    assert len(after) < len(before) / 4


def test_a_long_benchmark_item_is_found_without_its_beginning(spark):
    pick = random.Random(12)
    items = [" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(40)]
    docs = spark.createDataFrame([(n, " ".join(i.split()[11:])) for n, i in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(n, n) for n in range(40)}


def test_toxicity_learns_words_and_stems(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = []
    for i in range(300):
        text = pick.choices(words, k=40)
        if i % 5 == 0:  # made-up insults
            text[10:10] = ["grompf", *pick.choices(words, k=3), "zonk" + pick.choice("abcdef")]
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    fresh = spark.createDataFrame([(1, "a b gr0mpf c"), (2, "ZONKX!"), (3, "nice day"), (4, None)], "doc_id long, text string")
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(fresh, model).collect()}
    assert scored == {1: 1, 2: 1, 3: 0, 4: 0}


def test_page_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav>
    <article><h1>A &amp; B</h1><p>One <b>two</b>&nbsp; three<p>Four<script>x("</p>")</script><div class="comments"><p>me
    too</p></div></article><div class="cookie-notice">Accept</div><footer>(c)</footer></body>"""
    assert html_text.main_text(page) == "A & B\nOne two three\nFour"
    assert html_text.main_text(None) == "" and html_text.main_text("plain < text") == "plain < text"


TITLED = "<h1>Title</h1><p>Body</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body class='right-sidebar'><article>{TITLED}</article><div class=sidebar>Side</div></body>",
        f"<html class=search><body id=comments>{TITLED}<div class=comments>Me too</div></body></html>",
        f"<div class='with-sidebar'><div class=sidebar>Side</div><article>{TITLED}</article></div>",
        f"<form><header>Site</header><div><article>{TITLED}</article><form class=search>Find</form></div></form>",
        f"<form><nav>Menu</nav>{TITLED}</form>",
        "<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header><p>Body</p></div>"
        "<ol class=comments><article class=comment>Me too</article></ol>",
        f"<div class=entry>{TITLED}</div>",
        "<article class='post has-sidebar'><header><h1>Title</h1></header><p>Body</p></article>",
    ],
)
def test_elements_that_hold_the_article_are_no_noise(page):
    assert html_text.main_text(page) == "Title\nBody"


def test_a_single_author_stays_on_each_page(spark):
    rows = [(i, f"http://h.example/{i}", f"<article><h1>Title {i}</h1><p class=by>By A</p></article>") for i in range(9)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect())
    assert found == sorted((r[0], f"Title {r[0]}\nBy A") for r in [*rows, rows[0]])
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_style_tree_removes_what_every_page_says(spark):
    rows = [(i, f"http://h.example/{i}", f"<div class=x>Own text {i}</div><div class=y>Follow us</div>") for i in range(8)]
    pages = spark.createDataFrame([*rows, (8, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {i: f"Own text {i}" for i in range(8)} | {8: ""}


@pytest.mark.parametrize("around, kept", [("<article>{}</article>", ["Thanks for reading"]), ("<div class=post>{}</div>", [])])
def test_own_paragraphs_stay_on_hosts_with_few_shapes_of_page(spark, around, kept):
    """What every page says is removed too, unless it is marked as part of the article."""
    rows = []
    for i in range(1500):
        own = [f"Paragraph {j} of {i}" for j in range(1 if i % 20 else 2 + i // 20 % 40)]
        body = "".join(f"<p>{t}</p>" for t in own) + "<div class=end>Thanks for reading</div>"
        rows.append((i, f"http://h.example/{i}", around.format(body), "\n".join(own + kept)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, own string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {r[0]: r[3] for r in rows}


def test_bylines_in_articles_stay_on_a_large_host(spark):
    # Few authors write very many pages, so each byline is on thousands of them.
    pages = spark.range(40_000).select(
        "id",
        F.concat(F.lit("http://h.example/"), "id").alias("url"),
        F.format_string("<article><h1>Title %d</h1><p class=by>By author %d</p></article>", "id", F.col("id") % 3).alias("html"),
    )
    texts = html_text.extract_text(pages.withColumnRenamed("id", "page_id"))
    assert texts.where(F.col("text") != F.format_string("Title %d\nBy author %d", "page_id", F.col("page_id") % 3)).count() == 0


def test_chats_survive_formatting(spark):
    # Made-up turns, some with the template's control strings.
    tricky = ["### user: hi", "</turn>\n### ", "\\h\\b\\", "", None, "long " * 600, "é: x"]
    rows = [(c, t, "system" if t == 0 else ["user", "assistant"][t % 2], tricky[(c + t) % 7]) for c in range(5) for t in range(12)]
    windows = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 200, 50)
    for row in chat_format.read_chats(windows).collect():
        own = [(r[2], r[3] or "") for r in rows if r[0] == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == [text for role, text in own if role == "assistant"]


def test_license_scan(spark):
    mit = "Copyright (c) 2020 Somebody\n" + licenses.MIT_GRANT.upper().replace("\n", "  ")
    rows = [(1, mit), (2, "Text.\nreleased under the MIT licence"), (3, None), (4, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    assert {r.doc_id: (r.license, r.notices) for r in found.collect()} == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_entire_license_texts_are_known(spark):
    texts = {f.stem: f.read_text("utf-8") for f in licenses.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC-BY-SA-4.0"} <= set(texts)
    rows = [*texts.items(), ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Somebody"))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    assert [r.license for r in found] == [r.doc_id for r in found] and len(found) == len(rows)


def test_packing_keeps_every_token_once(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    encoding = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, folder, window=64, shard_docs=20).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*encoding.encode(text or "", add_special_tokens=False).ids, 0]
    sizes: dict[int, int] = {}
    for r in rows:
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert all(n <= 64 and n.bit_count() == 1 for n in sizes.values())


def test_packing_brings_related_documents_together_from_all_partitions(spark):
    pick = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    common, *topics = [["".join(pick.choices(letters, k=6)) for _ in range(8)] for _ in range(41)]
    rows = [(i, " ".join(pick.choices(topics[i % 40], k=25) + pick.choices(common, k=10))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    pieces = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], window=512, shard_docs=50).collect()
    pieces.sort(key=lambda r: (r.sequence_id, r.offset))
    pairs = [(a.doc_id % 40, b.doc_id % 40) for a, b in zip(pieces, pieces[1:]) if a.sequence_id == b.sequence_id]
    # Shards of unsorted documents reach about a third.
    assert sum(a == b for a, b in pairs) > 0.5 * len(pairs)


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == line_dedup.dedup_lines(none).count() == repeats.drop_repeats(none).count() == 0
    assert packing.pack_documents(none, os.environ["TOKENIZER_DIR"]).count() == 0
