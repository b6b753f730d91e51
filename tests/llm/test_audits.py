"""Filter interactions, spelling variants and web archives against plain versions, on small rows built here.

All texts and pages are made up.
"""

import gzip
import hashlib
import io
import json
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from canopy.llm import interactions, variants, warc
from canopy.llm.skew import join_skewed
from canopy.session import run_folder

LABELS = "doc_id long, quality int, toxic int"


def plain_failures(docs):
    """Letters of the failed filters per row, by their definitions."""
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    out = []
    for i, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        out.append("".join(letter for letter, failed in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or "")), ("D", bool(re.search("[#$%&*|]", text or ""))),
            ("E", i is not None and least[text or ""] < i)) if failed))
    return out


def test_filter_interactions_match_every_order_applied_to_every_row(spark, monkeypatch):
    monkeypatch.setattr(interactions, "SHARD_BYTES", 3000)      # so that there are several shards
    r = random.Random(3)
    texts = [" ".join(r.choice(["tree", "Oak", "PINE", "é a", "x&y", f"w{r.random()}", "elm"][r.randint(0, 3):]) for _ in range(r.choice([5, 199, 200, 260])))
             for _ in range(30)]
    docs = [(3 * i, r.choice(texts), r.choice(["en", "es", None])) for i in range(70)]
    docs += [(500, None, "en"), (501, "", "en"), (502, " \n", "de"), (None, texts[0], "en"), (None, texts[0], "en"), docs[4], docs[4]]
    labels = [(3 * i, i % 2, i % 3 == 0) for i in range(0, 70, 2)] + [(3, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns({c: F.lit(7) for c in ("terms", "n", "part", "fails", "toxic")})
    got = interactions.filter_interactions(frame, spark.createDataFrame([(a, b, int(c or 0)) for a, b, c in labels], LABELS)).collect()
    good, toxic = {a for a, b, _ in labels if b == 1}, {a for a, _, c in labels if c}
    rows = [(i, lang or "", fails) for (i, _, lang), fails in zip(docs, plain_failures(docs), strict=True)]
    shapley, want = Counter(), {}
    for part in {p for _, p, _ in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, fails) for i, p, fails in rows if p == part]
            for step, own in enumerate(order, 1):
                removed = [(i, f) for i, f in left if own in f]
                failing = [f for _, p, f in rows if p == part and own in f]
                left = [(i, f) for i, f in left if own not in f]
                shapley[part, own] += len(removed)
                want[part, order, step] = (len(left), len(removed), len(failing) - len(removed), failing.count(own),
                                           sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed))
    assert {(g.part, g.filter_order, g.step): (g.kept, g.removed, g.redundant, g.unique_fails, g.good_lost, g.toxic_lost) for g in got} == want
    assert len(got) == len(want)
    assert all(g.shapley == shapley[g.part, g.filter_order[g.step - 1]] for g in got)
    assert interactions.filter_interactions(frame.limit(0), spark.createDataFrame([], LABELS)).collect() == []


def test_document_terms_number_words_over_all_shards(spark, monkeypatch):
    monkeypatch.setattr(interactions, "SHARD_BYTES", 10)
    docs = [(1, "a b a", "en"), (2, "b c", "en"), (3, "a", "en"), (4, None, None)]
    rows = {r.document.doc_id: dict(zip(r.terms, r.counts, strict=True)) for r in
            interactions.document_terms(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    (a, n), = rows[3].items()
    (b,) = set(rows[1]) & set(rows[2])
    assert n == 1 and rows[1] == {a: 2, b: 1} and len(set(rows[2]) | {a}) == 3 and rows[4] == {}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK", 7)        # so that blocks are split into parts
    r, words = random.Random(8), Counter()
    for base in ["plantation", "forest", "aaaaaa", "ÀÿßÉ÷×", "bbbbbbbbb"] + ["".join(r.choice("abcé") for _ in range(r.randint(4, 7))) for _ in range(60)]:
        words[base] += r.randint(1, 40)
        for _ in range(12):
            k = r.randrange(len(base))
            words[base[:k] + r.choice(["", "x", "a", "é", base[k] + "e"]) + base[k + 1:]] += r.randint(1, 9)
    tokens = [w.upper() if w.isascii() and r.random() < 0.3 else w for w, n in words.items() for _ in range(n)]
    r.shuffle(tokens)
    texts = [("1".join(tokens[k::5]),) for k in range(5)] + [(None,), ("",), ("12 中文",)]
    docs = spark.createDataFrame(texts, "text string").withColumns({c: F.lit(7) for c in ("word", "n", "cell", "block")})
    got = {g.word: g for g in variants.spelling_variants(docs).collect()}
    kept = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v for w, v in form.items() if v and kept[v] >= 2 * kept[w]}
    assert set(got) == set(kept) and len(form) > 50
    for w, g in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (g.n, g.n_near, g.form, g.form_n, g.root) == (kept[w], len(near[w]), form.get(w), kept.get(form.get(w)), root)
    assert variants.spelling_variants(docs.limit(0)).collect() == []


PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages(spark):
    """Copies of large and small pages, nulls in every column, line ends in addresses, a repeated row and clashing names."""
    r = random.Random(4)
    large = ["<p>" + "".join(r.choice("abé \r\n") for _ in range(1500)) for _ in range(8)]
    rows = [(7 * i - 40, f"http://x.example/{i}?q=%41 é\r\nWARC-Type: x", r.choice([*large, "small", "", None])) for i in range(90)]
    rows += [(3000 + i, "u", large[0]) for i in range(60)] + [rows[5], (None, None, large[1]), (2 ** 60, None, large[1])]
    return rows, spark.createDataFrame(rows, PAGES).withColumns({c: F.lit(7) for c in ("digest", "shard", "refers_to", "payload", "n_bytes")})


def test_archives_give_back_every_page(spark, pages):
    rows, frame = pages
    small = warc.Archive(shard_bytes=20_000, file_bytes=4000)
    place = run_folder(spark, "archive")
    manifest = warc.write_archives(frame, place, small).collect()
    assert len(manifest) > 10 and sum(m.records for m in manifest) == len(rows)
    last = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 1000:
            last[html] = max(i, last.get(html, i))
    want = []
    for i, url, html in rows:
        data = (html or "").encode()
        target = last.get(html) if i is not None and last.get(html) != i else None
        want.append((i, url, "revisit" if target else "response", len(data), hashlib.sha1(data).hexdigest(), target, None if target else data))
    got = [(*g[:6], None if g.payload is None else bytes(g.payload)) for g in warc.read_archives(spark, place).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archives_are_the_same_on_every_run(spark, pages):
    rows, frame = pages
    small, found = warc.Archive(shard_bytes=20_000, file_bytes=4000), []
    for parts in (1, 7):
        place = run_folder(spark, "archive")
        warc.write_archives(frame.repartition(parts), place, small)
        folder = place.removeprefix("file:")
        assert not [f for f in os.listdir(folder) if f.startswith(".pages")]
        found.append({f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".gz")})
    assert found[0] == found[1]
    for data in found[0].values():
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_files_outside_the_manifest_are_not_read(spark, pages):
    rows, frame = pages
    place = run_folder(spark, "archive")
    warc.write_archives(frame.limit(3), place)
    with open(os.path.join(place.removeprefix("file:"), "pages-000009-00000.warc.gz"), "wb") as left:
        left.write(b"left by a run that failed")
    assert warc.read_archives(spark, place).count() == 3
    empty = run_folder(spark, "archive")
    warc.write_archives(frame.limit(0), empty)
    assert warc.read_archives(spark, empty).collect() == []


def test_damaged_records_raise_an_error():
    data = warc.page_record(1, "u", b"<p>text", None, "2000-01-01T00:00:00Z")
    assert len(list(warc.records(io.BytesIO(gzip.compress(data)), True))) == 1
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records(io.BytesIO(gzip.compress(data.replace(b"text", b"tent"))), True))


def test_heavy_keys_join_like_others(spark, monkeypatch):
    monkeypatch.setattr("canopy.llm.skew.HEAVY_KEYS", 2)
    rows = [("a", i) for i in range(50)] + [("b", 1), ("b", 2), ("c", 3), (None, 4)]
    frame = spark.createDataFrame(rows, "k string, v long")
    values = frame.where("k is not null").groupBy("k").agg(F.count(F.lit(1)).alias("size"))
    got = join_skewed(frame, values, "k", "size").collect()
    assert json.dumps(sorted((g.k, g.v, g["size"]) for g in got)) == json.dumps(sorted((k, v, [x for x, _ in rows].count(k)) for k, v in rows if k))
