"""Operators on training text against plain versions, on small rows built here.

All texts are made up; words such as "vilerat" stand for insults.
"""

import hashlib
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canopy.llm import (chat, compression, language, neighbours, packing, pieces, repeats, similar,
                        toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def words(seed, n, letters="abcdefghijklmnop"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, copies, a repeated row, and clashing column names."""
    base = words(1, 300)
    rows = [(1, base, "en", "a", 1), (2, base, "en", "a", 1), (2, base, "en", "a", 1), (3, None, None, None, None), (4, "", "en", "a", 0),
            (5, " \n\t ", "en", "a", 4), (6, "één 中文 🙂", "en", "a", 9), (7, words(2, 20000), "de", "b", 1), (8, base + " tail", None, "a", 1)]
    return spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(7) for c in ("unit", "kept", "bucket", "node", "rest_0")})


def test_quality_counts(spark):
    text = "a b c a b c\nx # y\n\nx # y\n"
    row = compression.document_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (12, 12, 2, 1)
    assert row.n_repeat_words == 12 and row.base_failed and not row.kept
    good, packed, same = words(3, 900), "".join(random.Random(1).choice("0123456789abcdef+/GHIJKLMNOPQRSTUVWXYZ ") for _ in range(9000)), None
    same = " ".join(f"row {i} of the table" for i in range(400))
    docs = spark.createDataFrame([(1, good), (2, packed), (3, same)], "doc_id long, text string")
    assert [r.kept for r in compression.document_quality(docs).orderBy("doc_id").collect()] == [True, False, False]


def test_language_phrases_match_a_plain_parse():
    sample, text = words(5, 80), words(6, 100) + words(5, 20)
    samples = language.Samples(("x",), (sample,))
    alphabet, (parser,) = language.parsers(samples)
    known = bytes(alphabet.symbols(sample))
    rest, phrases = bytes(alphabet.symbols(text))[:language.BLOCK], 0
    size = len(rest)
    while rest:
        n = 1
        while n < len(rest) and rest[:n + 1] in known:
            n += 1
        rest, phrases = rest[n:], phrases + 1
    block = np.zeros((language.BLOCK, 1), np.uint8)
    block[:size, 0] = alphabet.symbols(text)[:language.BLOCK]
    assert parser.phrases(block)[0] == phrases


def test_language_of_held_out_texts(spark):
    rows = [(i, words(i, 60, letters), lang) for i in range(60) for lang, letters in [("aa", "abcde") if i % 2 else ("ee", "defgh")]]
    docs = spark.createDataFrame([*rows, (99, "12 34", "aa")], "doc_id long, text string, lang string")
    found = language.document_language(docs, language.sample_languages(docs.where("doc_id < 30"))).join(docs, "doc_id").collect()
    assert all(r.lang_pred == ("und" if r.doc_id == 99 else r.lang) for r in found)


def test_numbers_are_no_letters():
    assert not any(map(language.has_letter, ("12 34", "½ 3", "² 5", "Ⅷ 1", "① 2", "_!", ""))) and language.has_letter("½ é")


def test_toxicity_tolerates_inserted_letters():
    clean = [w for i in range(40) for w in words(i, 50, "aeioulmnrst").split()]
    machine = toxicity.train(["vilerat", "mudbrain"], clean)
    assert (toxicity.decisions(["vilerat", "v.i.l.e.r.a.t", "vilexrat", "mudbrrain", "mudbrains"], machine) > 0).all()
    assert (toxicity.decisions(clean, machine) > 0).mean() < 0.01
    assert toxicity.words_of("so v i l e r a t you") >= {"vilerat"}


def test_word_kernel_matches_plain_enumeration():
    def plain(a, b):
        def weights(word):
            out = Counter()
            for i, j, k in combinations(range(len(word)), 3):
                out[word[i] + word[j] + word[k]] += toxicity.DECAY ** (k - i - 2)
            return out
        x, y = weights(a), weights(b)
        dot = lambda u, v: sum(u[t] * v[t] for t in u)
        return dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5
    some = ["banana", "bandana", "cabana", "nab", "onomatopoeia"]
    got = toxicity.kernel(some, some)
    assert np.allclose(got, [[plain(a, b) for b in some] for a in some], atol=1e-5)


def test_long_words_are_normalised_together(monkeypatch):
    """One step for many long words instead of one each, with the values that each has alone; short and empty words keep the offset."""
    machine = toxicity.Machine(np.linspace(0.1, 2, toxicity.LETTERS ** 3, dtype=np.float32), -0.5)
    some = ["", "12", "ab", "abc", *(words(i, 9).replace(" ", "") for i in range(40)), "abcdefghijklmnop", "vilerat" * 3000]
    alone = [toxicity.decisions([w], machine)[0] for w in some]
    calls, norms = [], toxicity.norms
    monkeypatch.setattr(toxicity, "norms", lambda rows: calls.append(rows.shape) or norms(rows))
    assert np.allclose(toxicity.decisions(some[:-1], machine), alone[:-1], rtol=1e-6) and len(calls) == 2
    assert toxicity.decisions(some, machine)[-1] == pytest.approx(alone[-1], rel=1e-6)
    assert alone[:3] == [-1, -1, -1] and len(toxicity.decisions([], machine)) == 0


def test_labelled_texts_are_read_once(spark):
    """Toxic and clean words come from the same counts. The words are made up; texts and labels may be null or repeated."""
    docs = [(1, "Vilerat you. Good day"), (2, "a vilerat, good!"), (2, "a vilerat, good!"), (3, "good you"), (4, None), (5, "good vilerats"), (None, "nobody")]
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (3, 0), (4, 1), (5, None), (None, 0)], "doc_id long, toxic int")
    chosen = toxicity.labelled_words(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert {r.word: r.toxic and sorted(r.toxic) for r in chosen.collect()} == {"vilerat": [1, 2], "good": None, "you": None}
    assert chosen._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 1


def test_rare_insults_are_found_by_all_their_forms():
    """All words are made up for the test."""
    held = {"vilerat": set(range(100)), "copied": set(range(30)) | {900}}                   # recurs next to an insult
    held |= {"mudbrain" + end: {200 + i, 201 + i} for i, end in enumerate(["", "s", "ed", "er", "y"])}
    held |= {"chance": {300, 301}}                                                          # explains too little
    assert toxicity.blamed(held) == ["copied", "mudbrain", "mudbrained", "mudbrainer", "mudbrains", "mudbrainy", "vilerat"]
    held["copied"] = set(range(20))
    assert "copied" not in toxicity.blamed(held)
    assert toxicity.blamed({}) == []


def test_repeats_match_a_plain_search(spark, monkeypatch):
    for name, size in (("UNIT_BYTES", 3000), ("BUCKET_BYTES", 4000), ("ARRAY_BYTES", 900), ("SLICE_BYTES", 700)):
        monkeypatch.setattr(repeats, name, size)
    r = random.Random(4)
    passages = ["".join(r.choice(["ab", "the ", "é", "x\0", "aaaa", "中", "\n"]) for _ in range(40)) for _ in range(6)] + ["a" * 200]
    docs = [(3 * i, "".join(r.choice(passages) if r.random() < 0.3 else words(r.random(), r.randint(0, 9)) for _ in range(5))) for i in range(80)]
    docs += [docs[5], (500, docs[7][1]), (501, None), (15, "z" * 80)]
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], doc), doc)
    want = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < doc for q in range(p, p + 50)}
        want.append((doc, len(gone), hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()))
    got = repeats.repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((g.doc_id, sum(s.stop - s.start for s in g.spans), hashlib.sha256(g.kept).hexdigest()) for g in got) == sorted(want)


def test_keys_of_many_units_are_looked_up_quickly():
    """Each of many units has few keys in a bucket that holds many; going through all of them for each took minutes."""
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 400_000, dtype=np.uint64)
    keys[200_000:] = keys[:200_000]
    units = [np.sort(k) for k in np.split(keys, 1000)]
    table = pa.table({"unit": range(1000), "keys": [k.tobytes() for k in units], "several": [np.packbits(np.zeros(len(k), bool)).tobytes() for k in units]})
    begin = time.process_time()
    got = repeats.shared_keys(table)
    assert time.process_time() - begin < 5
    assert got["shared"].to_pylist() == table["keys"].to_pylist()


def linked_groups(sets, similar_enough):
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if similar_enough(sets[a], sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "CHUNK", 5)      # so that the large group is spread over chunks
    r, docs = random.Random(9), []
    for i, size in enumerate((25, 3, 2, 1, 1)):
        base = words(i + 50, 120).split()
        docs += [" ".join(w if r.random() > 0.012 else "new" + str(r.random()) for w in base) for _ in range(size)]
    docs += ["one two", "one two", "one two three", ""]
    rule = similar.Rule(words=4, percent=85, bands=40)
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(max(1, len(t.split()) - 3))} if t else set() for i, t in enumerate(docs)}
    want = linked_groups(sets, lambda a, b: a and 100 * len(a & b) >= 85 * len(a | b))
    got = similar.near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), rule).collect()
    assert {g.doc_id: g.component_id for g in got} == want
    assert {g.doc_id: g.n_shingles for g in got} == {k: len(s) for k, s in sets.items()}


def test_no_task_holds_the_whole_rest_of_a_large_block(spark, monkeypatch):
    monkeypatch.setattr(similar, "CHUNK", 10)
    nodes = [(1, i, 200, 0, i < 100) for i in range(200)]     # half of the block is not like its typical member
    sets = spark.createDataFrame(nodes, "block long, node long, size long, typical long, joined boolean")
    work = similar.pieces_of_work(sets.drop("joined"), sets.select("block", "node", "joined")).collect()
    tasks = {}
    for w in work:
        tasks.setdefault(w.task, set()).add(w.node)
    assert max(map(len, tasks.values())) <= 50
    met = {(a, b) for t in tasks.values() for a in t for b in t}
    assert all((a, b) in met for a in range(100, 200) for b in range(200))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    x = np.concatenate([centres, centres[:20] + 0.08 * rng.normal(size=(20, 16)), centres[[0] * 30] + 0.1 * rng.normal(size=(30, 16)), centres[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    got = {r.vec_id: r for r in neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    group = np.arange(len(x))
    for _ in range(9):
        group = np.array([group[n].min() for n in near])
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 904))


def test_lone_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(5)
    lone = rng.normal(size=(500, 64))
    lone /= np.linalg.norm(lone, axis=1, keepdims=True)
    aside = rng.normal(size=lone.shape)
    aside -= (aside * lone).sum(axis=1, keepdims=True) * lone
    partners = 0.91 * lone + (1 - 0.91 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    crowd = rng.normal(size=64) + 0.1 * rng.normal(size=(500, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([lone, partners, crowd]))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for audited in (200, 1):     # one vector alone says nothing of the pairs
        search = neighbours.Search(group=12, partitions=3, audited=audited)
        got = {r.vec_id: r for r in neighbours.near_vectors(vectors, search).collect()}
        assert np.mean([got[i].component_id == got[i + 500].component_id for i in range(500)]) >= 0.98
        assert {got[i].n_links for i in range(1000, 1500)} == {499}


@pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")
def test_pieces_equal_the_library():
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    own, library, r = pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(2)
    parts = [" ", "  ", "\n", "th", "ing", "e", "é", "▁", "中", "🙂", "0", "==", ".", ",", "<s>", "\0", "aaa", "Don't"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 25)))
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)


@pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")
def test_capitals_with_combining_marks_get_the_ids_of_the_tokenizer():
    words = packing.Words(packing.word_tokenizer())
    for text in ("T\u0308", "J\u030c", "W\u030a", "H\u0331", "A\u0308 Good T\u0308ag, Élan.", "Ärger, Good day."):
        want = words.model.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text), np.uint32).tolist() == want


@pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")
def test_packing_keeps_every_id_once(spark, odd_docs):
    from tokenizers import Tokenizer

    model, layout = Tokenizer.from_file(packing.word_tokenizer(FOLDER)), packing.Layout(length=256)
    rows = packing.pack(odd_docs, packing.word_tokenizer(FOLDER), layout).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id <> 2").collect()}
    for doc, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = [*model.encode(text, add_special_tokens=False).ids, 2]
        assert b"".join(r.ids for r in own) == np.array(ids, np.uint32).tobytes()
        assert all(r.doc_tokens == len(ids) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in sequences.values())
    assert max(sequences.values()) <= 256 and padding < 0.1 * sum(sequences.values())


def test_cuts_cost_least():
    layout, r = packing.Layout(length=32, smallest_power=2), random.Random(5)
    for _ in range(60):
        ends = np.cumsum([r.randint(1, 19) for _ in range(r.randint(1, 6))])
        places, costs = packing.possible_cuts(np.array([r.randint(1, int(ends[-1]))]), ends, layout)
        price = dict(zip(places.tolist(), costs.tolist(), strict=True))

        def cost(a, b, price=price):
            n = b - a
            return price[b] + (0 if n >= 4 and n & (n - 1) == 0 else 32 - n)

        best = {0: 0.0}
        for b in places.tolist()[1:]:
            best[b] = min(best[a] + cost(a, b) for a in best if b - a <= 32)
        cuts = packing.best_cuts(places, costs, layout).tolist()
        assert sum(map(cost, cuts, cuts[1:])) == pytest.approx(best[int(ends[-1])])


def test_chat_parts_and_round_trip(spark):
    """The chat turns are made up, with control strings that must come back unchanged."""
    spoken = [("user", "a \\l <turn assistant> </turn>\n b"), ("assistant", "<image> \\s ok"), ("", "")]
    part = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
    rows = [(1, t, role, [("text", text, None, None, None, None, None)]) for t, (role, text) in enumerate(spoken)]
    rows.append((2, 0, "user", [("image", None, "u1", 56, 57, None, None), ("text", "see", *[None] * 5), ("audio", None, "u2", None, None, 2.0, None),
                                ("document", None, "u3", None, None, None, 3)]))
    rows.append((3, 0, None, None))
    out = chat.format_conversations(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<{part}>"))
    got = {r.conv_id: r for r in out.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].turns] == spoken
    assert [(a.kind, a.uri, a.tokens) for a in got[2].attachments] == [("image", "u1", 6), ("audio", "u2", 50), ("document", "u3", 768)]
    assert "<image>see<audio><document>" in got[2].formatted and got[2].attachment_tokens == 824
    assert [tuple(t) for t in got[3].turns] == [("", "")]
    assert zlib.crc32("".join(s.text for s in got[1].segments).encode()) == zlib.crc32(got[1].formatted.encode())
