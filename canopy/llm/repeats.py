"""Removal of passages that repeat across documents, by suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a document
with a smaller id is removed. All such strings have to meet in some suffix array,
but a corpus has as many suffixes as bytes, so only those that can match travel:

1. A rolling hash gives each string of ``LENGTH`` bytes a key: the least hash
   among its ``GRAM``-byte parts. Equal strings have equal keys, and neighbouring
   strings mostly share theirs, so keys are few. Units (groups of documents) send
   their distinct keys, and learn which of them other documents hold as well.
2. Units send the segments of text behind those keys, each distinct one once, to
   the bucket of the key. There a suffix array over the segments is built in two
   stages: only suffixes smaller than their successors are sorted, all others
   follow from them in one scan over the buckets of first letters. Neighbours
   with a common prefix of ``LENGTH`` bytes hold the same string.
3. Units learn for each string whether an earlier document has it, and cut.

Documents are shuffled to their unit once; all three steps read the same shuffle.
Copies of whole texts are found by their digest and sent nowhere. However often a passage occurs, each unit sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrays import among, distinct
from canopy.sources.tables import read_table

LENGTH = 50                    # bytes of a string that counts as a repeat
GRAM = 24                      # bytes of the parts whose hashes give the key
SPREAD = LENGTH - GRAM + 1     # parts of a string, and strings that can share a key
UNIT_BYTES = 5_000_000       # text of a unit
BUCKET_BYTES = 6_000_000       # text per bucket of keys
ARRAY_BYTES = 1_000_000        # text in one suffix array, unless one key has more
SLICE_BYTES = 64_000           # text hashed at once, few enough for all steps to stay in a core's cache
MIX, STEP = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93


def string_keys(data: np.ndarray) -> np.ndarray:
    """Key of the string that starts at each byte, for all but the last ``LENGTH`` - 1 bytes."""
    hashed = data.astype(np.uint64) * MIX
    hashed ^= hashed >> np.uint64(29)
    power, size, eight = STEP, 1, None
    while size < 16:            # hashes of 2, 4, 8 and 16 bytes from their halves
        hashed = hashed[:-size] * np.uint64(power) + hashed[size:]
        size, power = 2 * size, power * power % 2 ** 64
        if size == 8:
            eight, eight_power = hashed, power
    hashed = hashed[:-8] * np.uint64(eight_power) + eight[16:]
    hashed = (hashed ^ (hashed >> np.uint64(32))) * MIX
    size = 1
    while size < 16:
        hashed = np.minimum(hashed[:-size], hashed[size:])
        size *= 2
    least = np.minimum(hashed[:len(hashed) - (SPREAD - 16)], hashed[SPREAD - 16:])
    return (least ^ (least >> np.uint64(31))) * MIX


class Unit:
    """The documents of one unit, in order of id, and the runs of strings that share a key.

    ``copies`` are ids of documents whose whole text an earlier one has. They have
    no runs: whatever they hold is known to repeat, and no later document needs them.
    """

    def __init__(self, table: pa.Table, copies: pa.ChunkedArray):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in self.table["text"].to_pylist()]
        self.ids = self.table["doc_id"].to_numpy()
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        alone = np.ones(len(texts), bool)       # rows that share an id with another are always searched
        alone[1:] &= self.ids[1:] != self.ids[:-1]
        alone[:-1] &= self.ids[1:] != self.ids[:-1]
        self.copy = alone & np.isin(self.ids, copies.drop_null().to_numpy())
        self.data = b"".join(texts)
        self.bytes = np.frombuffer(self.data, np.uint8)
        empty = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.key, self.at, self.count = map(np.concatenate, zip(empty, *self.runs(), strict=True))
        self.doc = np.searchsorted(self.ends, self.at, "right")

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Key, first byte and number of strings of each run; no string crosses documents."""
        for begin in range(0, len(self.data) - LENGTH + 1, SLICE_BYTES):
            keys = string_keys(self.bytes[begin:begin + SLICE_BYTES + LENGTH - 1])
            new = np.append(True, keys[1:] != keys[:-1])
            inner = self.ends[(self.ends > begin) & (self.ends < begin + len(keys) + LENGTH)] - begin
            new[inner[inner < len(keys)]] = True
            crossing = np.zeros(len(keys) + 1, np.int32)     # strings that reach over an end
            np.add.at(crossing, np.maximum(inner - LENGTH + 1, 0), 1)
            np.add.at(crossing, np.minimum(inner, len(keys)), -1)
            outside = np.cumsum(crossing[:-1]) > 0
            new[1:] |= outside[1:] != outside[:-1]
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(keys)))
            parts = -(-count // SPREAD)                      # periodic text can hold one key for long
            offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * SPREAD
            at, count = np.repeat(at, parts) + offset, np.minimum(np.repeat(count, parts) - offset, SPREAD)
            inside = ~outside[at] & ~self.copy[np.searchsorted(self.ends, at + begin, "right")]
            yield keys[at[inside]], at[inside] + begin, count[inside]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys in order, and whether several documents of the unit hold them."""
        order = np.lexsort((self.doc, self.key))
        key, doc = self.key[order], self.ids[self.doc[order]]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(key))[:len(first)] - 1
        return key[first], doc[first] != doc[last]

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs with a shared key, where each one's text occurs first, and which runs are such first ones."""
        chosen = np.flatnonzero(np.isin(self.key, shared))
        chosen = chosen[np.argsort(self.key[chosen], kind="stable")]
        seen: dict[bytes, int] = {}
        stops = (self.at[chosen] + self.count[chosen] + LENGTH - 1).tolist()
        first = np.array([seen.setdefault(self.data[a:b], i) for i, (a, b) in enumerate(zip(self.at[chosen].tolist(), stops, strict=True))], np.int64)
        return chosen, first, np.flatnonzero(first == np.arange(len(first)))


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of the key range begins among sorted keys, and the end."""
    edges = np.array([i * 2 ** 64 // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def words_at(codes: np.ndarray) -> np.ndarray:
    """The eight codes from each place on as one number, padded with zeros at the end."""
    words = np.append(codes, np.zeros(8, np.uint8)).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words[:len(codes)]


def sorted_directly(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places in order of the ``LENGTH`` codes that start there, eight at a time among ties."""
    places = places[np.argsort(words[places], kind="stable")]
    group = np.cumsum(np.append(False, words[places[1:]] != words[places[:-1]])) if len(places) else places
    for depth in range(8, LENGTH, 8):
        tied = np.zeros(len(places) + 1, bool)
        tied[1:-1] = group[1:] == group[:-1]
        which = np.flatnonzero(tied[1:] | tied[:-1])
        if not len(which):
            break
        word = words[np.minimum(places[which] + depth, len(words) - 1)]
        order = np.lexsort((word, group[which]))
        places[which], word = places[which[order]], word[order]
        differs = np.zeros(len(places), bool)
        differs[which[1:]] = (word[1:] != word[:-1]) & (np.diff(which) == 1)
        differs[1:] |= group[1:] != group[:-1]
        group = np.cumsum(differs)
    return places


def suffix_array(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Suffixes of ``codes`` (0 separates segments) in order of their first ``LENGTH`` codes.

    Suffixes smaller than their successors are sorted directly. Any other one
    starts with a code that is not below its successor's, so a scan over the
    buckets of first codes, in order, meets the successor first and can put the
    suffix at the next free place of its own bucket.
    """
    following = np.append(codes[1:], 0)
    differs = np.append(np.flatnonzero(codes != following), len(codes) - 1)
    decides = differs[np.searchsorted(differs, np.arange(len(codes)))]
    rising = (codes[decides] < following[decides]) & (codes > 0)
    direct = sorted_directly(np.flatnonzero(rising), words)
    limits = np.searchsorted(codes[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[0] = [np.flatnonzero(codes == 0)]
    out = []

    def before(places: np.ndarray) -> np.ndarray:
        found = places[places > 0] - 1
        return found[~rising[found] & (codes[found] > 0)]

    for code in range(256):
        parts = induced[code]
        for part in parts:            # grows while runs of one code are followed backwards
            same = before(part) if code else part[:0]
            if len(same := same[codes[same] == code]):
                parts.append(same)
        bucket = np.concatenate([*parts, direct[limits[code]:limits[code + 1]]])
        out.append(bucket)
        found = before(bucket)
        found = found[codes[found] > code]
        found = found[np.argsort(codes[found], kind="stable")]
        starts = np.flatnonzero(np.append(True, np.diff(codes[found]) != 0)) if len(found) else []
        for part in np.split(found, starts[1:]) if len(found) else []:
            induced[codes[part[0]]].append(part)
    return np.concatenate(out)


def earliest_documents(segments: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of each segment the least document that holds it; and where segments begin in that list."""
    sizes = np.array([len(s) for s in segments], np.int64)
    codes = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).copy()
    ends = np.cumsum(sizes + 1) - 1
    codes += 1                      # UTF-8 holds no byte 255, so 0 is free for the separators
    codes[ends] = 0
    words = words_at(codes)
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    whole = np.arange(len(codes)) + LENGTH <= ends[owner]
    order = suffix_array(codes, words)
    order = order[whole[order]]
    same = np.ones(len(order) - 1, bool)
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):     # common prefix of neighbours
        same &= words[order[1:] + depth] == words[order[:-1] + depth]
    starts = np.flatnonzero(np.append(True, ~same))
    least = np.minimum.reduceat(docs[owner[order]], starts)
    found = np.empty(len(codes), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return found, ends - sizes


def covered(starts: np.ndarray) -> np.ndarray:
    """Whether each byte lies in one of the strings that begin where ``starts`` is not 0, a slice at a time."""
    out = np.zeros(len(starts), bool)
    for begin in range(0, len(starts), SLICE_BYTES):
        before = max(0, begin - LENGTH + 1)
        total = np.append(np.zeros(LENGTH, np.int32), np.cumsum(starts[before:begin + SLICE_BYTES], dtype=np.int32))
        out[begin:begin + SLICE_BYTES] = (total[LENGTH:] > total[:-LENGTH])[begin - before:]
    return out


def earliest_holders(segments: list[bytes], keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each string (column) of each segment (row) the least document that holds it.

    Equal strings have equal keys, so segments are searched in parts of whole keys,
    each in a suffix array of its own.
    """
    order = np.argsort(keys, kind="stable")
    sizes = np.array([len(s) for s in segments], np.int64)[order]
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    part = (np.cumsum(sizes) // ARRAY_BYTES)[np.flatnonzero(new)[np.cumsum(new) - 1]]
    holders = np.full((len(segments), SPREAD), np.iinfo(np.int64).max)
    for which in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        found, begins = earliest_documents([segments[i] for i in which.tolist()], docs[which])
        strings = np.array([len(segments[i]) - LENGTH + 1 for i in which.tolist()])
        for bit in range(SPREAD):
            has = strings > bit
            holders[which[has], bit] = found[begins[has] + bit]
    return holders


def shared_keys(table: pa.Table) -> pa.Table:
    """Of one bucket's keys, those that several documents hold, for each unit that sent any."""
    keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)).astype(bool)
               for s, k in zip(table["several"].to_pylist(), keys, strict=True)]
    merged = np.sort(np.concatenate(keys))
    shared = distinct(merged[1:][merged[1:] == merged[:-1]], *(k[s] for k, s in zip(keys, several, strict=True)))
    return pa.table([table["unit"], pa.array([k[among(k, shared)].tobytes() for k in keys], pa.binary())], names=["unit", "shared"])


def repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier document holds.

    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, ``spans`` (array of start
    and stop, in bytes, of the removed runs), ``kept`` (the remaining bytes) and
    the other columns as ``rest_0``, ``rest_1``, ... in their order, with ``no_text``
    for a null text. Null texts count as empty; rows that
    share an id count as one document and are returned each; texts of under
    ``LENGTH`` bytes stay whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = [F.col(f"`{c}`").alias(f"rest_{i}") for i, c in enumerate(others)]
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units, buckets = total // UNIT_BYTES + 1, total // BUCKET_BYTES + 1
    unit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(units)).alias("unit")
    placed = docs.select(unit, F.col("doc_id").cast("long"), "text",
                         F.col("text").isNull().alias("no_text"), *rest)

    def sent_keys(unit: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        keys, several = Unit(table, known["copy"]).keys()
        bounds = bucket_bounds(keys, buckets)
        rows = [(b, unit[0].as_py(), keys[i:j].tobytes(), np.packbits(several[i:j]).tobytes())
                for b, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if j > i]
        return pa.table(list(zip(*rows, strict=True)) or [[]] * 4, schema=pa.schema(
            [("bucket", pa.int64()), ("unit", pa.int64()), ("keys", pa.binary()), ("several", pa.binary())]))

    def shared_of(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["shared"].drop_null().to_pylist()), np.uint64)

    def sent_segments(unit: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        own = Unit(table, answer["copy"])
        chosen, _, first = own.candidates(shared_of(answer))
        runs = chosen[first]
        bounds = bucket_bounds(own.key[runs], buckets)
        rows = []
        for b, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if j > i:
                part = runs[i:j]
                text = b"".join([own.data[a:a + n + LENGTH - 1] for a, n in zip(own.at[part].tolist(), own.count[part].tolist(), strict=True)])
                rows.append((b, unit[0].as_py(), text, own.key[part].tobytes(), own.count[part].astype(np.uint8).tobytes(), own.ids[own.doc[part]].astype(np.int64).tobytes()))
        return pa.table(list(zip(*rows, strict=True)) or [[]] * 6, schema=pa.schema(
            [("bucket", pa.int64()), ("unit", pa.int64()), ("text", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary()), ("docs", pa.binary())]))

    def earlier_holders(table: pa.Table) -> pa.Table:
        """Per segment of each unit a bit for every string that an earlier document holds."""
        counts = [np.frombuffer(c, np.uint8).astype(np.int64) for c in table["counts"].to_pylist()]
        docs = np.concatenate([np.frombuffer(d, np.int64) for d in table["docs"].to_pylist()])
        known: dict[bytes, int] = {}
        which = []
        for text, n in zip(table["text"].to_pylist(), counts, strict=True):
            stops = np.cumsum(n + LENGTH - 1)
            which.extend([known.setdefault(text[a:b], len(known)) for a, b in zip((stops - n - LENGTH + 1).tolist(), stops.tolist(), strict=True)])
        which, count = np.array(which), np.concatenate(counts)
        least, key = np.full(len(known), np.iinfo(np.int64).max), np.zeros(len(known), np.uint64)
        np.minimum.at(least, which, docs)
        key[which] = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        holders = earliest_holders(list(known), key, least)
        masks = np.zeros(len(which), np.uint32)
        for bit in range(SPREAD):
            has = np.flatnonzero(count > bit)
            masks[has] |= (holders[which[has], bit] < docs[has]).astype(np.uint32) << np.uint32(bit)
        parts = np.split(masks, np.cumsum([len(n) for n in counts])[:-1])
        return pa.table([table["bucket"], table["unit"], table["keys"], pa.array([m.tobytes() for m in parts], pa.binary())],
                        names=["bucket", "unit", "shared", "masks"])

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        own = Unit(table, answer["copy"])
        chosen, first, sent = own.candidates(shared_of(answer))
        answer = answer.sort_by("bucket")
        masks = np.zeros(len(chosen), np.uint32)
        masks[sent] = np.frombuffer(b"".join(answer["masks"].drop_null().to_pylist()), np.uint32)
        later = own.ids[own.doc[chosen]] > own.ids[own.doc[chosen[first]]]
        masks = np.where(later, np.uint32(2 ** SPREAD - 1), masks[first])
        starts = np.zeros(len(own.data) + 1, np.int8)
        for bit in range(SPREAD):
            has = chosen[(own.count[chosen] > bit) & (masks >> np.uint32(bit) & 1).astype(bool)]
            starts[own.at[has] + bit] = 1
        removed = covered(starts[:-1])
        removed |= np.repeat(own.copy & (own.sizes >= LENGTH), own.sizes)
        begins = own.ends - own.sizes
        # Spans are cut where documents meet, so that each belongs to one.
        opens = removed & np.append(True, ~removed[:-1])[:len(removed)]
        closes = removed & np.append(~removed[1:], True)[:len(removed)]
        full = own.sizes > 0
        opens[begins[full]] |= removed[begins[full]]
        closes[own.ends[full] - 1] |= removed[own.ends[full] - 1]
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        lists = np.append(np.searchsorted(start, begins), len(start)).astype(np.int32)
        doc = np.searchsorted(own.ends, start, "right")
        spans = pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(
            [pa.array(start - begins[doc], pa.int64()), pa.array(stop - begins[doc], pa.int64())], ["start", "stop"]))
        kept = own.bytes[~removed]
        ends = np.append(np.int32(0), np.cumsum(~removed, dtype=np.int32))[np.append(0, own.ends)]
        kept = pa.Array.from_buffers(pa.binary(), len(own.ids), [None, pa.py_buffer(ends), pa.py_buffer(kept.tobytes())])
        return pa.table({"doc_id": own.table["doc_id"], "n_bytes": own.sizes, "spans": spans, "kept": kept,
                         **{c: own.table[c] for c in ("no_text", *(f"rest_{i}" for i in range(len(others))))}})

    # Copies of whole texts are found by a digest of each text.
    texts = docs.select(F.col("doc_id").cast("long"), F.md5(F.col("text").cast("binary")).alias("digest"))
    originals = texts.groupBy("digest").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last")).where("last > original")
    copies = texts.join(originals, "digest").where("doc_id > original").select(unit, F.col("doc_id").alias("copy")).distinct()
    shared = (placed.groupBy("unit").cogroup(copies.groupBy("unit")).applyInArrow(sent_keys, "bucket long, unit long, keys binary, several binary")
              .groupBy("bucket").applyInArrow(shared_keys, "unit long, shared binary"))
    earlier = (placed.groupBy("unit").cogroup(shared.unionByName(copies, allowMissingColumns=True).groupBy("unit"))
               .applyInArrow(sent_segments, "bucket long, unit long, text binary, keys binary, counts binary, docs binary")
               .groupBy("bucket").applyInArrow(earlier_holders, "bucket long, unit long, shared binary, masks binary"))
    earlier = earlier.unionByName(copies, allowMissingColumns=True)
    passed = "".join(f", rest_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others))
    return placed.groupBy("unit").cogroup(earlier.groupBy("unit")).applyInArrow(
        cut, f"doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary, no_text boolean{passed}")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with the repeated passages cut from their texts.

    A character that lost some of its bytes goes as a whole. Null texts stay null;
    a text that repeats an earlier one throughout becomes empty.
    """
    cut = repeats(docs)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    columns = {"doc_id": F.col("doc_id"), "text": F.when(~F.col("no_text"), text)} | {c: F.col(f"rest_{i}") for i, c in enumerate(others)}
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def document_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, how much of it repeats earlier documents, and a checksum of the rest."""
    cut = repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
