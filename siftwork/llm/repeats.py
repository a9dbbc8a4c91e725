"""Removal of passages that an earlier document already holds, through run-length compressed text indexes.

A passage counts as repeated when ``min_bytes`` bytes of it also stand in a document with a smaller id.
No index of a whole corpus fits one machine, so texts are cut into short overlapping segments first: every
string of ``min_bytes`` bytes belongs to the segment around its *anchor*, the run of ``GRAM`` bytes in it
that sorts first by hash.  Equal strings have equal anchors, so all copies of a string meet in the bucket
of their anchor, wherever they come from.  A text that several documents hold is cut up once, for the
smallest id: the other documents lose it whole.

Each bucket builds Burrows-Wheeler transforms of its distinct segments, a few anchors at a time.  Each is kept as runs of equal
bytes, and every run end carries a sample: the smallest document id that holds the ``min_bytes`` bytes its
rows begin with.  All segments are then streamed backwards through the runs at once, and wherever the
sample is smaller than the segment's own document the string is marked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of an anchor, and bytes of segments that a bucket should hold.
GRAM, BUCKET_BYTES = 8, 48_000_000
#: Bytes of segments that are indexed at once; the segments of one anchor stay together.
INDEX_BYTES = 1_000_000
#: Bytes of text that are cut into segments at once; longer texts are cut in several overlapping parts.
PART_BYTES = 4_000_000
#: Places whose hashes are worked out at once, few enough for a processor's cache.
HASHED_AT_ONCE = 1 << 16
#: How hard segments are compressed for their way to the buckets.
LEVEL = 6
#: Bytes of the sample that shows which anchors are common, and the share of its documents that makes one common.
SAMPLE_BYTES, COMMON_SHARE = 32_000_000, 0.002
#: Slots of the table of common anchors.
COMMON_SLOTS = 1 << 20

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9, 0x165667B19E3779F9)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX[2]
    return h ^ (h >> np.uint64(29))


def _loads(data: np.ndarray, kind: str) -> np.ndarray:
    """The number that starts at every byte of ``data``, as a view."""
    return np.ndarray((max(0, data.size - np.dtype(kind).itemsize + 1),), kind, data, strides=(1,))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at every position."""
    return _mixed(_loads(data, "<u8") * _MIX[0])


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """A hash of every row of a byte matrix whose width is a multiple of eight."""
    h = np.zeros(len(rows), np.uint64)
    for column in np.ascontiguousarray(rows).view("<u8").T:
        h = _mixed(h * _MIX[0] + column * _MIX[1] + _MIX[3])
    return h


def cut(data: np.ndarray, ends: np.ndarray, min_bytes: int, common: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Segments of texts that lie one after the other in ``data`` and stop at ``ends``.

    Returns each segment's start, the number of strings that begin in it, the place of its anchor and the
    anchor's hash.  Anchors in the table ``common`` are taken only by strings that have no other.
    """
    windows = len(data) - min_bytes + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = np.empty(len(data) - GRAM + 1, np.uint64)
    order = np.empty_like(hashes)
    for at in range(0, len(hashes), HASHED_AT_ONCE):
        some = gram_hashes(data[at : at + HASHED_AT_ONCE + GRAM - 1])
        # the order is the hash's upper bits, then the place, so that the first of equal anchors counts
        first = (some >> np.uint64(25) << np.uint64(24)) | np.arange(at, at + len(some), dtype=np.uint64)
        if common is not None:
            first |= common[(some & np.uint64(COMMON_SLOTS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
        hashes[at : at + len(some)], order[at : at + len(some)] = some, first
    span, reach = min_bytes - GRAM + 1, 1
    while reach * 2 <= span:
        order = np.minimum(order[:-reach], order[reach:])
        reach *= 2
    if reach < span:
        order = np.minimum(order[: reach - span], order[span - reach :])
    inside = np.ones(windows + 1, bool)
    for before in range(1, min_bytes):  # strings that would run into the next text
        crossing = ends - before
        inside[crossing[(crossing >= 0) & (crossing < windows)]] = False
    inside[windows] = False
    fresh = np.ones(windows + 1, bool)
    fresh[1:windows] = order[1:] != order[:-1]
    fresh[1:] |= inside[1:] != inside[:-1]
    edges = np.flatnonzero(fresh)
    kept = inside[edges[:-1]]
    starts, counts = edges[:-1][kept], np.diff(edges)[kept]
    anchors = (order[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    return starts, counts, anchors, hashes[anchors]


def distinct_rows(rows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first equal row with the smallest document, and whether that document is smaller than its own."""
    hashes = row_hashes(rows)
    order = np.lexsort((docs, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    unlike = np.flatnonzero(first != np.arange(len(first)))
    differs = np.zeros(len(unlike), bool)
    for column in np.ascontiguousarray(rows).view("<u8").T:
        differs |= column[unlike] != column[first[unlike]]
    unlike = unlike[differs]
    first[unlike] = unlike  # rows that only share a hash stand for themselves
    return first, docs[first] < docs


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform of many short strings.

    ``strings`` is a matrix with one string a row: its bytes plus one, then zeros.  ``owners`` are the
    strings' documents.  A run ends where the preceding byte changes or where the rows stop sharing
    ``min_bytes`` bytes; its sample is the smallest owner of those bytes.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray, owners: np.ndarray, min_bytes: int):
        self.owners, self.min_bytes, self.sizes = owners, min_bytes, sizes
        count, width = strings.shape
        rows = np.repeat(np.arange(count), sizes + 1)
        first = np.cumsum(sizes + 1) - (sizes + 1)
        place = np.arange(len(rows)) - first[rows]
        left = sizes[rows] - place
        flat = np.append(strings.ravel(), np.zeros(8, np.uint8))
        rank = _ranks(_loads(flat, ">u8")[rows * width + place].astype(np.uint64))[0]
        ranks, length = {8: rank}, 8
        while length < sizes.max(initial=0):
            further = min(length, int(sizes.max()) - length)
            rank = _ranks((rank.astype(np.uint64) << np.uint64(32)) | _later(rank, further, left).astype(np.uint64))[0]
            length += further
            ranks[length] = rank
        order = _ranks((rank.astype(np.uint64) << np.uint64(32)) | rows.astype(np.uint64))[1]
        # neighbours share min_bytes bytes if they agree in two overlapping stretches
        known = max(n for n in ranks if n <= min_bytes)
        ahead, behind = ranks[known][order], _later(ranks[known], min_bytes - known, left)[order]
        long = left[order] >= min_bytes
        apart = np.ones(len(order), bool)
        apart[1:] = (ahead[1:] != ahead[:-1]) | (behind[1:] != behind[:-1]) | ~long[1:] | ~long[:-1]
        groups = np.flatnonzero(apart)
        least = np.minimum.reduceat(owners[rows[order]], groups) if len(groups) else owners[:0]
        sample = np.where(long[groups], least, np.iinfo(np.int64).max)
        before = flat[rows * width + np.maximum(place - 1, 0)]
        before[place == 0] = 0
        before = before[order]
        ends = np.ones(len(order), bool)
        ends[1:] = before[1:] != before[:-1]
        shared = np.cumsum(apart) - 1
        ends[1:] |= sample[shared[1:]] != sample[shared[:-1]]
        self.starts = np.flatnonzero(ends)
        self.samples = sample[shared[self.starts]]
        heads, lengths = before[self.starts].astype(np.int64), np.diff(np.append(self.starts, len(order)))
        by_head = np.argsort(heads, kind="stable")
        self.targets = np.empty(len(heads), np.int64)
        self.targets[by_head] = np.cumsum(lengths[by_head]) - lengths[by_head]

    def repeated(self) -> np.ndarray:
        """For each string and place whether the ``min_bytes`` bytes there also stand in a string of a smaller owner.

        Row i holds the end of string i.  From there each string is followed backwards through the runs.
        """
        found = np.zeros((len(self.owners), max(1, int(self.sizes.max(initial=0)) - self.min_bytes + 1)), bool)
        string = np.arange(len(self.owners))
        at, left = string, self.sizes
        while len(string):
            run = np.searchsorted(self.starts, at, "right") - 1
            hit = self.samples[run] < self.owners[string]
            found[string[hit], left[hit]] = True
            going = left > 0
            at = (self.targets[run] + at - self.starts[run])[going]
            string, left = string[going], left[going] - 1
        return found


def repeated_strings(rows: np.ndarray, segments: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each distinct segment and place whether the ``min_bytes`` bytes there also stand in a smaller document's segment.

    Only segments with the same anchor share such bytes, so an index holds a few anchors' segments and its
    memory does not grow with the bucket.
    """
    sizes = segments["size"].astype(np.int64)
    found = np.zeros((len(rows), max(1, int(sizes.max(initial=0)) - min_bytes + 1)), bool)
    anchors = _loads(rows.ravel(), "<u8")[np.arange(len(rows)) * rows.shape[1] + segments["anchor"]]
    order = np.argsort(anchors, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = anchors[order[1:]] != anchors[order[:-1]]
    before = np.cumsum(sizes[order]) - sizes[order]
    group = (before[new] // INDEX_BYTES)[np.cumsum(new) - 1]
    for chosen in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        part = RunLengthIndex(rows[chosen], sizes[chosen], segments["doc"][chosen], min_bytes).repeated()
        found[chosen, : part.shape[1]] = part
    return found


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's rank from 1, equal keys sharing one, and the order of the keys."""
    order = np.argsort(keys)
    keys = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.concatenate([[1], keys[1:] != keys[:-1]])[: len(keys)])
    return rank, order


def _later(rank: np.ndarray, further: int, left: np.ndarray) -> np.ndarray:
    """The rank of what follows ``further`` bytes later in the same string; 0 beyond its end."""
    later = np.zeros_like(rank)
    later[: len(rank) - further] = rank[further:]
    return np.where(left >= further, later, 0)


def _shared(rows: np.ndarray, segments: np.ndarray, min_bytes: int) -> np.ndarray:
    """Segments that may share a string with another document.

    A common string reaches at least half of what surrounds the anchor to one side of it, so the anchor
    with that side must occur in two documents.
    """
    anchors, sizes, docs = segments["anchor"].astype(np.int64), segments["size"], segments["doc"]
    side = (min_bytes - GRAM) // 2
    width, keep = GRAM + side, np.zeros(len(rows), bool)
    flat = rows.ravel()
    for begin in (anchors, anchors - side):
        whole = np.flatnonzero((begin >= 0) & (begin + width <= sizes))
        at = whole * rows.shape[1] + begin[whole]
        h = np.zeros(len(at), np.uint64)
        for step in [*range(0, width - 8, 8), width - 8]:
            h = _mixed(h * _MIX[0] + _loads(flat, "<u8")[at + step] * _MIX[1])
        order = np.lexsort((docs[whole], h))
        h, owner = h[order], docs[whole][order]
        cuts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])[: len(h)])
        several = owner[cuts] != owner[np.append(cuts[1:], len(h))[: len(cuts)] - 1]
        keep[whole[order[np.repeat(several, np.diff(np.append(cuts, len(h))))]]] = True
    return keep


#: What is known of a segment beside its bytes; its anchor is 255 if its repetition is settled.
_SEGMENT = np.dtype([("doc", "<i8"), ("text", "<u4"), ("start", "<u4"), ("size", "u1"), ("anchor", "u1")])
_SETTLED = 255


def squeezed(segments: np.ndarray) -> bytes:
    """Segments compressed byte by byte place, with documents as steps from one to the next."""
    segments = segments.copy()
    segments["doc"][1:] = np.diff(segments["doc"])
    return zstandard.compress(segments.view(np.uint8).reshape(len(segments), -1).T.tobytes(), LEVEL)


def expanded(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(_SEGMENT.itemsize, -1)
    segments = planes.T.copy().view(_SEGMENT).ravel()
    segments["doc"] = np.cumsum(segments["doc"])
    return segments


def find_repeats(docs: DataFrame, distinct: DataFrame, min_bytes: int) -> DataFrame:
    """(doc, text, span): what the ``distinct`` texts (doc, text checksum, compressed body) share with smaller ids.

    Every repeated stretch of a segment is a row, so their number follows the repeated bytes and not the number of
    buckets.  A span is one number made of two 32-bit ones, the places of its first byte and of the byte after it.
    ``docs`` (doc, text, body, size) are measured to choose the buckets.
    """
    total = docs.agg(F.sum("size")).first()[0] or 0
    width = -(-(2 * min_bytes - GRAM) // 8) * 8 + 8
    buckets = max(1, math.ceil(total * 2 * width / (min_bytes - GRAM + 2) / BUCKET_BYTES))
    common = _common_anchors(docs, total, min_bytes)
    whole = max(min_bytes, PART_BYTES)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for bodies in _expanded_runs(batch["body"]):
                ids, texts = (np.asarray(batch[c][at : at + len(bodies)]).astype(np.int64) for c in ("doc", "text"))
                at += len(bodies)
                ends = np.cumsum([len(b) for b in bodies], dtype=np.int64)
                data = np.frombuffer(b"".join(bodies), np.uint8)
                for begin in range(0, max(1, len(data) - min_bytes + 1), whole):
                    part = data[begin : begin + whole + min_bytes - 1]
                    yield from pack(part, ends - begin, begin, ids, texts, ends)

    def pack(part, ends, begin, ids, texts, all_ends) -> Iterator[pa.RecordBatch]:
        starts, counts, anchors, hashes = cut(part, ends[(ends > 0) & (ends <= len(part))], min_bytes, common)
        if not len(starts):
            return
        sizes = counts + min_bytes - 1
        padded = np.append(part, np.zeros(width, np.uint8))
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts] + np.uint8(1)
        rows[np.arange(width) >= sizes[:, None]] = 0
        doc = np.searchsorted(all_ends, starts + begin, "right")
        first_byte = np.concatenate([[0], all_ends])[doc]
        block = np.zeros(len(starts), _SEGMENT)
        block["doc"], block["text"], block["start"] = ids[doc], texts[doc], starts + begin - first_byte
        block["size"], block["anchor"] = sizes, anchors - starts
        # what a smaller document of the same part holds is settled here and travels without its text
        settled = distinct_rows(rows, block["doc"])[1]
        block["anchor"][settled] = _SETTLED
        bucket = (hashes >> np.uint64(8)) % np.uint64(buckets)
        order = np.lexsort((settled, bucket))
        edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket[order])) + 1, [len(order)]])
        heads, bodies, numbers = [], [], []
        for a, b in zip(edges[:-1], edges[1:]):
            chosen = order[a:b]
            heads.append(squeezed(block[chosen]))
            bodies.append(zstandard.compress(rows[chosen[~settled[chosen]]].tobytes(), LEVEL))
            numbers.append(int(bucket[chosen[0]]))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(heads, pa.binary()), pa.array(bodies, pa.binary())], ["bucket", "segments", "bytes"])

    def match(table: pa.Table) -> pa.Table:
        block = np.concatenate([expanded(b.as_py()) for b in table["segments"]])
        settled = block["anchor"] == _SETTLED
        rows, at = np.empty((np.count_nonzero(~settled), width), np.uint8), 0
        for packed_rows in table["bytes"]:
            some = np.frombuffer(zstandard.decompress(packed_rows.as_py()), np.uint8).reshape(-1, width)
            rows[at : at + len(some)] = some
            at += len(some)
        spans, block = [block[settled]], block[~settled]
        likely = _shared(rows, block, min_bytes)
        block, rows = block[likely], rows[likely]
        first, covered = distinct_rows(rows, block["doc"])
        spans.append(block[covered])
        # a string whose copies are all settled now shares nothing with the other strings, so few are left to index
        strings = np.unique(first)
        strings = strings[_shared(rows[strings], block[strings], min_bytes)]
        left = np.flatnonzero(~covered & np.isin(first, strings))
        found = repeated_strings(rows[strings], block[strings], min_bytes)[np.searchsorted(strings, first[left])]
        block = block[left]
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), stop = np.nonzero(edge == 1), np.nonzero(edge == -1)[1]
        part = block[row]
        part["start"] += begin.astype(np.uint32)
        part["size"] = stop - begin + min_bytes - 1
        spans = np.concatenate([*spans, part])
        # rows of one document lie together, which compresses well
        spans = spans[np.lexsort((spans["start"], spans["text"], spans["doc"]))]
        places = np.stack([spans["start"], spans["start"] + spans["size"]], 1).astype("<u4")
        return pa.table({"doc": spans["doc"], "text": spans["text"].astype(np.int64), "span": places.view("<i8").ravel()})

    packed = distinct.mapInArrow(segments, "bucket int, segments binary, bytes binary")
    return packed.groupBy("bucket").applyInArrow(match, "doc long, text long, span long")


def _expanded_runs(bodies: pa.Array) -> Iterator[list[bytes]]:
    """Compressed texts in runs of at most ``PART_BYTES``; a longer text forms a run of its own."""
    run, size = [], 0
    for body in bodies:
        text = zstandard.decompress(body.as_buffer())
        if run and size + len(text) > PART_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def _values(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _common_anchors(docs: DataFrame, total: int, min_bytes: int) -> np.ndarray:
    """A table of anchors that many documents hold, from a sample; it balances buckets and never changes a result."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [np.zeros(0, np.int32)]
            for text in _values(batch["body"]):
                found = [cut(np.frombuffer(text[a : a + PART_BYTES], np.uint8), np.zeros(0, np.int64), min_bytes, None)[3] for a in range(0, max(1, len(text)), PART_BYTES)]
                slots.append(np.unique(np.concatenate(found) & np.uint64(COMMON_SLOTS - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slots))], ["slot"])

    sample = docs.where(F.pmod(F.xxhash64("doc", "text"), F.lit(max(1, total // SAMPLE_BYTES))) == 0)
    held = sample.select("body").mapInArrow(anchors, "slot int").groupBy("slot").count()
    least = max(3, int(COMMON_SHARE * sample.count()))
    table = np.zeros(COMMON_SLOTS, bool)
    table[[r["slot"] for r in held.where(F.col("count") >= least).select("slot").collect()]] = True
    return table


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that documents with smaller ids hold.

    Returns doc_id, n_bytes, n_removed, n_spans, ``kept`` (binary: the remaining UTF-8 bytes) and the removed
    ``spans`` (start, stop) in bytes.  Null texts count as empty.  Rows that share an id are documents of
    equal rank and take nothing from each other (a checksum tells their texts apart); rows without an id
    keep all their text and take none.  ``min_bytes`` may be 16 to 120.
    An empty table gives an empty one.
    """
    body = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc"), F.crc32(body.cast("binary")).alias("text"), body.alias("body"), F.octet_length(body).cast("long").alias("size"))
    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(text.as_buffer(), 3) for text in texts], pa.binary())

    packed = keyed.select("doc", "text", compressed("body").alias("body"))
    # the smallest id of each text; a filter on null ids in one of the joins would make Spark deal the texts out twice
    first = keyed.where("doc is not null").groupBy(F.unhex(F.sha2("body", 256)).alias("digest"), F.col("text").alias("of_text")).agg(F.min("doc").alias("of")).select("of", "of_text")
    same = F.col("doc").eqNullSafe(F.col("of")) & (F.col("text") == F.col("of_text"))
    repeated = find_repeats(keyed, packed.join(first.hint("shuffle_hash"), same, "left_semi"), min_bytes)
    # every first text gets a list, if an empty one; without a list a document only copies another one
    spans = repeated.union(first.withColumn("span", F.lit(None).cast("long"))).toDF("of", "of_text", "span").groupBy("of", "of_text").agg(F.collect_list("span").alias("found"))
    joined = packed.join(spans.hint("shuffle_hash"), same, "left").select("doc", "body", "found")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, out = batch.slice(at, 256), []
                for doc, body, found in zip(part["doc"], part["body"], part["found"]):
                    text = zstandard.decompress(body.as_buffer())
                    if found.is_valid:
                        merged = merge_spans(found.values.to_numpy())
                    else:
                        merged = np.array([[0, len(text)]] if doc.is_valid and len(text) >= min_bytes else [], np.int64).reshape(-1, 2)
                    edges = [0, *merged.ravel().tolist(), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if len(merged) else text
                    out.append((len(text), len(text) - len(kept), len(merged), kept, [{"start": a, "stop": b} for a, b in merged.tolist()]))
                yield pa.RecordBatch.from_arrays([part["doc"], *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "spans"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))]
    return joined.mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, spans array<struct<start: long, stop: long>>")


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Spans in order as rows of first and last place, those that overlap or touch made one."""
    start, stop = spans.astype("<i8").view("<u4").astype(np.int64).reshape(-1, 2).T
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.concatenate([[True], start[1:] > stop[:-1]])[: len(start)]
    last = np.append(new[1:], True)[: len(start)]
    return np.stack([start[new], stop[last]], 1)
