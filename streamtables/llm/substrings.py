"""Removing long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is looked up only among strings that share its anchor, the
piece inside it whose hash is smallest.  Equal strings have equal anchors at the same
distance, so no repeat is missed.  Runs of strings with one anchor travel together as one
stretch of text.  A hash-compared suffix sort then finds the repeats among the stretches
of each anchor: prefix hashes and a binary search give the common extension of two
suffixes, a mergesort orders them, and the bytes of what seems equal are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.llm.common import in_pieces, texts_as_bytes, workers_ready
from streamtables.llm.hashing import BYTE_VALUES, FACTORS, mixed, powers, prefix_sums

LENGTH = 200
ANCHOR = 64  # bytes in an anchor, a power of two
CROWDED = 20_000  # stretches of one anchor that a task sorts together


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, put together from runs of half the size."""
    out, have = BYTE_VALUES[data], 1
    for i in range(size.bit_length() - 1):
        out = out[:-have] * FACTORS[i % 7] + out[have:]
        have *= 2
    if have < size:  # two overlapping runs cover the rest
        out = out[: len(data) - size + 1] * FACTORS[6] + out[size - have : len(data) - have + 1]
    return mixed(out)


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, number of starts, distance of the anchor, anchor hash, hash of all bytes) of each stretch.

    Each start of a string of ``length`` bytes inside one text is in exactly one stretch.
    """
    size = min(ANCHOR, 1 << (length.bit_length() - 1))
    found: list[list[np.ndarray]] = [[] for _ in range(6)]
    for a, b in in_pieces(texts, 1 << 16):
        own = [i for i in range(a, b) if len(texts[i]) >= length]
        if not own:
            continue
        sizes = np.array([len(texts[i]) for i in own])
        ends = np.cumsum(sizes)
        # a very long text is read in overlapping parts
        step = 1 << 20
        data = np.frombuffer(b"".join(texts[i] for i in own), np.uint8)
        for low in range(0, len(data) - length + 1, step):
            part = data[low : low + step + length - 1]
            hashes = window_hashes(part, size)
            bits = np.uint64(21)
            keys = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
            width, have = length - size + 1, 1
            while have * 2 <= width:
                keys = np.minimum(keys[:-have], keys[have:])
                have *= 2
            if have < width:
                keys = np.minimum(keys[: len(hashes) - width + 1], keys[width - have :])
            at = (keys & np.uint64((1 << 21) - 1)).astype(np.int64)
            starts = np.arange(low, low + len(at))
            text = np.searchsorted(ends, starts, side="right")
            inside = starts + length <= ends[text]
            starts, text, at = starts[inside], text[inside], at[inside]
            if not len(starts):
                continue
            first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
            count = np.diff(np.r_[first, len(starts)])
            begin = starts[first]
            sums = prefix_sums(part)
            body = mixed((sums[begin - low + count + length - 1] - sums[begin - low]) * powers(len(part), inverse=True)[begin - low])
            for out, x in zip(found, (np.array(own)[text[first]], begin - (ends - sizes)[text[first]], count,
                                      at[first] + low - begin, hashes[at[first]].view(np.int64), body.view(np.int64)), strict=True):
                out.append(x)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in found)


class Suffixes:
    """Compares suffixes of ``text`` by hashes of their prefixes.

    The hash of ``text[a:b]`` is a difference of two prefix sums, shifted to a common
    power.  Arithmetic is modulo 2**64, so equal hashes are checked against the bytes.
    """

    def __init__(self, text: bytes):
        self.text, self.data = text, np.frombuffer(text, np.uint8)
        self.powers, self.sums = powers(len(text) + 1), prefix_sums(self.data)

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the hashes of ``size`` bytes from ``a`` and from ``b`` agree."""
        x, y = self.sums[a + size] - self.sums[a], self.sums[b + size] - self.sums[b]
        low = np.minimum(a, b)
        return x * self.powers[b - low] == y * self.powers[a - low]

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix, at most ``limit``, by binary search."""
        out = limit.copy()
        rest = np.flatnonzero(~self.same(a, b, limit))
        low, high = np.zeros(len(rest), np.int64), limit[rest] - 1
        a, b = a[rest], b[rest]
        while (low < high).any():
            middle = (low + high + 1) // 2
            agree = self.same(a, b, middle)
            low, high = np.where(agree, middle, low), np.where(agree, high, middle - 1)
        out[rest] = low
        return out

    def order(self, starts: np.ndarray, limits: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mergesort the suffixes within each group; all suffixes of a group have one limit.

        ``groups`` is sorted.  Returns the order and whether each sorted suffix equals
        the one before it up to the limit.
        """
        n = len(starts)
        order = np.arange(n)
        first = np.r_[0, np.flatnonzero(groups[1:] != groups[:-1]) + 1] if n else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[first, n])
        base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        active = np.flatnonzero(size > 1)
        run = 1
        while len(active):
            place = active - base[active]
            own = place // run * run
            other = np.where(place // run % 2 == 0, own + run, own - run)
            left = other > own
            low = np.minimum(other, size[active])
            begin, high = low.copy(), np.minimum(other + run, size[active])
            me = starts[order[active]]
            todo = np.flatnonzero(low < high)
            while len(todo):  # find each suffix's place in the neighbouring run
                middle = (low[todo] + high[todo]) // 2
                it = starts[order[base[active[todo]] + middle]]
                limit = limits[order[active[todo]]]
                common = self.common(it, me[todo], limit)
                ended = common >= limit
                step = np.minimum(common, limit - 1)
                less = np.where(ended, ~left[todo], self.data[it + step] < self.data[me[todo] + step])
                low[todo] = np.where(less, middle + 1, low[todo])
                high[todo] = np.where(less, high[todo], middle)
                todo = todo[low[todo] < high[todo]]
            target = base[active] + np.minimum(own, other) + (place - own) + (low - begin)
            moved = order[active]
            order[target] = moved
            run *= 2
            active = active[size[active] > run]
        equal = np.zeros(n, bool)
        near = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        equal[near] = self.same(starts[order[near]], starts[order[near - 1]], limits[order[near]])
        return order, equal

    def verified(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> bool:
        """Whether the bytes agree wherever the hashes did."""
        view = memoryview(self.text)
        return all(view[x : x + n] == view[y : y + n] for x, y, n in zip(a.tolist(), b.tolist(), size.tolist(), strict=True))


def classes(suffixes: Suffixes, starts: np.ndarray, limits: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """A class number for each suffix, the same for those of a group that agree up to the limit."""
    order, equal = suffixes.order(starts, limits, groups)
    number = np.cumsum(~equal) - 1
    at = np.flatnonzero(equal)
    if not suffixes.verified(starts[order[at]], starts[order[at - 1]], limits[order[at]]):
        # equal hashes of different bytes: take the bytes themselves
        seen: dict = {}
        return np.array([seen.setdefault((g, suffixes.text[s : s + n]), len(seen))
                         for g, s, n in zip(groups.tolist(), starts.tolist(), limits.tolist(), strict=True)], np.int64)
    out = np.empty(len(starts), np.int64)
    out[order] = number
    return out


def repeated_starts(texts: list[bytes], anchors: np.ndarray, distance: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each stretch the ranges [from, to) of its starts whose strings occur elsewhere in the batch.

    All stretches of an anchor are in the batch, sorted by ``anchors``.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    suffixes = Suffixes(b"".join(texts))
    # first compare whole stretches, so that copies are looked at only once
    order = np.lexsort((sizes, distance, anchors))
    key = np.stack([anchors[order], distance[order], sizes[order]])
    group = np.cumsum(np.r_[False, (key[:, 1:] != key[:, :-1]).any(axis=0)])
    same = np.empty(len(texts), np.int64)
    same[order] = classes(suffixes, begin[order], sizes[order], group)
    _, one, copies = np.unique(same, return_index=True, return_counts=True)
    # then all starts of one stretch of each class, grouped by anchor and distance to it
    starts_in = sizes[one] - length + 1
    owner = np.repeat(np.arange(len(one)), starts_in)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts_in) - starts_in, starts_in)
    repeated = copies[owner] > 1
    several = np.unique(anchors[one], return_inverse=True, return_counts=True)
    check = np.flatnonzero((several[2] > 1)[several[1]][owner])
    gap = distance[one][owner[check]] - offset[check]
    by = np.lexsort((gap, several[1][owner[check]]))
    check = check[by]
    key = np.stack([several[1][owner[check]], gap[by]])
    group = np.cumsum(np.r_[False, (key[:, 1:] != key[:, :-1]).any(axis=0)]) if len(check) else check
    starts = begin[one][owner[check]] + offset[check]
    number = _run_classes(suffixes, starts, length, group)
    repeated[check] |= np.bincount(number, minlength=1)[number] > 1 if len(check) else False
    edge = np.diff(np.r_[0, repeated.astype(np.int8), 0])
    inner = np.flatnonzero(np.r_[False, owner[1:] != owner[:-1]]) if len(owner) else []
    ranges: list[list[tuple[int, int]]] = [[] for _ in one]
    cuts = np.zeros(len(repeated) + 1, bool)
    cuts[inner] = True
    opens = np.flatnonzero((edge == 1) | cuts & np.r_[repeated, False])
    closes = np.flatnonzero((edge == -1) | cuts & np.r_[False, repeated])
    for a, b in zip(opens.tolist(), closes.tolist(), strict=True):
        ranges[owner[a]].append((int(offset[a]), int(offset[b - 1]) + 1))
    place = np.empty(same.max(initial=0) + 1, np.int64)
    place[same[one]] = np.arange(len(one))
    return [ranges[i] for i in place[same]]


def _run_classes(suffixes: Suffixes, starts: np.ndarray, length: int, groups: np.ndarray) -> np.ndarray:
    """``classes`` for strings of one length, where overlapping matches are verified as one."""
    limits = np.full(len(starts), length, np.int64)
    order, equal = suffixes.order(starts, limits, groups)
    at = np.flatnonzero(equal)
    a, b = starts[order[at]], starts[order[at - 1]]
    by = np.lexsort((a, b - a))
    a, b = a[by], b[by]
    if len(a):
        new = np.r_[True, (b[1:] - a[1:] != b[:-1] - a[:-1]) | (a[1:] > a[:-1] + length)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(a)] - 1
        if not suffixes.verified(a[first], b[first], a[last] - a[first] + length):
            return classes(suffixes, starts, limits, groups)
    out = np.empty(len(starts), np.int64)
    out[order] = np.cumsum(~equal) - 1
    return out


def fingerprint(text: str) -> F.Column:
    """Together with the key, this names a row; rows that agree in both have equal results."""
    return F.xxhash64(F.col(text).cast("binary"))


def repeated_spans(docs: DataFrame, key: str, text: str, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(key, fingerprint, spans): for each row with repeats, its [from, to) byte ranges covered by repeated strings.

    Spans may touch or overlap.  ``fingerprint`` is ``xxhash64`` of the text; together with
    the key it names the row.
    """
    workers_ready(docs)
    whole = docs.withColumn("_print", fingerprint(text)).select(key, text, "_print")
    rows = whole.select(F.col(key).alias("_key"), "_print", F.col(text).cast("binary").alias("_text"))
    id_field = T.StructField("_key", rows.schema["_key"].dataType)
    place = T.StructType([id_field]).add("_print", "long").add("anchor", "long").add("start", "integer").add("starts", "integer").add("distance", "integer").add("body", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                own, start, count, distance, anchor, body = stretches(texts_as_bytes(batch.column("_text")), length)
                own = pa.array(own)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(own), batch.column("_print").take(own), pa.array(anchor), *(pa.array(x.astype(np.int32)) for x in (start, count, distance)), pa.array(body)],
                    names=place.names)

    found = rows.where(F.octet_length("_text") >= length).mapInArrow(cut, place)
    # Copies of a whole stretch repeat all their strings.  One of them goes on, to be compared
    # with the other stretches of its anchor; an anchor with one kind of stretch is done.
    copies = Window.partitionBy("anchor", "body", "distance", "starts")
    found = found.withColumns({"copies": F.count("*").over(copies), "turn": F.row_number().over(copies.orderBy("start"))})
    found = found.withColumn("kinds", F.sum((F.col("turn") == 1).cast("int")).over(Window.partitionBy("anchor")))
    found = found.withColumns({"repeated": F.col("copies") > 1, "compared": (F.col("turn") == 1) & (F.col("kinds") > 1), "crowded": F.col("kinds") > crowded})
    wanted = found.where("repeated or compared").groupBy("_key", "_print").agg(
        F.collect_set(F.struct("anchor", "start", "starts", "distance", "repeated", "compared", "crowded")).alias("wanted"))
    wanted = wanted.withColumnsRenamed({"_key": "_own_key", "_print": "_own_print"})
    texts = whole.join(wanted, F.col(key).eqNullSafe(F.col("_own_key")) & (F.col("_print") == F.col("_own_print")))
    texts = texts.select(F.col(key).alias("_key"), "_print", F.col(text).alias("_text"), "wanted")
    piece = T.StructType([id_field]).add("_print", "long").add("anchor", "long").add("start", "integer").add("distance", "integer").add("piece", "binary")

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 200):
                batch = whole.slice(k, 200)
                owner, out = [], []
                for i, (data, wanted_) in enumerate(zip(texts_as_bytes(batch.column("_text")), batch.column("wanted").to_pylist(), strict=True)):
                    covered = merge_spans([{"from": w["start"], "to": w["start"] + w["starts"] + length - 1} for w in wanted_ if w["repeated"]])
                    for a, b in covered:  # spans that are known already pass by without text
                        owner.append(i)
                        out.append((wanted_[0]["anchor"], a, b, None))
                    for w in wanted_:
                        if not w["compared"]:
                            continue
                        # strings of a crowded anchor travel alone and meet by their own hash
                        each = range(w["starts"]) if w["crowded"] else (0,)
                        size = length if w["crowded"] else w["starts"] + length - 1
                        for j in each:
                            s = w["start"] + j
                            p = data[s : s + size]
                            name = int(window_hashes(np.frombuffer(p, np.uint8), length).view(np.int64)[0]) if w["crowded"] else w["anchor"]
                            owner.append(i)
                            out.append((name, s, w["distance"] - j, p))
                own = pa.array(owner, pa.int64())
                columns = list(zip(*out, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(own), batch.column("_print").take(own),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True))], names=piece.names)

    pieces = texts.mapInArrow(carry, piece)
    span = T.StructType([id_field]).add("_print", "long").add("from", "integer").add("to", "integer")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_anchors(batches):
            known = table.column("piece").is_null()
            done = table.filter(known)
            if done.num_rows:
                yield from done.select(["_key", "_print", "start", "distance"]).rename_columns(span.names).combine_chunks().to_batches()
            table = table.filter(pc.invert(known))
            if not table.num_rows:
                continue
            anchors = table.column("anchor").to_numpy()
            ranges = repeated_starts(texts_as_bytes(table.column("piece")), anchors, table.column("distance").to_numpy().astype(np.int64), length)
            start = table.column("start").to_pylist()
            out = [(i, start[i] + a, start[i] + b - 1 + length) for i, own in enumerate(ranges) for a, b in own]
            own = pa.array([x[0] for x in out], pa.int64())
            yield from pa.Table.from_arrays(
                [table.column("_key").take(own), table.column("_print").take(own), pa.array([x[1] for x in out], pa.int32()), pa.array([x[2] for x in out], pa.int32())],
                names=span.names).combine_chunks().to_batches()

    spans = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, span)
    return spans.groupBy("_key", "_print").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def _whole_anchors(batches: Iterator[pa.RecordBatch], rows: int = 1500) -> Iterator[pa.Table]:
    """Regroup sorted rows into tables of about ``rows`` rows that never split an anchor."""
    held: list[pa.RecordBatch] = []
    count = 0
    for whole in batches:
        for k in range(0, whole.num_rows, rows):
            batch = whole.slice(k, rows)
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
                if cut:
                    held.append(batch.slice(0, cut))
                if count + cut >= rows or not cut:
                    yield pa.Table.from_batches(held)
                    held, count = [], 0
                else:
                    count += cut
                held.append(batch.slice(cut))
                count += batch.num_rows - cut
            else:
                held.append(batch)
                count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted maximal ranges that the given ones cover together."""
    out: list[list[int]] = []
    for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``kept``, the text's bytes without those in any string of ``length`` bytes that also starts elsewhere, and ``removed``, the ranges taken out.

    Strings lie within one text and are judged on the input.  Every copy goes, the first
    one too.  A null text counts as empty.  Repeated rows are copies of each other, with
    or without the same key.  Columns already named ``kept`` or ``removed`` are replaced.
    """
    spans = repeated_spans(docs, key, text, length).withColumnsRenamed({"_key": "_span_key", "_print": "_span_print"})
    columns = [c for c in docs.columns if c not in ("kept", "removed")]
    rows = docs.select(*columns).withColumn("_print", fingerprint(text))
    joined = rows.join(spans, F.col(key).eqNullSafe(F.col("_span_key")) & (F.col("_print") == F.col("_span_print")), "left").select(*columns, "spans")
    removed = T.ArrayType(T.StructType().add("from", "integer").add("to", "integer"))
    schema = T.StructType([docs.schema[c] for c in columns]).add("kept", "binary").add("removed", removed)

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        for batch in batches:
            kept, gone = [], []
            for data, own in zip(texts_as_bytes(batch.column(text)), batch.column("spans").to_pylist(), strict=True):
                merged = merge_spans(own)
                ends = [0, *(x for r in merged for x in r), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
                gone.append([{"from": a, "to": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(kept, pa.binary()), pa.array(gone, kind)], names=schema.names)

    return joined.mapInArrow(take_out, schema)


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that the corpus repeats are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    left = remove_repeated(docs)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
