"""Finds credentials in texts and links their parts: who signs in, with which secret, and where.

Assigned secrets, access key ids and long hexadecimal strings are reported wherever they stand.  Other
parts look like ordinary text: a user name, a bare secret key, an address.  They are reported only
next to the parts that complete them: an identifier and a secret belong together, and an address
belongs to such a pair.  The parts of a text are joined with the scopes around the identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import in_slices, workers_ready

#: Parts reported wherever they stand, with the least length of the part's last group.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

#: Parts reported only next to the parts that complete them.
ACCOUNT = re.compile(r"""\b(?:user(?:_?name)?|login|account(?:_?id)?|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]{2,})""", re.I | re.A)
BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/=_.-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")
ADDRESS = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|\b(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9.-]+(?::[0-9]+)?", re.A)

#: A text without a match of this holds neither a secret nor an access key id, so nothing is reported.
ANY_SECRET = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9+/]{40}")

KINDS = ("assign", "access", "hex", "account", "key", "address")
#: A scope reaches this many characters to both sides of an identifier, but not over an empty line.
REACH = 300
EMPTY_LINE = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _spans(pattern: re.Pattern, kind: str, text: str) -> list[Span]:
    return [Span(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]


def _nearest(scopes: np.ndarray, parts: list[Span]) -> np.ndarray:
    """Index of the part in each scope that is nearest to its identifier, or -1.

    ``scopes`` holds begin, end and the identifier's place; parts are sorted and don't overlap, so the
    nearest one is the last that starts before the identifier or the first after it.
    """
    if not parts or not len(scopes):
        return np.full(len(scopes), -1)
    starts = np.array([p.start for p in parts])
    ends = np.array([p.end for p in parts])
    begin, end, at = scopes.T
    after = np.searchsorted(starts, at)
    best, gap = np.full(len(scopes), -1), np.full(len(scopes), np.iinfo(np.int64).max)
    for near in (after - 1, after):
        i = np.clip(near, 0, len(parts) - 1)
        inside = (near == i) & (starts[i] >= begin) & (ends[i] <= end)
        distance = np.abs(starts[i] - at)
        better = inside & (distance < gap)
        best[better], gap[better] = i[better], distance[better]
    return best


def _outside(parts: list[Span], taken: list[Span]) -> list[Span]:
    """The parts that overlap none of ``taken``; both are sorted."""
    kept, k = [], 0
    for part in parts:
        while k < len(taken) and taken[k].end <= part.start:
            k += 1
        if k == len(taken) or taken[k].start >= part.end:
            kept.append(part)
    return kept


def find_credentials(text: str, reach: int = REACH) -> tuple[list[Span], list[tuple[Span, Span, Span | None]]]:
    """Reported spans in order, and the links: identifier, secret and, if there is one, address."""
    assigned = [Span(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    access, digits = _spans(ACCESS, "access", text), _spans(HEX, "hex", text)
    certain = sorted(assigned + access + digits)
    identifiers = sorted(access + _outside(_spans(ACCOUNT, "account", text), assigned))
    secrets = sorted(assigned + _outside(sorted(digits + _spans(BARE_KEY, "key", text)), sorted(assigned + access)))
    if not identifiers or not secrets:
        return certain, []
    breaks = np.array([0, *(m.end() for m in EMPTY_LINE.finditer(text)), len(text)])
    at = np.array([i.start for i in identifiers])
    block = np.clip(np.searchsorted(breaks, at, "right"), 1, len(breaks) - 1)
    until = np.array([i.end for i in identifiers]) + reach
    scopes = np.stack([np.maximum(breaks[block - 1], at - reach), np.minimum(breaks[block], until), at], axis=1)
    secret = _nearest(scopes, secrets)
    places = _spans(ADDRESS, "address", text)
    address = _nearest(scopes, places)
    links = [(identifiers[i], secrets[s], places[a] if a >= 0 else None)
             for i, (s, a) in enumerate(zip(secret, address, strict=True)) if s >= 0]
    linked = {part for link in links for part in link if part is not None}
    return sorted({*certain, *linked}), links


SPAN = "struct<kind: string, start: long, end: long>"


def _row(span: Span | None) -> dict | None:
    return None if span is None else {"kind": KINDS[span.kind], "start": span.start, "end": span.end}


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``found`` (the spans) and ``credentials`` (the linked parts).

    Positions count characters; an end is the first position behind a part.  Spans are ordered by start, then
    by kind.  Null and empty texts have empty arrays, repeated rows are scanned each, and other columns are left out.
    """
    workers_ready(docs)
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, found array<{SPAN}>, credentials array<struct<identifier: {SPAN}, secret: {SPAN}, address: {SPAN}>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        credential = pa.struct([("identifier", part), ("secret", part), ("address", part)])
        for piece in in_slices(batches, "text"):
            texts = piece.column("text").fill_null("")
            found, links = [[]] * len(texts), [[]] * len(texts)
            for i in np.flatnonzero(pc.match_substring_regex(texts, ANY_SECRET)):
                spans, linked = find_credentials(texts[i].as_py(), reach)
                found[i] = [_row(s) for s in spans]
                links[i] = [dict(zip(("identifier", "secret", "address"), map(_row, x), strict=True)) for x in linked]
            yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array(found, pa.list_(part)), pa.array(links, pa.list_(credential))],
                                             names=["key", "found", "credentials"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document and list their places, to remove them or to drop the document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs)
    kinds = KINDS[:3]
    line = "concat_ws(':', s.kind, s.start, s.end)"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in kinds),
        F.sha2(F.expr(f"array_join(transform(filter(found, s -> s.kind in {kinds}), s -> {line}), ',')"), 256).alias("base_sha256"),
        F.expr(f"array_join(transform(found, s -> {line}), ',')").alias("spans"))
