"""Credentials in texts: strong patterns, and weak ones that count only next to what completes them.

A password needs a place to log in, a key needs its identifier. Identifiers, secrets and endpoints are located as spans
and joined by distance within a document; a weak candidate is reported only with complementary parts in reach.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points between parts that belong together.
REACH = 200

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}")
_ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+", re.ASCII)
_MATERIAL = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{16,}={0,2}")

#: Names before an assigned value; a text without any of them needs no search for assignments.
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")

STRONG = ("assign", "access", "hex")
WEAK = ("login", "endpoint", "material")

#: What must be in reach of a weak candidate: one of each group.
_COMPLETED_BY = {
    "login": [("assign", "hex", "material")],
    "endpoint": [("access", "login"), ("assign", "hex", "material")],
    "material": [("access", "login", "endpoint")],
}

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def strong_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of the patterns that count on their own."""
    lower = text.lower()
    assigned = _ASSIGN.finditer(text) if any(x in lower for x in _NAMES) else ()
    return {
        "assign": [x.span() for x in assigned if x.end(2) - x.start(2) >= 6],
        "access": [x.span() for x in _ACCESS.finditer(text)] if "AKIA" in text else [],
        "hex": [x.span() for x in _HEX.finditer(text)],
    }


def _in_reach(spans: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """Which spans have one of the others within reach, but not overlapping. Both are sorted and free of overlaps."""
    if not len(others):
        return np.zeros(len(spans), bool)
    after = np.searchsorted(others[:, 0], spans[:, 1], "left")
    before = np.searchsorted(others[:, 1], spans[:, 0], "right") - 1
    gap_after = others[np.minimum(after, len(others) - 1), 0] - spans[:, 1]
    gap_before = spans[:, 0] - others[np.maximum(before, 0), 1]
    return (after < len(others)) & (gap_after <= reach) | (before >= 0) & (gap_before <= reach)


def linked_spans(text: str, strong: dict[str, list[tuple[int, int]]], reach: int = REACH) -> dict[str, list[tuple[int, int]]]:
    """Weak candidates that complementary parts complete."""
    found = dict(strong)
    found["login"] = [x.span() for x in _LOGIN.finditer(text)] if "@" in text else []
    found["endpoint"] = [x.span() for x in _ENDPOINT.finditer(text)] if "://" in text else []
    if not any(found[x] for x in ("access", "login", "endpoint")):
        return {}
    taken = np.array([x for spans in found.values() for x in spans], np.int64).reshape(-1, 2)
    starts, ends = np.sort(taken[:, 0]), np.sort(taken[:, 1])
    material = np.array([x.span() for x in _MATERIAL.finditer(text)], np.int64).reshape(-1, 2)
    apart = np.searchsorted(starts, material[:, 1], "left") == np.searchsorted(ends, material[:, 0], "right")
    found["material"] = material[apart]
    spans = {kind: np.array(x, np.int64).reshape(-1, 2) for kind, x in found.items()}
    linked = {}
    for kind, groups in _COMPLETED_BY.items():
        near = np.ones(len(spans[kind]), bool)
        for group in groups:
            near &= np.logical_or.reduce([_in_reach(spans[kind], spans[x], reach) for x in group])
        linked[kind] = [tuple(x) for x in spans[kind][near].tolist()]
    return linked


def _scan(reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list] = ([], [])
            for text in batch.column(1):
                text = text.as_py()
                strong = strong_spans(text)
                both = {**strong, **linked_spans(text, strong, reach)}
                for column, spans in zip(out, (strong, both), strict=True):
                    rows = [(a, i, b, kind) for i, (kind, found) in enumerate(spans.items()) for a, b in found]
                    column.append([{"kind": kind, "start": a, "end": b} for a, _, b, kind in sorted(rows)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, _SPANS) for x in out)], names=["doc_id", "strong", "spans"])

    return run


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per document (doc_id, strong, spans): where it holds credentials.

    `strong` lists assigned secrets, access identifiers and long hex strings. `spans` adds weak candidates within `reach`
    of complementary parts: login names next to a secret, endpoints next to both a name and a secret, and mixed strings
    next to a name or an endpoint. Both are sorted by start, then in the order of STRONG and WEAK; positions count code
    points, ends are exclusive. NULL and empty texts have no spans, and every row is scanned on its own.
    """
    spans = "array<struct<kind:string,start:int,end:int>>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_scan(reach), f"doc_id long, strong {spans}, spans {spans}")
