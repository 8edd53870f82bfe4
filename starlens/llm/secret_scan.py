"""Secrets in texts: certain ones by their form, weak ones by the parts that stand beside them.

A login name, a short password or a random-looking token means little alone. An access identifier, a
secret and an endpoint close together are a working credential. So weak parts are linked by an
interval join within the text, and reported only where parts of another role lie within reach.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REACH = 200  # code points between two parts of one credential, at most

# Certain secrets. The patterns match longest runs, so the least length is checked on the match.
CERTAIN = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
               1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
WEAK_SECRETS = (
    re.compile(r"""(?ai:password|passwd|secret|token|api_?key|(?<![a-z0-9])(?:pwd|pass|passphrase|credentials?|auth|private_key"""
               r"""|secret_key))["']?\x20*[:=]\x20*["']?(?![A-Za-z_]+[:=]\s)[^\s"']{4,}"""),
    re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"),
)
IDENTIFIERS = re.compile(
    r"""(?ai:(?<![a-z0-9])(?:user(?:name)?|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[^\s"']{3,}""")
ENDPOINTS = re.compile(r"""(?ai:\b(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+)"""
                       r"""|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\b""")
CLOSING = ",;:.)]}>"  # after a value, these may belong to the text around it
KINDS = ("assign", "access", "hex", "secret", "identifier")

Span = tuple[int, int, str]


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def certain_spans(text: str) -> list[Span]:
    """Secrets that their form gives away, leftmost and without overlap within a kind."""
    return in_order([(*m.span(), kind) for kind, (pattern, group, least) in CERTAIN.items()
                     for m in pattern.finditer(text) if len(m[group]) >= least])


def _near(spans: list[Span], others: list[tuple[int, int]], reach: int) -> list[bool]:
    """Which spans have one of the others within reach, by a sorted interval join."""
    if not others:
        return [False] * len(spans)
    bounds = np.array(sorted(others))
    furthest = np.maximum.accumulate(bounds[:, 1])
    before = np.searchsorted(bounds[:, 0], [s[1] + reach for s in spans], side="right")
    return [bool(n) and furthest[n - 1] >= s[0] - reach for s, n in zip(spans, before, strict=True)]


def weak_secrets(text: str, certain: list[Span]) -> list[Span]:
    """Candidates for secrets that aren't within certain ones, but for marks that close the text around them."""
    found = [(*m.span(), "secret") for pattern in WEAK_SECRETS for m in pattern.finditer(text)]
    if not found or not certain:
        return list(dict.fromkeys(found))
    taken = np.array(sorted(s[:2] for s in certain))
    furthest = np.maximum.accumulate(taken[:, 1])
    before = np.searchsorted(taken[:, 0], [s[1] for s in found])
    return list(dict.fromkeys(s for s, n in zip(found, before, strict=True)
                              if not n or text[max(int(furthest[n - 1]), s[0]):s[1]].strip(CLOSING)))


def linked_spans(text: str, certain: list[Span], weak: list[Span], reach: int = REACH) -> list[Span]:
    """Weak secrets with an identifier or endpoint within reach, and identifiers with a secret within reach."""
    if not weak and not certain:
        return []
    names = [(*m.span(), "identifier") for m in IDENTIFIERS.finditer(text)]
    places = [m.span() for m in ENDPOINTS.finditer(text)]
    accesses = [s[:2] for s in certain if s[2] == "access"]
    found = _near(weak, [s[:2] for s in names] + places + accesses, reach)
    linked = [s for s, near in zip(weak, found, strict=True) if near]
    secrets = [s[:2] for s in linked] + [s[:2] for s in certain if s[2] != "access"]
    return linked + [s for s, near in zip(names, _near(names, secrets, reach), strict=True) if near]


def all_spans(text: str, reach: int = REACH) -> tuple[list[Span], list[Span]]:
    """The certain secrets of a text, and all its spans in order."""
    certain = certain_spans(text)
    return certain, in_order(certain + linked_spans(text, certain, weak_secrets(text, certain), reach))


def masked_spans(text: str, reach: int = REACH) -> list[Span]:
    """All spans, and whole values where an assigned one seems to end at a mark such as ``!`` but goes on."""
    certain, spans = all_spans(text, reach)
    weak = weak_secrets(text, certain)
    goes_on = _near(weak, [s[:2] for s in certain if s[2] == "assign"], -1)
    return in_order(spans + [s for s, more in zip(weak, goes_on, strict=True) if more])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Find the secrets of every document.

    Returns doc_id, n_assign, n_access and n_hex (certain secrets by kind), base_sha256 (digest of their
    spans) and spans: every span as kind:start:end in code points, end exclusive, by start and then
    kind, comma-joined. The kinds ``secret`` and ``identifier`` are weak parts that were linked.
    Each row gives a row, repeated ones too; a null or empty text has no spans; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                certain, spans = all_spans(text or "", reach)
                kinds = [s[2] for s in certain]
                rows.append((*(kinds.count(k) for k in CERTAIN),
                             hashlib.sha256(_written(certain).encode()).hexdigest(), _written(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", reach: int = REACH) -> DataFrame:
    """The documents with every found span replaced by ``mask``; n_chars follows the new text.

    Overlapping and touching spans become one mask. All columns and rows stay; null texts stay null.
    """
    @F.pandas_udf("string")
    def masked(texts):
        def one(text):
            if text is None:
                return None
            parts, at = [], 0
            for start, end, _ in masked_spans(text, reach):
                if start > at or not at and not parts:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join(parts) + text[at:] if parts else text
        return texts.map(one)

    cleaned = docs.withColumn("text", masked("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
