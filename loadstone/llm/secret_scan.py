"""Find and redact credentials.

All rules are compiled into a single automaton that scans each byte once to find where matches start. A rule's own
regex runs only at those positions, to extract the end of the match and the secret. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.llm.arrays import strings_to_buffers
from loadstone.llm.automaton import Automaton
from loadstone.llm.tasks import unique_column_name, map_texts

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, secret_start: long, secret_end: long>>"


class Rule(NamedTuple):
    """An ASCII regex ``pattern`` whose capture ``group`` is the secret, which must be at least ``min_length`` bytes."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to secret-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# PEM header lines that precede an encrypted key.
_CIPHER_HEADERS = r"(?:(?:Proc-Type|DEK-Info): [A-Z0-9,-]+\s+)*"
# Published formats of common tokens, PEM private keys, and passwords embedded in URLs.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]+", min_length=32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
    Rule(
        "private_key",
        rf"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*{_CIPHER_HEADERS}([A-Za-z0-9+/=\r\n]+)",
        1,
        32,
    ),
    Rule("url_password", r"://[A-Za-z0-9_.%-]+:([A-Za-z0-9_.%+!$-]+)@", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


class Span(NamedTuple):
    """Code point offsets of a match and of the secret within it. End offsets are exclusive."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


class Scanner:
    """Scans texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern.encode("ascii")) for rule in rules]
        self._automaton = Automaton(self._patterns)

    def _matches(
        self, data: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the text index, rule index and four byte offsets of each rule's leftmost, non-overlapping matches."""
        for rule_idx, starts in enumerate(
            self._automaton.match_starts(data, text_offsets)
        ):
            rule = self._rules[rule_idx]
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            i = 0
            while i < len(starts):
                text_start, text_end = text_offsets[
                    text_indices[i] : text_indices[i] + 2
                ]
                match = self._patterns[rule_idx].match(
                    memoryview(data)[text_start:text_end], starts[i] - text_start
                )
                if match and match.end(rule.group) - match.start(rule.group) >= max(
                    rule.min_length, 1
                ):
                    yield text_indices[i], rule_idx, *match.span(), *match.span(
                        rule.group
                    )
                i = (
                    np.searchsorted(starts, text_start + match.end())
                    if match
                    else i + 1
                )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, sorted by start offset and then by rule order."""
        data, text_offsets = strings_to_buffers(texts)
        matches = np.array(
            list(self._matches(data.tobytes(), text_offsets)), np.int64
        ).reshape(-1, 6)
        matches = matches[np.lexsort((matches[:, 1], matches[:, 2]))]
        continuations = np.flatnonzero(data >> 6 == 0b10)
        text_starts = text_offsets[matches[:, :1]]
        matches[:, 2:] -= np.searchsorted(
            continuations, text_starts + matches[:, 2:]
        ) - np.searchsorted(continuations, text_starts)
        spans = [[] for _ in range(len(texts))]
        for text_idx, rule_idx, *span_offsets in matches.tolist():
            spans[text_idx].append(Span(self._rules[rule_idx].kind, *span_offsets))
        return spans


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``spans`` array of ``Span`` structs found in each document's full text.

    Spans from the same rule never overlap, but spans from different rules may. A match that is too short is discarded
    but still consumes its input. Null and empty texts have no spans. Each input row produces exactly one output row,
    regardless of its id.
    """
    scanner = Scanner(rules)
    return map_texts(
        docs, lambda texts: [scanner.scan(texts)], SPANS_SCHEMA, keep, slice_bytes=2**21
    )


def _replace(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.secret_end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in ``text`` with ``marker``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner = Scanner(rules)
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> list:
        texts_with_spans = zip(texts, scanner.scan(texts))
        return [
            [
                _replace(text.as_py(), spans, marker) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    scanned = map_texts(
        docs, redact_batch, f"{redacted_col} string", docs.columns, slice_bytes=2**21
    )
    return scanned.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )
