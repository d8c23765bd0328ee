"""Secrets in texts: which rules match where, and texts with them masked.

Texts are indexed by trigram in slices, each within its task, so no text moves.
Only trigrams that a rule needs are indexed. A rule runs on the texts that its
trigrams leave over; a rule without such trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import slices
from .trigrams import TrigramIndex, trigram_query, trigrams


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assigned passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials that common services issue in a form of their own.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + SERVICE_RULES

SPANS = "array<struct<kind: string, start: int, end: int>>"


class Scanner:
    """Finds the spans of some rules in slices of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self._wanted = set().union(*(trigrams(query) for _, _, query in self._rules))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Each text's spans as (kind, start, end), by start and then in the order of the rules."""
        index = TrigramIndex(texts, self._wanted)
        found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(self._rules):
            left = index.candidates(query)
            while left:
                at = (left & -left).bit_length() - 1
                left &= left - 1
                for match in pattern.finditer(texts[at]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[at].append((match.start(), order, rule.kind, match.end()))
        return [[(kind, start, end) for start, _, kind, end in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans`` in place of ``text``: kind, start and end (exclusive) in code points.

    A null or empty text has no spans. Spans of different rules may overlap.
    A column of that name that is there already is replaced.
    """
    docs = docs.drop("secret_spans")
    others = [field for field in docs.schema.fields if field.name != text]
    schema = T.StructType([*others, T.StructField("secret_spans", T._parse_datatype_string(SPANS))])
    scanner = _scanner(rules, text, "secret_spans", None)
    return docs.mapInArrow(scanner, schema)


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", mask: str = "[{kind}]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Overlapping spans become one mask, which names the kind that starts first.
    """
    return docs.mapInArrow(_scanner(rules, text, text, mask), docs.schema)


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with each run of overlapping spans replaced by one mask."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += (text[at:start], mask.format(kind=kind))
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scanner(rules: tuple[Rule, ...], text: str, target: str, mask: str | None) -> Callable:
    """A function over Arrow batches that puts spans, or the text with ``mask``, into ``target``."""

    def scan(batches) -> Iterator:
        import pyarrow as pa

        scanner = Scanner(rules)
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in slices(batches):
            texts = batch[text].to_pylist()
            spans = scanner.spans([t or "" for t in texts])
            if mask is None:
                rows = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans]
                column = pa.array(rows, pa.list_(span))
            else:
                column = pa.array([masked(t, s, mask) if s else t for t, s in zip(texts, spans)], pa.string())
            names = [n for n in batch.schema.names if n != text]
            places = names + [target] if target != text else batch.schema.names
            yield pa.RecordBatch.from_arrays([column if n == target else batch[n] for n in places], names=places)

    return scan
