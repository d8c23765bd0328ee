"""Fingerprints of texts as hash trees over paragraphs and sections.

The leaves are digests of paragraphs, a section has the digest of its leaves,
and the root the digest of its sections. Equal roots mean equal texts, since the
tree is built from whole digests. Where roots differ, equal sections are skipped
whole, and differing leaves show where a text was edited.

A fingerprint is a string: the root, then the beginning of each section's digest
with those of its leaves, as ``root/section:leaf.leaf.leaf/section:leaf``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import slices

#: A paragraph is a line, or in a longer line each sentence with the space after it.
_PARAGRAPH = re.compile(r"[^\n]*?(?:\. |\n|$)")
_DIGEST_BYTES = 16
#: Bytes of a leaf's and a section's digest that a fingerprint shows.
_LEAF_SHOWN, _SECTION_SHOWN = 6, 4
#: Characters from which on a paragraph is cut further, on average after so many more.
LONG_PARAGRAPH, CUT_EVERY = 128, 64


def _cut(paragraph: str) -> list[str]:
    """A long paragraph in pieces that end after certain four characters, so that an edit moves no border but those in it."""
    codes = np.frombuffer(paragraph.encode("utf-32-le", "surrogatepass"), "<u4")
    mixed = ((codes[:-3] * np.uint32(31) + codes[1:-2]) * np.uint32(31) + codes[2:-1]) * np.uint32(31) + codes[3:]
    ends = np.flatnonzero((mixed * np.uint32(2654435761)) >> np.uint32(16) & np.uint32(CUT_EVERY - 1) == 0) + 4
    borders = [0, *ends[ends < len(paragraph)].tolist(), len(paragraph)]
    return [paragraph[a:b] for a, b in zip(borders[:-1], borders[1:])]


def paragraphs(text: str) -> list[str]:
    """The paragraphs of a text, long ones in pieces; joined, they are the text."""
    if "\0" in text:
        found = _PARAGRAPH.findall(text)
    else:
        found = text.replace(". ", ". \0").replace("\n", "\n\0").split("\0")
    return [piece for p in found if p for piece in (_cut(p) if len(p) > LONG_PARAGRAPH else (p,))]


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=_DIGEST_BYTES).digest()


def fingerprint(text: str) -> str:
    """The text's hash tree. An empty text has a root and no sections.

    A section ends after a leaf whose digest is divisible by eight, so an
    edit changes the borders near it and no others.
    """
    shown, sections, leaves = [], [], []

    def close() -> None:
        if leaves:
            sections.append(_digest(b"".join(leaves)))
            joined = ".".join([leaf[:_LEAF_SHOWN].hex() for leaf in leaves])
            shown.append(f"{sections[-1][:_SECTION_SHOWN].hex()}:{joined}")
            leaves.clear()

    for paragraph in paragraphs(text):
        leaves.append(_digest(paragraph.encode("utf-8", "surrogatepass")))
        if not leaves[-1][-1] & 7:
            close()
    close()
    return "/".join([_digest(b"".join(sections)).hex(), *shown])


def leaves(tree: str) -> list[str]:
    """The leaf digests of a fingerprint, in order."""
    return [leaf for section in tree.split("/")[1:] for leaf in section.split(":")[1].split(".")]


def likeness(one: str, other: str) -> float:
    """The share of leaves that two fingerprints have in common, from 0 to 1; 1 for equal roots only."""
    if one == other:
        return 1.0
    a, b = one.split("/"), other.split("/")
    if a[0] == b[0]:
        return 1.0
    total = sum(tree.count(".") + tree.count(":") for tree in (one, other))
    if not total:
        return 0.0
    # Equal sections count with all their leaves; only the others are looked into.
    mine, theirs = Counter(a[1:]), Counter(b[1:])
    equal = mine & theirs
    common = sum((section.count(".") + 1) * n for section, n in equal.items())
    rest = [Counter(leaf for s in (c - equal).elements() for leaf in s.split(":")[1].split(".")) for c in (mine, theirs)]
    common += sum((rest[0] & rest[1]).values())
    return min(2 * common / total, 1 - 1 / (total + 1))


def edited_spans(text: str, other: str) -> list[tuple[int, int]]:
    """Where ``text`` holds paragraphs that ``other`` (a fingerprint) lacks: start and end in code points."""
    known, spans, at = Counter(leaves(other)), [], 0
    for paragraph, leaf in zip(paragraphs(text), leaves(fingerprint(text))):
        end = at + len(paragraph)
        if known[leaf]:
            known[leaf] -= 1
        elif spans and spans[-1][1] == at:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((at, end))
        at = end
    return spans


def compare_texts(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``docs`` with fingerprints in place of the whole texts in ``text`` and ``others``.

    For each other text a column ``near_<name>`` has the likeness of its
    fingerprint to that of ``text``. A null text counts as an empty one.
    Columns of these names that are there are replaced.
    """
    near = {name: f"near_{name}" for name in others}
    docs = docs.drop(*near.values())

    def compare(batches) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches):
            trees = {
                name: [fingerprint(content or "") for content in batch[name].to_pylist()] for name in (text, *others)
            }
            columns = [pa.array(trees[n], pa.string()) if n in trees else batch[n] for n in batch.schema.names]
            columns += [pa.array(map(likeness, trees[text], trees[n]), pa.float64()) for n in others]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *near.values()])

    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.DoubleType()) for n in near.values())])
    return docs.mapInArrow(compare, schema)
