"""The languages of a text, as proportions of a mixture.

Each language has a likelihood for every three-letter sequence, learned from
labelled texts. Expectation-maximisation finds the proportions in which the
languages explain a text's sequences best. A language stays in the mixture only
if the text's likelihood falls by more than a penalty without it, so a stray
name does not add a language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices

#: Labelled texts of each language, on average, that the likelihoods are learned from.
TEXTS_PER_LANGUAGE = 20_000
#: Three-letter sequences are counted by a hash of so many bits.
SLOT_BITS = 16
ROUNDS = 12
#: Sequences next to each other overlap, so each counts as a part of an observation.
OBSERVATION = 1 / 3

UNKNOWN = "und"


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's three-letter sequences, and how often each occurs.

    Signs, digits and white space all count as one kind of border.
    """
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    letters = np.where((letters >= 97) & ((letters < 123) | (letters >= 0xAA)), letters, np.uint32(1))
    padded = np.concatenate(([np.uint32(1)], letters, [np.uint32(1)])).astype(np.uint32)
    mixed = padded[:-2] * np.uint32(2654435761) ^ padded[1:-1] * np.uint32(2246822519) ^ padded[2:] * np.uint32(3266489917)
    slots = (mixed * np.uint32(668265263)) >> np.uint32(32 - SLOT_BITS)
    counts = np.bincount(slots)
    found = np.flatnonzero(counts)
    return found, counts[found]


def fit_likelihoods(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages, and for each slot its likelihood in every one of them.

    Rows without text or language are left out. Of a language with more texts
    than ``texts_per_language``, a random part of about that many is read.
    """
    known = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((1 << SLOT_BITS, 0))
    chosen = F.lit(False)
    for name, count in sizes.items():
        part = int(min(1.0, texts_per_language / count) * 1_000_000)
        chosen = chosen | ((F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part))

    def count_slots(batches) -> Iterator:
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for name, content in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found, counts = sequences(content)
                totals.setdefault(name, np.zeros(1 << SLOT_BITS, "i8"))[found] += counts
        for name, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * len(found), pa.string()),
                "slot": pa.array(found, pa.int32()), "count": pa.array(counts[found], pa.int64()),
            })

    counted = known.filter(chosen).mapInArrow(count_slots, "lang string, slot int, count long")
    languages = sorted(sizes)
    table = np.full((1 << SLOT_BITS, len(languages)), 0.5)
    for row in counted.groupBy("lang", "slot").agg(F.sum("count").alias("count")).toLocalIterator():
        table[row["slot"], languages.index(row["lang"])] += row["count"]
    return languages, table / table.sum(axis=0)


def _mix(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """The proportions that explain the sequences best, and the log-likelihood then."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(ROUNDS):
        joint = likelihoods * shares
        total = joint.sum(axis=1)
        shares = (counts / total) @ joint
        shares /= shares.sum()
    return shares, float(counts @ np.log(likelihoods @ shares))


def proportions(text: str, table: np.ndarray) -> np.ndarray:
    """Each language's share of a text; zero for those that the penalty leaves out."""
    found, counts = sequences(text)
    likelihoods, counts = table[found], counts * OBSERVATION
    kept = np.arange(table.shape[1])
    shares, fit = _mix(likelihoods, counts)
    # Each language costs half the logarithm of the number of observations.
    penalty = 0.5 * np.log(max(counts.sum(), 2.0))
    while len(kept) > 1:
        weakest = int(np.argmin(shares))
        without = np.delete(likelihoods, weakest, axis=1)
        if len(kept) == 2:
            fewer, poorer = np.ones(1), float(counts @ np.log(without[:, 0]))
        else:
            fewer, poorer = _mix(without, counts)
        if fit - poorer > penalty:
            break
        kept, likelihoods, shares, fit = np.delete(kept, weakest), without, fewer, poorer
    result = np.zeros(table.shape[1])
    result[kept] = shares
    return result


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_shares`` in place of ``text``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``lang_shares`` has all languages of the text. A null text, or one
    without a letter, is ``und`` with score 0 and no languages, and so is every
    text if no language was learned. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_shares")
    names = [name for name in docs.columns if name != text]
    model = docs.sparkSession.sparkContext.broadcast((languages, table.astype("f4")))

    def identify(batches) -> Iterator:
        import pyarrow as pa

        known, likelihoods = model.value
        share = pa.map_(pa.string(), pa.float64())
        for batch in slices(batches):
            best, scores, mixtures = [], [], []
            for content in batch[text].to_pylist():
                if not known or not content or not any(map(str.isalpha, content)):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    mixtures.append([])
                    continue
                shares = proportions(content, likelihoods)
                top = int(np.argmax(shares))
                best.append(known[top])
                scores.append(min(1.0, float(shares[top])))
                mixtures.append([(known[i], float(shares[i])) for i in np.flatnonzero(shares)])
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(best), pa.array(scores), pa.array(mixtures, share)],
                names=[*names, "lang_pred", "score", "lang_shares"],
            )

    kinds = [f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names]
    return docs.select(*names, text).mapInArrow(
        identify, ", ".join([*kinds, "lang_pred string", "score double", "lang_shares map<string, double>"])
    )
