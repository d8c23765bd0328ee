"""Toxicity scores from two Kneser-Ney language models, one per class.

The models read words letter by letter. Each class has its own counts of
five-letter sequences, and both fall back on the same shorter ones, so a
sequence that neither class knows well speaks for neither. What is left of the
log-likelihood ratio comes from expressions that one class prefers.

A text is judged by the ratio per word, over the whole text and over its few
most toxic words. The first alone would let a long text hide an insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import stage
from .batches import slices

#: Letters of a sequence in the class models.
ORDER = 5
DISCOUNT = 0.75
#: Labelled texts, on average, that the final score is fitted on.
CALIBRATION_TEXTS = 20_000
#: The most toxic words that count apart from the whole text.
WORST_WORDS = (1, 2, 4)
REMEMBERED_WORDS = 1_000_000
#: The most letter sequences whose ratios each worker holds, at about 150 bytes each.
BROADCAST_GRAMS = 500_000

_NOT_LETTERS = r"[^\p{L}]+"
_WORDS = re.compile(r"[^\W\d_]+")


def _sequences(word: str) -> Column:
    """The letter sequences that end with each letter of a word and with the space after it."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), word, F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substr(padded, i, F.lit(ORDER)))


def class_counts(docs: DataFrame, toxic: str = "toxic", text: str = "text") -> DataFrame:
    """Counts of letter sequences in toxic and ordinary texts: ``gram``, ``toxic``, ``ordinary``.

    Counted over all given rows: first whole words, then the sequences in each distinct word.
    """
    words = docs.select(F.col(toxic).alias("label"), F.explode(F.split(F.lower(text), _NOT_LETTERS)).alias("word"))
    counts = words.filter((F.length("word") > 0) & F.col("label").isNotNull()).groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).alias("ordinary"),
    )
    return (
        counts.select(F.explode(_sequences("word")).alias("gram"), "toxic", "ordinary")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def _context(gram: str = "gram") -> Column:
    """A letter sequence without its last letter."""
    return F.substr(gram, F.lit(1), F.length(gram) - 1)


def _shorter(gram: str = "gram") -> Column:
    """A letter sequence without its first letter."""
    return F.substr(gram, F.lit(2))


def _shared_backoff(grams: DataFrame) -> DataFrame:
    """Kneser-Ney probabilities of the last letter of each shorter sequence, from both classes together.

    A shorter sequence (``shorter``, ``shared``) counts once for each different letter before it.
    """
    levels = [grams.select("gram")]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(_shorter().alias("gram")).agg(F.count(F.lit(1)).alias("before")))
    lower = levels[-1].agg(F.lit("").alias("shorter"), (1 / F.count(F.lit(1))).alias("shared"))
    # No window is larger than the alphabet.
    same_context = Window.partitionBy(_context())
    for level in reversed(levels[1:]):
        level = level.select(
            "gram", "before", F.sum("before").over(same_context).alias("total"),
            F.count(F.lit(1)).over(same_context).alias("kinds"), _shorter().alias("shorter"),
        )
        likely = (F.col("before") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("shared")) / F.col("total")
        lower = level.join(lower, "shorter").select(F.col("gram").alias("shorter"), likely.alias("shared"))
    return lower


def log_ratios(counts: DataFrame) -> DataFrame:
    """For each known sequence the log of its last letter's probability in toxic over ordinary texts.

    ``counts`` is that of :func:`class_counts`, and the result has ``gram`` and
    ``ratio``. For a context (one letter shorter) the ratio is that of a letter
    that was never seen after it.
    """
    sides = ("toxic", "ordinary")
    same_context = Window.partitionBy(_context())
    seen = counts.select(
        "gram", *sides, _shorter().alias("shorter"),
        *(F.sum(side).over(same_context).alias(f"{side}_total") for side in sides),
        *(F.sum((F.col(side) > 0).cast("int")).over(same_context).alias(f"{side}_kinds") for side in sides),
    )

    def spare(side: str) -> Column:
        """What the discounts leave for the shared probabilities; all of it where the class knows nothing."""
        total = F.col(f"{side}_total")
        return F.when(total == 0, 1.0).otherwise(F.try_divide(DISCOUNT * F.col(f"{side}_kinds"), total))

    def likely(side: str) -> Column:
        own = F.try_divide(F.greatest(F.col(side) - DISCOUNT, F.lit(0.0)), F.col(f"{side}_total"))
        return F.coalesce(own, F.lit(0.0)) + spare(side) * F.col("shared")

    known = seen.join(_shared_backoff(counts), "shorter").select("gram", F.log(likely("toxic") / likely("ordinary")).alias("ratio"))
    unseen = seen.select(_context().alias("gram"), F.log(spare("toxic") / spare("ordinary")).alias("ratio")).distinct()
    return known.unionByName(unseen)


class WordRatios(dict):
    """Log-likelihood ratios of words, worked out when first asked for."""

    def __init__(self, ratios: dict[str, float]):
        self._ratios = ratios

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        get, padded = self._ratios.get, " " * (ORDER - 1) + word + " "
        found = 0.0
        for start in range(len(word) + 1):
            ratio = get(padded[start:start + ORDER])
            found += get(padded[start:start + ORDER - 1], 0.0) if ratio is None else ratio
        self[word] = found
        return found


def text_features(words: list[str], ratios: WordRatios) -> list[float]:
    """The ratio per word over the whole text and over its most toxic words; zeros without words."""
    if not words:
        return [0.0] * (1 + len(WORST_WORDS))
    values = np.fromiter(map(ratios.__getitem__, words), "f8", len(words))
    most = max(WORST_WORDS)
    top = np.sort(np.partition(values, -most)[-most:] if len(values) > most else values)[::-1]
    return [float(values.mean()), *(float(top[:k].sum() / k) for k in WORST_WORDS)]


def _words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def _features(docs: DataFrame, ratios: DataFrame, text: str, broadcast_grams: int) -> DataFrame:
    """Replace ``text`` by ``_features``, with a model that was stored."""
    if ratios.count() > broadcast_grams:
        return _joined_features(docs, ratios, text)
    model = docs.sparkSession.sparkContext.broadcast({gram: ratio for gram, ratio in ratios.toLocalIterator()})
    names = [name for name in docs.columns if name != text]

    def read(batches) -> Iterator:
        import pyarrow as pa

        known = WordRatios(model.value)
        for batch in slices(batches):
            found = [text_features(_words(t), known) for t in batch[text].to_pylist()]
            column = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), column], names=[*names, "_features"])

    kinds = [(n, docs.schema[n].dataType.simpleString()) for n in names] + [("_features", "array<double>")]
    return docs.select(*names, text).mapInArrow(read, ", ".join(f"`{n}` {kind}" for n, kind in kinds))


def _joined_features(docs: DataFrame, ratios: DataFrame, text: str) -> DataFrame:
    """The same features for a model of any size: each distinct word is looked up once, by joins."""
    docs = stage(docs.withColumn("_text_row", F.monotonically_increasing_id()), "numbered-texts")

    def count(batches) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches):
            rows = [
                (row, word, times) for row, t in zip(batch["_text_row"].to_pylist(), batch[text].to_pylist())
                for word, times in Counter(_words(t)).items()
            ]
            kinds = {"_text_row": pa.int64(), "word": pa.string(), "times": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds)
            )

    used = stage(docs.select("_text_row", text).mapInArrow(count, "_text_row long, word string, times long"), "text-words")
    grams = used.select("word").distinct().select("word", F.explode(_sequences("word")).alias("gram"))
    contexts = ratios.select(F.col("gram").alias("context"), F.col("ratio").alias("unseen"))
    values = (
        grams.join(ratios, "gram", "left").withColumn("context", _context()).join(contexts, "context", "left")
        .groupBy("word").agg(F.sum(F.coalesce("ratio", "unseen", F.lit(0.0))).alias("value"))
    )
    most = max(WORST_WORDS)
    # A text's list holds no more than the words that stand in it.
    repeated = F.expr(f"array_repeat(value, cast(least(times, {most}) as int))")
    found = used.join(values, "word").groupBy("_text_row").agg(
        (F.sum(F.col("value") * F.col("times")) / F.sum("times")).alias("mean"),
        F.slice(F.sort_array(F.flatten(F.collect_list(repeated)), asc=False), 1, most).alias("worst"),
    )
    top = [F.aggregate(F.slice("worst", 1, k), F.lit(0.0), lambda a, b: a + b) / k for k in WORST_WORDS]
    found = found.select("_text_row", F.array("mean", *top).alias("_features"))
    none = F.array(*[F.lit(0.0)] * (1 + len(WORST_WORDS)))
    joined = docs.drop(text).join(found, "_text_row", "left").drop("_text_row")
    return joined.withColumn("_features", F.coalesce("_features", none))


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic score of features; the last weight is the constant."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull to zero."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = probability(features, weights)
        gradient = x.T @ (p - labels) + ridge * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, text: str = "text", calibration_texts: int = CALIBRATION_TEXTS,
    broadcast_grams: int = BROADCAST_GRAMS,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for toxic) in place of ``text``.

    ``labelled`` has ``text`` and ``toxic`` (0, 1 or null, which is left out).
    Models of three quarters of them are tried on the others, of which at most
    about ``calibration_texts`` drawn at random fit the final score. The models
    that score ``docs`` then count all labelled texts. Every whole text is
    scored, and null or empty ones get the score of a text without evidence.
    Without any labels all scores are 0.5.

    Models of up to ``broadcast_grams`` letter sequences go to each worker;
    larger ones are joined with the words, with the same result.
    """
    known = labelled.filter(F.col("toxic").isNotNull())
    # Copies of a text fall on the same side.
    calibrate = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    held = known.filter(calibrate)
    counts = stage(class_counts(known.filter(~calibrate)), "letter-counts")
    share = calibration_texts / max(1, held.select("toxic").count())
    chosen = held.select("text", "toxic")
    if share < 1:
        chosen = chosen.filter(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = _features(chosen, stage(log_ratios(counts), "letter-ratios"), "text", broadcast_grams).collect()
    if rows:
        weights = fit_weights(np.array([r["_features"] for r in rows]), np.array([float(r["toxic"] == 1) for r in rows]))
    else:
        weights = np.zeros(2 + len(WORST_WORDS))
    # Counts add up, so the texts counted before are not read again.
    counts = counts.unionByName(class_counts(held)).groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    ratios = stage(log_ratios(stage(counts, "letter-counts")), "letter-ratios")
    scored = _features(docs.drop("score", "_features"), ratios, text, broadcast_grams)
    evidence = sum((F.col("_features")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), evidence))))
    return scored.withColumn("score", score).drop("_features")
