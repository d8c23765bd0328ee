"""Quality rules over texts, kept as a ledger of failure bits.

Every rule is evaluated once per text. The ledger stores the measurements and
one bit for each rule that failed, so policies can be applied, replaced and
compared later without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six white-space characters between words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"

#: Measurements that the ledger stores.
MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words",
)

#: Rules in the order of their bits; each is true for a text that fails. Only
#: add rules at the end, since stored ledgers refer to the bits.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "capitals": lambda: 2 * F.col("n_upper") > F.col("word_chars"),
    "long_words": lambda: F.col("word_chars") > 40 * F.col("n_words"),
}

#: Policies by version: a text is rejected if it fails one of the rules.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "long_words"),
}
CURRENT_POLICY = 2


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _SPACES)).otherwise(F.array().cast("array<string>"))


def _window_hashes(words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (width - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column, width: int) -> Column:
    """Words in windows whose hash occurs twice or more; each word counts once."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array(F.lit(None).cast("struct<h: bigint, i: int>"))
    after = F.concat(F.slice(placed, F.lit(2), F.size(hashes)), none)
    before = F.concat(none, placed)
    same = F.zip_with(
        F.zip_with(placed, after, lambda a, b: F.struct(a["h"].alias("h"), a["i"].alias("i"), a["h"].eqNullSafe(b["h"]).alias("same"))),
        before,
        lambda a, b: F.when(a["same"] | a["h"].eqNullSafe(b["h"]), a["i"]),
    )
    starts = F.array_sort(F.filter(same, lambda i: i.isNotNull()))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
        lambda seen, i: F.struct(
            (seen["words"] + F.least(F.lit(width), i - seen["last"])).alias("words"), i.alias("last")
        ),
        lambda seen: seen["words"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text; a null text measures as an empty one.

    Words are runs of characters other than ASCII white space. A line counts if
    it has a word, and is a duplicate if an earlier line equals it.
    ``n_repeat_words`` counts the words in eight-word windows that occur twice
    or more in the text. Columns of these names that are there are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_WORD))
    found = docs.drop(*MEASUREMENTS).withColumns({"_ledger_words": _words(whole), "_ledger_lines": lines})
    found = found.withColumn("_ledger_hashes", _window_hashes(F.col("_ledger_words"), 8))
    repeats = F.size(F.array_distinct("_ledger_hashes")) < F.size("_ledger_hashes")
    measured = {
        "n_words": F.size("_ledger_words"),
        "word_chars": F.length(F.array_join("_ledger_words", "")),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_upper": F.regexp_count(whole, F.lit(r"\p{Lu}")),
        "n_lines": F.size("_ledger_lines"),
        "n_dup_lines": F.size("_ledger_lines") - F.size(F.array_distinct("_ledger_lines")),
        # Few texts repeat a window, and only those are sorted.
        "n_repeat_words": F.when(repeats, _covered(F.col("_ledger_hashes"), 8)).otherwise(0),
    }
    row = F.struct(*[value.cast("long").alias(name) for name, value in measured.items()])
    # As the output of a generator, the measurements are taken once. Later filters
    # on them would otherwise be moved here with all of their expressions copied.
    return found.select("*", F.inline(F.array(row))).drop("_ledger_words", "_ledger_lines", "_ledger_hashes")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``: one bit for each rule that failed."""
    bits = F.lit(0).cast("long")
    for place, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(), F.lit(1 << place).cast("long")).otherwise(F.lit(0).cast("long")))
    return measure(docs, text).withColumn("failures", bits)


def policy_mask(version: int = CURRENT_POLICY) -> int:
    """The bits that a policy looks at."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def passes(version: int = CURRENT_POLICY) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def keep_passing(docs: DataFrame, version: int = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that fail no rule of the policy, with their columns as they were.

    Columns named like a measurement of the ledger stay untouched.
    """
    names = [f"_source_{place}" for place in range(len(docs.columns))]
    ledger = quality_ledger(docs.toDF(*names), names[docs.columns.index(text)])
    return ledger.filter(passes(version)).select(*names).toDF(*docs.columns)


def ablations(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: how many texts it rejects, and how many only it rejects.

    The ledger is first counted by its failure bits, so this reads one column.
    """
    mask = F.lit(policy_mask(version)).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[version]
    ])
    each = patterns.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )
