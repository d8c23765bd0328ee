"""Groups of texts whose word shingles overlap, joined by Jaccard similarity.

Equal shingle sets are joined first, so a text that was copied a million times
is compared once. The other sets go into families: sets with a common key of
min-hashes, directly or through others. A pair at the threshold has no common
key with a chance below one in a billion, and a closer pair less often still.
Within a family a signature tree finds the similar pairs, and every pair it
leaves is compared token by token.

Families can grow without bound, tasks must not. A large family is cut into
blocks that share one set. What these leave apart from the family's main group
is compared with all its blocks in a second step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.detection import broadcast_if_bounded
from ..plans.workspace import stage
from .batches import slices
from .components import connected_components
from .shingles import mixed, shingle_sets
from .signature_tree import Groups, link_similar

#: Keys of a set and min-hashes in each: 0.8 alike, two sets miss each other with (1 - 0.8^4)^40.
KEYS, HASHES = 40, 4
#: The most sets, and about the most tokens, that are compared in one place.
BLOCK_SETS, BLOCK_TOKENS = 2_000, 2_000_000
#: The most ids that are broadcast to drop copies: 16 MB of them.
BROADCAST_IDS = 2_000_000
#: Bits of the table that says which texts' sets are needed. It has a fixed size.
FILTER_BITS = 1 << 26
#: The most keys of sent sets that a task remembers, to send copies once.
REMEMBERED_SETS = 500_000

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 63, (KEYS * HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def family_keys(tokens: np.ndarray) -> np.ndarray:
    """The keys under which a set meets those like it."""
    least = np.full(KEYS * HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), 2048):
        np.minimum(least, (tokens[None, at:at + 2048] * _FACTORS).min(axis=1), out=least)
    joined = (least.reshape(KEYS, HASHES) * _PLACES).sum(axis=1, dtype=np.uint64)
    return mixed(joined + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def _set_key(tokens: np.ndarray) -> int | None:
    if not len(tokens):
        return None
    return int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signed(docs: DataFrame) -> DataFrame:
    """A row per text: the size of its shingle set, a key for the set, and its family keys."""

    def sign(batches) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches):
            sets = shingle_sets(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([_set_key(s) for s in sets], pa.int64()),
                "keys": pa.array([family_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key long, keys array<long>")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``set_key``, ``first_id``) with the tokens of each set, read from the texts again.

    A bitmap of fixed size tells each task which of its texts to send. Texts
    that pass it by chance are dropped by the join, unless they are copies of a
    wanted set. A task sends a set once, so of copies, rows with a repeated id
    and rows without one there are about as many left as tasks.
    """
    bit = F.col("set_key").bitwiseXOR(F.coalesce("first_id", F.lit(0))).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 32, "<u4")
    # Read from a stored table, it comes in a few parts instead of one job for each shuffle partition.
    for row in stage(words, "needed-sets").toLocalIterator():
        table[row["word"]] = row["bits"]
    needed = docs.sparkSession.sparkContext.broadcast(table)

    def send(batches) -> Iterator:
        import pyarrow as pa

        sent = set()
        for batch in slices(batches):
            rows = []
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"].to_pylist())):
                key = _set_key(tokens)
                if key is not None and key not in sent:
                    place = (key ^ (doc_id or 0)) & (FILTER_BITS - 1)
                    if needed.value[place >> 5] >> (place & 31) & 1:
                        if len(sent) >= REMEMBERED_SETS:
                            sent.clear()
                        sent.add(key)
                        rows.append((key, tokens.tobytes()))
            yield pa.RecordBatch.from_pydict({
                "set_key": pa.array([key for key, _ in rows], pa.int64()),
                "tokens": pa.array([tokens for _, tokens in rows], pa.binary()),
            })

    return wanted.join(docs.mapInArrow(send, "set_key long, tokens binary"), "set_key")


def _distinct_sets(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """The sets of each cell, from rows of cell, set key and whatever belongs to the set, sorted by cell.

    Copies of a set are dropped as they come, so no more than the distinct sets of one cell are held.
    """
    at, held = None, {}
    for where, key, *rest in rows:
        if where != at:
            if held:
                yield [(key, *values) for key, values in held.items()]
            at, held = where, {}
        held.setdefault(key, rest)
    if held:
        yield [(key, *values) for key, values in held.items()]


def _links(cells: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each cell (``family``, ``block``, ``other_block``)."""
    cell = ["family", "block", "other_block"]

    def link(batches) -> Iterator:
        import pyarrow as pa

        def found(rows: list[tuple]) -> pa.RecordBatch:
            sets = [np.frombuffer(tokens, np.uint64) for _, tokens, _, _ in rows]
            links = link_similar(sets, percent, [group for *_, group, _ in rows], [first for *_, first in rows])
            groups = Groups(len(rows))
            for a, b in links:
                groups.join(a, b)
            # Every linked set is linked to the least of its group here, which leaves no long paths to follow.
            pairs = []
            for group in groups.linked():
                keys = sorted(rows[place][0] for place in group)
                pairs += [(key, keys[0]) for key in keys[1:]]
            return pa.RecordBatch.from_pydict({
                "one": pa.array([a for a, _ in pairs], pa.int64()), "other": pa.array([b for _, b in pairs], pa.int64()),
            })

        def read() -> Iterator[tuple]:
            for batch in slices(batches):
                columns = [batch[name].to_pylist() for name in (*cell, "set_key", "tokens", "group", "first")]
                for *where, key, tokens, group, first in zip(*columns):
                    yield where, key, tokens, group, first

        for rows in _distinct_sets(read()):
            if len(rows) > 1:
                yield found(rows)

    return (
        cells.select(*cell, "set_key", "tokens", "group", "first")
        .repartition(*cell).sortWithinPartitions(*cell)
        .mapInArrow(link, "one long, other long")
    )


def _family_links(docs: DataFrame, members: DataFrame, percent: int, block_sets: int, block_tokens: int) -> DataFrame:
    """Links between similar sets of each family; they connect all that similar pairs connect."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n_shingles") / block_tokens)).cast("int")
    sizes = members.groupBy("family").agg(blocks.alias("blocks"))
    members = stage(members.join(sizes, "family"), "families")
    own_block = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    # The set that gives a family its name stands in each of its blocks.
    in_blocks = F.explode(F.when(F.col("set_key") == F.col("family"), every_block).otherwise(F.array(own_block)))
    within = _sets(docs, members).select(
        "family", in_blocks.alias("block"), F.lit(0).alias("other_block"), "set_key", "tokens",
        F.col("set_key").alias("group"), F.lit(True).alias("first"),
    )
    links = stage(_links(within, percent), "near-links")
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links)
    large = large.join(groups, large["set_key"] == groups["node"], "left").withColumn(
        "group", F.coalesce("component", "set_key")
    ).drop("node", "component")
    counts = large.groupBy("family", "group").count()
    main = counts.groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    apart = F.col("group") != F.col("main")
    large = stage(large.join(main, "family").withColumn("first", apart), "large-families")
    rest = large.filter("first").groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("rests"))
    sets = _sets(docs, large.join(rest, "family"))
    own_rest = F.pmod(F.xxhash64("set_key", F.lit(1)), "rests").cast("int")
    every_rest = F.sequence(F.lit(0), F.col("rests") - 1)
    named = ["family", "set_key", "tokens", "group"]
    # Each block of sets that stand apart meets every block of the family.
    apart_rows = sets.filter("first").select(*named, "first", own_rest.alias("block"), F.explode(every_block).alias("other_block"))
    all_rows = sets.select(*named, "first", own_block.alias("other_block"), F.explode(every_rest).alias("block"))
    return links.unionByName(_links(apart_rows.unionByName(all_rows), percent))


def near_duplicates(
    docs: DataFrame, percent: int = 80, block_sets: int = BLOCK_SETS, block_tokens: int = BLOCK_TOKENS,
    text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """Each text's group of near duplicates: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of ``percent`` or more (80 at least, which the families are made
    for). ``component_id`` is the smallest ``doc_id`` that links lead to. A
    text without words, or null, has no shingles and only itself. Repeated rows
    stay, and are linked like any copies.
    """
    if percent < 80:
        raise ValueError("texts less than 80 percent alike may not meet in a family")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stage(_signed(docs), "signed-texts")
    distinct = stage(
        signed.filter(F.col("set_key").isNotNull()).groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
        ), "shingle-sets",
    )
    keyed = distinct.select("set_key", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_key").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = keyed.join(shared, "key").filter("set_key <> head").select("set_key", "head").distinct()
    families = connected_components(met).select(F.col("node").alias("set_key"), F.col("component").alias("family"))
    members = families.join(distinct.select("set_key", "first_id", "n_shingles"), "set_key")
    groups = connected_components(_family_links(docs, members, percent, block_sets, block_tokens)).select(
        F.col("node").alias("set_key"), "component"
    )
    firsts = distinct.select("set_key", "first_id")
    least = groups.join(firsts, "set_key").groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = groups.join(least, "component").select("set_key", "linked_id")
    named = firsts.join(linked, "set_key", "left").select("set_key", F.coalesce("linked_id", "first_id").alias("named_id"))
    return signed.drop("keys").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("named_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``doc_id``.

    Rows without words stay. Where ids are missing or repeated, rows are told
    apart by numbers of their own, and any one row of a group may stay.
    """
    ids = docs.groupBy(doc_id).count()
    if not ids.filter(F.col(doc_id).isNull() | (F.col("count") > 1)).isEmpty():
        numbered = stage(docs.withColumn("_row_number", F.monotonically_increasing_id()), "numbered-texts")
        return keep_one_of_each(numbered, percent, text, "_row_number").drop("_row_number")
    groups = stage(near_duplicates(docs, percent, text=text, doc_id=doc_id), "near-duplicates")
    others = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(doc_id))
    # A short list goes to the texts; only with a long one are the texts shuffled.
    return docs.join(broadcast_if_bounded(others, BROADCAST_IDS), doc_id, "left_anti").select(docs.columns)
