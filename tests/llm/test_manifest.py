"""The hash tree of a dataset against a plain construction (all texts are made up for the tests)."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wickline.llm import manifest

SCHEMA = "doc_id long, source string, text string, root int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _plain_tree(leaves):
    """The root of a list of digests, and for each leaf the siblings of its path from below."""
    proofs, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf] += [nodes[other] for other in run if other != own]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [0, 1, 2, 6])
def test_every_proof_equals_the_plain_tree(spark, block_levels):
    sizes = {None: 5, "": 1, "a": 83, "Z": 28, "é": 9, "b": 3, "\U0001f600": 10}
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            rows.append((doc_id % 1009, source, None if doc_id % 5 == 0 else f"line {doc_id}\n" * (doc_id % 3), 1))
    rows += [(4, "a", "the same", 1), (4, "a", "the same", 1), (None, "a", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    docs = docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = manifest.build_manifest(docs, "source", "doc_id", block_levels=block_levels)
    assert found.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    found = found.withColumns({
        "folded": manifest.fold(F.col("leaf"), F.col("proof")), "digest": manifest.proof_digest(F.col("proof")),
    }).collect()
    expected, subroots = [], []
    ordered = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    for source in ordered:
        own = sorted(((r[0] is not None, r[0] or 0, _leaf(r)) for r in rows if r[1] == source))
        subroot, proofs = _plain_tree([leaf for *_, leaf in own])
        subroots.append(subroot)
        expected.append([(source, leaf, subroot, proof) for (*_, leaf), proof in zip(own, proofs)])
    root, above = _plain_tree(subroots)
    expected = [(s, leaf, sub, root, _hash(*proof, *up), root) for group, up in zip(expected, above) for s, leaf, sub, proof in group]
    got = [(r["source"], r["leaf"], r["subroot"], r["root"], r["digest"], r["folded"]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "a", "x")], "doc_id long, source string, text string, leaf string")
    row = manifest.build_manifest(one, "source", "doc_id").first()
    assert (row["subroot"], row["root"], row["proof"]) == ("x", "x", [])
    assert manifest.build_manifest(one.limit(0), "source", "doc_id").collect() == []
