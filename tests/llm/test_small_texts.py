"""The corpus operations on small tables with odd rows (all texts and secrets are made up for the tests)."""

import functools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wickline.llm import (
    fingerprints, language, mixing, near_duplicates, packing, quality, secrets, sharding, token_store, tokens, toxicity,
)

WORDS = "river stone Über café house green l'eau 123 don't (maybe) tree, cloud. night! 日本 walk".split()


def _texts(count=60, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 300))) for _ in range(count)]
    odd = [None, "", " ", "\n\n", "a", "x  y \n z\t", "\x00 a", "\x1cb c\x1f", "no break here", texts[0], texts[0]]
    return odd + texts + ["long " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


@functools.cache
def _tokenizer(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _plain_ids(name, text):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", "dropped"), ("byte_bpe_50k.json", "leading")])
def test_pieces_give_the_ids_of_the_whole_text(name, spaces):
    small = tokens.PieceEncoder(tokens.tokenizer_file(name), spaces, remembered_mb=0)
    rng = random.Random(6)
    signs = ["a", "Bc", "é", "'s", "'", "\n", "\n\n", " ", "  ", "\t", "\0", "#%", "1", "日", "\r\n", "\xa0", ".", "<|endoftext|>"]
    for text in _texts() + ["".join(rng.choices(signs, k=20)) for _ in range(2_000)]:
        assert np.frombuffer(small.encode([text])[0], "<u4").tolist() == _plain_ids(name, text)


def test_token_store_round_trip_and_single_tokens(spark, docs, scratch):
    path = os.path.join(scratch, "store")
    token_store.write_token_store(docs, path, tokens.tokenizer_file("word_bpe_49k.json"), "dropped", 1)
    start = 0
    for row in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = [*_plain_ids("word_bpe_49k.json", _texts()[row["doc_id"]]), 1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    wide = np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1] * 400, "<u4")
    levels = token_store.encode_levels(wide)
    assert (token_store.decode_levels(levels) == wide).all()
    assert [token_store.token_at(levels, i) for i in range(len(wide))] == wide.tolist()


def test_packing_is_gapless_and_keeps_every_token(docs):
    rows = packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"), "leading", 2, 64, 4).collect()
    whole, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] * 4 == len(whole.get(row["doc_id"], b""))
        whole[row["doc_id"]] = whole.get(row["doc_id"], b"") + row["ids"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for doc_id, ids in whole.items():
        assert np.frombuffer(ids, "<u4").tolist() == [*_plain_ids("byte_bpe_50k.json", _texts()[doc_id]), 2]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_trigrams_lose_no_match():
    made_up = ["Password: hunter22", "API-KEY=abcdef", "apikey = 'abcdefg'", "AKIA" + "A1" * 8, "f" * 24, "token=abc",
               "x" * 50, "", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20]
    found = secrets.Scanner().spans(made_up)
    for text, spans in zip(made_up, found):
        plain = [
            (rule.kind, m.start(), m.end()) for rule in secrets.RULES for m in re.finditer(rule.pattern, text, re.ASCII)
            if m.end(rule.group) - m.start(rule.group) >= rule.least
        ]
        assert sorted(spans) == sorted(plain)
    assert secrets.masked("a secret=abcdef b", found[0][:0] or [("assign", 2, 15)], "[{kind}]") == "a [assign] b"


def test_shards_are_even_and_keep_groups(spark):
    rows = spark.range(3_000).select(
        F.col("id").alias("row_id"), (F.col("id") % 97 + 17).alias("size"),
        F.when(F.col("id") % 3 == 0, "copied").otherwise(F.col("id").cast("string")).alias("group"),
    )
    found = sharding.assign_shards(rows, 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3_000 and len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert sharding.assign_shards(rows.limit(0), 8).count() == 0


def test_mixture_keeps_every_row_and_repeats_small_sources(spark):
    rows = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3_600, "big").when(F.col("id") < 3_999, "small").alias("source"),
        F.lit("one two three").alias("text"), F.lit(1).alias("repeats"),
    )
    counts = mixing.mix_sources(rows, max_repeats=3.0).groupBy("source").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_id").alias("distinct")
    ).collect()
    found = {row["source"]: (row["rows"], row["distinct"]) for row in counts}
    assert found["big"][1] == 3_600 and found["small"][1] == 399 and found[None][1] == 1
    assert 3_600 <= found["big"][0] < 3_600 * 1.6 and 399 < found["small"][0] < 399 * 3


def test_mixture_is_stored_in_its_order(spark):
    rows = spark.range(2_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 1_500, "big").otherwise("small").alias("source"), F.lit("one two").alias("text")
    )
    ordered = mixing.mix_sources(rows, max_repeats=2.0).orderBy("mix_block", "mix_order").collect()
    stored = corpus_pipeline.mix_sources(spark, rows, "").collect()
    assert [row["doc_id"] for row in stored] == [row["doc_id"] for row in ordered]


def test_quality_counts_match_a_plain_reading(docs):
    for row in quality.quality_ledger(docs).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 1_000 else {windows[0]: 2}
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


@pytest.mark.parametrize("block_sets", [2_000, 4])
def test_near_duplicates_match_all_pairs(spark, block_sets):
    rng = random.Random(8)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(120)] for _ in range(6)]
    texts = [None, "", "one two", "One  two", "one two three"]
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(table, block_sets=block_sets).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    if block_sets > 4:
        twice = table.unionByName(table.filter("doc_id > 3"))
        assert near_duplicates.keep_one_of_each(twice).count() == len(set(group))


def test_copies_of_a_set_do_not_pile_up(spark):
    # Made-up copies: without ids, with one id for all, and with ids of their own.
    text = "one two three four five six seven"
    rows = [(None, text)] * 300 + [(7, text)] * 300 + [(i, text) for i in range(300)] + [(900, "one two three four five six")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    wanted = near_duplicates._signed(table).groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    assert near_duplicates._sets(table, wanted).count() <= 2 * 2
    assert near_duplicates._sets(table.filter("doc_id is null"), wanted.withColumn("first_id", F.lit(None).cast("long"))).count() <= 2
    found = near_duplicates.near_duplicates(table).collect()
    assert len(found) == 901 and {row["component_id"] for row in found} == {0, 900}


def test_a_cell_holds_only_its_distinct_sets():
    copies = ((cell, key, bytes(100_000)) for cell in (1, 2) for key in [5] * 1_000 + [6])
    tracemalloc.start()
    cells = [[key for key, _ in sets] for sets in near_duplicates._distinct_sets(copies)]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cells == [[5, 6], [5, 6]] and most < 2_000_000


def test_fingerprints_show_where_a_text_was_edited():
    text = "".join(f"Sentence number {i} stands here. " for i in range(40))
    other = text.replace("number 17", "number seventeen")
    assert fingerprints.fingerprint(text) == fingerprints.fingerprint(str(text))
    assert 0.9 < fingerprints.likeness(*map(fingerprints.fingerprint, (text, other))) < 1
    (start, end), = fingerprints.edited_spans(other, fingerprints.fingerprint(text))
    assert "seventeen" in other[start:end] and end - start < 50
    for odd in _texts():
        assert "".join(fingerprints.paragraphs(odd or "")) == (odd or "")


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    words = {"aa": "kato miru sena tolo".split(), "bb": "brunx dwelk grosch stript".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, likelihoods = language.fit_likelihoods(table)
    tests = [(0, "kato sena miru kato tolo"), (1, "grosch dwelk brunx"), (2, None), (3, "12 !"), (4, rows[0][1] + " " + rows[1][1])]
    found = language.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), languages, likelihoods)
    found = {row["doc_id"]: row for row in found.collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["aa", "bb", "und", "und"]
    assert len(found[4]["lang_shares"]) == 2


def test_toxic_texts_score_higher(spark):
    rng = random.Random(2)
    plain = "table window garden summer letter winter".split()
    rows = []
    for i in range(400):
        text = rng.choices(plain, k=30)
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["zorgish", "zorgful"])  # invented insults
        rows.append((" ".join(text), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    clean = " ".join(rng.choices(plain, k=29))
    tests = spark.createDataFrame([(0, clean + " zorgish"), (1, clean + " letter"), (2, None)], "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(tests, labelled).collect()}
    assert scores[0] > 0.7 > 0.5 > scores[1] and 0 <= scores[2] < 0.7
    none = toxicity.score_toxicity(tests, labelled.limit(0)).collect()
    assert {row["score"] for row in none} == {0.5}
    # An invented insult and an invented harmless word, both only in texts that the final score is fitted on.
    rare = [(" ".join(rng.choices(plain, k=29)) + word, label) for word, label in ((" qwyxuk", 1), (" hubnod", 0)) for _ in range(40)]
    rare = spark.createDataFrame(rare, labelled.schema).filter("pmod(xxhash64(text), 4) = 0")
    tests = spark.createDataFrame([(0, clean + " qwyxuk"), (1, clean + " hubnod")], "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(tests, labelled.unionByName(rare)).collect()}
    assert scores[0] > scores[1] + 0.2


def test_letter_models_agree_with_a_plain_reading_and_models_of_any_size_score_alike(spark):
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(["ab", "abc", "bca", "cab", "Über", "x"], k=9)), i % 3 == 0) for i in range(40)]
    labelled = spark.createDataFrame([(t, int(y)) for t, y in rows] + [(None, 1), ("left out", None)], "text string, toxic int")
    counts = toxicity.class_counts(labelled)
    found = {row["gram"]: row["ratio"] for row in toxicity.log_ratios(counts).collect()}
    seen = {1: Counter(), 0: Counter()}
    for text, label in rows:
        for word in text.lower().split():
            padded = f"    {word} "
            seen[label].update(padded[i:i + 5] for i in range(len(word) + 1))
    grams = set(seen[0]) | set(seen[1])

    def shared(gram):
        """The chance of the last letter by how many different letters come before each sequence."""
        if not gram:
            return 1 / len({g[-1] for g in grams})
        longer = {g[-len(gram) - 1:] for g in grams}
        follow = [g for g in longer if g[1:-1] == gram[:-1]]
        before = sum(g[1:] == gram for g in follow)
        return (before - 0.75 + 0.75 * len({g[-1] for g in follow}) * shared(gram[1:])) / len(follow)

    def likely(gram, label):
        follow = {g: n for g, n in seen[label].items() if g[:-1] == gram[:-1]}
        if not follow:
            return shared(gram[1:])
        return (max(follow.get(gram, 0) - 0.75, 0) + 0.75 * len(follow) * shared(gram[1:])) / sum(follow.values())

    assert {gram for gram in found if len(gram) == 5} == grams
    for gram in grams:
        assert found[gram] == pytest.approx(math.log(likely(gram, 1) / likely(gram, 0)), abs=1e-9)
    texts = [t for t, _ in rows[:10]] + [None, "", "12 ...", "abz new", "x", "x x"]
    tests = spark.createDataFrame(list(enumerate(texts)) + [(None, "x")], "doc_id long, text string")
    held, joined = (
        sorted((r["doc_id"] or -1, r["score"]) for r in toxicity.score_toxicity(tests, labelled, broadcast_grams=most).collect())
        for most in (1_000, 0)
    )
    assert len(held) == len(joined) == 17
    for one, other in zip(held, joined):
        assert one == pytest.approx(other, abs=1e-9)


def test_quality_policy_leaves_clashing_columns_alone(spark):
    text = "These are twenty different words that " + " ".join(f"word{chr(97 + i)}" for i in range(20))
    rows = spark.createDataFrame([(1, text, 999, "x"), (2, "too short", 5, None), (3, None, 7, "y")],
                                 "doc_id long, text string, n_words int, failures string")
    assert [tuple(r) for r in quality.keep_passing(rows).collect()] == [(1, text, 999, "x")]


def test_fingerprint_roots_come_from_the_sections_and_long_lines_have_many_leaves():
    rng = random.Random(9)
    line = " ".join(rng.choices(WORDS, k=300)).replace(". ", " ")
    edited = line[:len(line) // 2] + line[:len(line) // 2]
    assert 0.4 < fingerprints.likeness(*map(fingerprints.fingerprint, (line, edited))) < 1
    assert "".join(fingerprints.paragraphs(line)) == line and len(fingerprints.paragraphs(line)) > 10
    sections, leaves = [], []
    for paragraph in fingerprints.paragraphs(line):
        leaves.append(fingerprints._digest(paragraph.encode()))
        if leaves[-1][-1] % 8 == 0:
            sections.append(fingerprints._digest(b"".join(leaves)))
            leaves = []
    if leaves:
        sections.append(fingerprints._digest(b"".join(leaves)))
    assert fingerprints.fingerprint(line).split("/")[0] == fingerprints._digest(b"".join(sections)).hex()


@pytest.mark.parametrize("target", [0.2, 0.6, 1.0])
def test_weights_meet_a_target_entropy_on_either_side_of_the_sources(spark, target):
    tokens = spark.createDataFrame([("a", 600), ("b", 300), (None, 100)], "source string, tokens long")
    rows = mixing.source_weights(tokens, None, target).collect()
    weights = np.array([r["weight"] for r in rows])
    assert -(weights * np.log(weights)).sum() == pytest.approx(target, abs=1e-5)
    assert min(r["repeats"] for r in rows) == pytest.approx(1)


@pytest.mark.parametrize("target", [0.2, 0.9])
def test_an_entropy_out_of_reach_is_an_error(spark, target):
    tokens = spark.createDataFrame([("a", 5), ("b", 5)], "source string, tokens long")
    with pytest.raises(Exception, match="no exponent gives these sources"):
        mixing.source_weights(tokens, None, target).collect()


@pytest.mark.parametrize("split", [True, False])
def test_groups_stay_together_unless_they_exceed_an_even_share(spark, split):
    rng = random.Random(5)
    rows = [(n, rng.randint(10, 60), f"g{rng.randint(0, 150)}", "x", "y") for n in range(900)]
    rows += [(1000 + n, 50, "large", "x", "y") for n in range(400)]
    given = spark.createDataFrame(rows, "row_id long, size long, group string, shard string, unit string")
    found = sharding.assign_shards(given, 8, split_large=split).collect()
    assert len(found) == len(rows) and {r["unit"] for r in found} == {"y"}
    shards = {}
    for row in found:
        shards.setdefault(row["group"], set()).add(row["shard"])
    assert (len(shards.pop("large")) > 1) == split
    assert all(len(places) == 1 for places in shards.values())


def test_signs_that_are_no_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    languages, table = language.fit_likelihoods(labelled)
    docs = spark.createDataFrame([(1, "½ ² ① Ⅷ"), (2, "the dog"), (3, None), (4, "")], "doc_id long, text string")
    found = language.identify_languages(docs, languages, table).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "und", 2: "en", 3: "und", 4: "und"}
