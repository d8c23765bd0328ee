"""Alignment of two tokenizations against a plain one, byte by byte (all texts are made up for the tests)."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from wickline.llm import alignment
from wickline.llm.tokens import tokenizer_file

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORDS = "river stonework Über café houses l'eau 12345 don't (maybe) unbelievably, cloud. night! 日本語 ☃ 🙂 \n \t x  y".split(" ")


def _texts():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(40)]
    return [None, "", " ", "a", "<s> <|endoftext|> </s>", "▁ low line", "tab\tand\r\n", texts[0], *texts, "far away " * 9_000]


@pytest.fixture(scope="module")
def sides():
    return alignment.ByteTokens(tokenizer_file(FIRST)), alignment.PieceTokens(tokenizer_file(SECOND))


def _plain(sides, text):
    """Groups and linked pairs of a text, from the tokens that each of its bytes lies in."""
    if not text:
        return [], []
    ids = [side.encode(text).tolist() for side in sides]
    if any(b"".join(side.bytes[i] for i in found) != (" " + text).encode() for side, found in zip(sides, ids)):
        return [], []
    owners = [[n for n, i in enumerate(found) for _ in side.bytes[i]] for side, found in zip(sides, ids)]
    links = sorted(set(zip(*owners)))
    groups, a, b = [], [], []
    for at, (i, j) in enumerate(zip(*owners)):
        a, b = a + [i] * (i not in a[-1:]), b + [j] * (j not in b[-1:])
        if all(at + 1 == len(o) or o[at + 1] != o[at] for o in owners):
            groups.append((a, b))
            a, b = [], []
    written = [tuple(",".join(str(found[n]) for n in part) for part, found in zip(group, ids)) for group in groups]
    return ["|".join(g) for g in written], [(ids[0][i], ids[1][j]) for i, j in links]


def test_token_bytes_and_ids(sides):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(FIRST))
    plain.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file(SECOND))
    for text in filter(None, _texts()):
        assert sides[0].encode(text).tolist() == plain.encode(" " + text, add_special_tokens=False).ids
        assert b"".join(sides[0].bytes[i] for i in sides[0].encode(text)) == (" " + text).encode()
        assert sides[1].encode(text).tolist() == pieces.encode(text)


def test_long_texts_are_encoded_in_parts(sides, monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=3_000))
    whole = sides[1].encode(text).tolist()
    monkeypatch.setattr(alignment, "_PART_CHARACTERS", 40)
    assert sides[1].encode(text).tolist() == whole


@pytest.mark.parametrize("stretch", [1, 5, 4_096])
def test_lockstep_equals_one_text_at_a_time(monkeypatch, stretch):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    rng = np.random.default_rng(2)
    ends = []
    for size in (1, 2, 30, 500, 3):
        inner = np.arange(1, size)
        ends.append(tuple(np.append(inner[rng.random(len(inner)) < 0.5], size) for _ in range(2)))
    i, j, cuts = alignment.merge_lockstep(ends)
    expected, first_a, first_b = [], 0, 0
    for a, b in ends:
        x = y = 0
        while x < len(a):
            expected.append((first_a + x, first_b + y, a[x] == b[y]))
            x, y = x + (a[x] <= b[y]), y + (b[y] <= a[x])
        first_a, first_b = first_a + len(a), first_b + len(b)
    assert list(zip(i.tolist(), j.tolist(), cuts.tolist())) == expected


@pytest.mark.parametrize("memory", [0, 60])
@pytest.mark.parametrize("apart", [True, False])
def test_words_are_aligned_as_in_whole_texts(sides, monkeypatch, memory, apart):
    monkeypatch.setattr(alignment, "REMEMBERED_MB", memory)
    monkeypatch.setattr(alignment, "_LONGEST_WORD", 9)
    aligner = alignment.Aligner(tokenizer_file(FIRST), tokenizer_file(SECOND))
    assert aligner._b.splits_words
    aligner._b.splits_words = apart
    odd = ["\n", "\nriver", " \nriver", "  \n river\n\nriver  ", "river \t river\n", "a\0b \0b b", "low ▁ line", "river\u3000 \u0308x\x1c y"]
    for texts in (odd, _texts(), odd[::-1], [None]):
        for text, found in zip(texts, aligner.align(texts), strict=True):
            groups, links = _plain(sides, text)
            assert found[2:5] == (len(groups), len(links), ";".join(groups))
            pairs = Counter(a * sides[1].size + b for a, b in links)
            assert dict(zip(found[5].tolist(), found[6].tolist())) == pairs


def test_known_words_are_not_encoded_again(monkeypatch):
    encoded = []
    encode = alignment.PieceTokens.encode
    monkeypatch.setattr(alignment.PieceTokens, "encode", lambda side, text: encoded.append(text) or encode(side, text))
    aligner = alignment.Aligner(tokenizer_file(FIRST), tokenizer_file(SECOND))
    for _ in range(3):
        aligner.align(["a river runs by the river\nby night", "the night runs by"])
    assert sorted(" ".join(encoded).split()) == ["a", "by", "by", "night", "river", "runs", "the"]


@pytest.mark.parametrize("common", [1, 300, 200_000])
def test_corpus_counts_equal_plain_ones(spark, sides, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    texts = _texts()
    rows = spark.createDataFrame([(n, t, -1) for n, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = alignment.align_corpus(rows.repartition(3), tokenizer_file(FIRST), tokenizer_file(SECOND), digest=True)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    plain = [_plain(sides, text) for text in texts]
    counts = Counter(pair for _, links in plain for pair in links)
    most = Counter()
    for (_, second), count in counts.items():
        most[second] = max(most[second], count)
    for row in found.collect():
        groups, links = plain[row["doc_id"]]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        sizes = [len(side.encode(texts[row["doc_id"]])) if groups else 0 for side in sides]
        assert tuple(row)[1:] == (
            *sizes, len(groups), len(links), digest,
            sum(counts[pair] == most[pair[1]] for pair in links), sum(counts[pair] for pair in links),
        )
    assert alignment.align_corpus(rows.limit(0), tokenizer_file(FIRST), tokenizer_file(SECOND)).collect() == []
