"""Alignment of two tokenizations of the same texts.

Both tokenizers cut a text's bytes into tokens. Wherever a token of each ends at
the same byte, the text falls into groups: the least stretches that both cut out
whole. Tokens whose bytes overlap are linked. From the links of all texts follows
which token of one tokenizer stands for which of the other, for instance to carry
embeddings or labels over.

All texts of a batch are merged in lockstep. A state vector holds each text's
place in both lists of tokens. A step links the two tokens at each place and moves
past the one that ends first, or past both, which closes a group. Texts that are
through leave the vector.

No token of either side goes on from a word into the white space behind it, so a group
never does. Texts repeat most of their words. A worker therefore remembers how words
were aligned, and of each text merges only the words that are new to it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.workspace import stage
from .batches import slices

#: Characters and texts that are aligned together.
BATCH_CHARACTERS, BATCH_TEXTS = 700_000, 1_024
#: Memory in MB for the aligned words that a worker learns before it forgets those not met since it last
#: forgot some. Up to twice as much is held, as older words stay until then.
REMEMBERED_MB = 60
#: About what a remembered word takes: so many bytes, and more for each of its characters. Longer ones are not kept.
_WORD_BYTES, _CHARACTER_BYTES, _LONGEST_WORD = 330, 6, 200
#: Tokens after which a long text goes on in a new place of the state vector.
STRETCH = 256
#: Pairs seen more often than once in so many links go to every executor, and there are no more of them than that.
COMMON_PAIRS = 200_000

#: Long texts are encoded in parts; no token goes over a single space from one word into the next.
_PART_CHARACTERS = 500_000
_WORD_START = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
#: Where white space starts behind a word, and white space that is more than one space or line feed.
_WORD_END = re.compile(r"(?<=[^\s▁])(?=[ \n])")
_WIDE_SPACE = re.compile(r"[\s▁][ \n]")
#: Marks of a link: it is the first one of its token of either side, or the last one of its group.
_NEW_A, _NEW_B, _CUT = 1 << 60, 1 << 61, 1 << 62


def _parts(text: str) -> Iterator[str]:
    """A long text in parts, without the spaces between them."""
    start = 0
    while len(text) - start > _PART_CHARACTERS:
        border = _WORD_START.search(text, start + _PART_CHARACTERS)
        if border is None:
            break
        yield text[start:border.start()]
        start = border.end()
    yield text[start:] if start else text


class ByteTokens:
    """The first tokenizer: byte-level BPE from a file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._model = Tokenizer.from_file(path)
        self._model.encode_special_tokens = True
        vocabulary = self._model.get_vocab(with_added_tokens=True)
        # Printable Latin letters stand for their own bytes, and letters beyond them for the other bytes in order.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        letters = {letter: ord(letter) for letter in alphabet if ord(letter) < 256}
        others = sorted(set(range(256)) - set(letters.values()))
        letters.update(zip((letter for letter in alphabet if letter not in letters), others))
        self.size = max(vocabulary.values()) + 1
        self.bytes = [b""] * self.size
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(letters[letter] for letter in token if letter in letters)

    def encode(self, text: str) -> np.ndarray:
        encode = self._model.encode_batch_fast
        return np.concatenate([
            np.array(encode([" " + part], add_special_tokens=False)[0].ids, np.int64) for part in _parts(text)
        ])


class PieceTokens:
    """The second tokenizer: a ``sentencepiece`` model, which puts a space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self._model.id_to_piece, range(self.size)))
        ]
        # Words are encoded alike in all texts if no token goes on behind them. Only a BPE's scores are ranks; other
        # models weigh whole texts.
        self.splits_words = not any(re.search(rb"\S[ \n]", token) for token in self.bytes) and all(
            self._model.get_score(number).is_integer() for number in range(self.size)
        )

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.array(self._model.encode(part, num_threads=1), np.int64) for part in _parts(text)])


def _stretches(a: np.ndarray, b: np.ndarray, first_a: int, first_b: int) -> Iterator[tuple[int, int, int]]:
    """Where to start merging the ends ``a`` and ``b`` of a text's tokens, and the last token of each start.

    A long text is cut where both have an end, so that no text keeps the others' steps waiting for long.
    """
    at, other = 0, 0
    for near in range(STRETCH, len(a) - STRETCH, STRETCH):
        some = a[near:near + min(64, STRETCH)]
        places = np.minimum(np.searchsorted(b, some), len(b) - 1)
        shared = np.flatnonzero(b[places] == some)
        if len(shared):
            cut = near + int(shared[0]) + 1
            yield first_a + at, first_b + other, first_a + cut
            at, other = cut, int(places[shared[0]]) + 1
    yield first_a + at, first_b + other, first_a + len(a)


def merge_lockstep(ends: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of several texts, from the byte ends of both lists of tokens of each text.

    Returns the linked tokens of either side, numbered through all texts, and for each link whether a group ends there.
    """
    all_a = np.concatenate([a for a, _ in ends])
    all_b = np.concatenate([b for _, b in ends])
    starts, first_a, first_b = [], 0, 0
    for a, b in ends:
        starts += _stretches(a, b, first_a, first_b)
        first_a, first_b = first_a + len(a), first_b + len(b)
    i, j, last = np.array(starts, np.int64).T
    # A link's place in the order of its text is the sum of its tokens' numbers.
    linked = np.full(len(all_a) + len(all_b), -1, np.int64)
    cuts = np.zeros(len(linked), bool)
    while len(i):
        linked[i + j] = i
        a, b = all_a[i], all_b[j]
        cuts[i + j] = a == b
        i, j = i + (a <= b), j + (b <= a)
        going = i < last
        if not going.all():
            i, j, last = i[going], j[going], last[going]
    places = np.flatnonzero(linked >= 0)
    i = linked[places]
    return i, places - i, cuts[places]


def _words(text: str) -> list[str]:
    """A text's words, each with the white space before it. A single space is left out, also that before the text."""
    if not _WIDE_SPACE.search(" " + text[:1]) and not _WIDE_SPACE.search(text):
        return text.replace("\n", " \n").split(" ")
    words = _WORD_END.split(" " + text)
    return [word[1:] if word[0] == " " and word[1:2] not in (" ", "\n") else word for word in words]


def _spaced(word: str) -> str:
    """A word of :func:`_words` as it stands in the text."""
    return word if word[:1] in (" ", "\n") else " " + word


def _memory(words: Collection[str]) -> int:
    """About how many bytes it takes to remember the words."""
    return _WORD_BYTES * len(words) + _CHARACTER_BYTES * sum(len(word) for word in words if len(word) <= _LONGEST_WORD)


class Aligner:
    """Aligns texts of a batch; made once in each worker, and remembers words between batches."""

    def __init__(self, first: str, second: str):
        self._a, self._b = ByteTokens(first), PieceTokens(second)
        self._lengths = [np.array([len(token) for token in side.bytes]) for side in (self._a, self._b)]
        # Every token as text, with a comma or, at the end of its group, the sign that follows there.
        self._written = [f"{n}{sign}" for side, end in ((self._a, "|"), (self._b, ";")) for n in range(side.size) for sign in (",", end)]
        # Groups as text and links of each word.
        self._known: dict[str, tuple[str, bytes]] = {}
        self._older: dict[str, tuple[str, bytes]] = {}
        self._room = REMEMBERED_MB << 20

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        whole = (" " + text).encode("utf-8", "surrogatepass")
        found = []
        for side in (self._a, self._b):
            ids = side.encode(text)
            if b"".join(map(side.bytes.__getitem__, ids.tolist())) != whole:
                return None
            found.append(ids)
        return found[0], found[1]

    def _merge(self, tokens: list[tuple[np.ndarray, np.ndarray]], borders: np.ndarray) -> Iterator[tuple[str, bytes]]:
        """Groups and links of each word, from the tokens of texts and the bytes at which words end, through all texts."""
        ends = [tuple(np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, pair)) for pair in tokens]
        i, j, cuts = merge_lockstep(ends)
        a, b = (np.concatenate([pair[side] for pair in tokens]) for side in (0, 1))
        # Groups are written with the first side's tokens before the second's.
        group = np.concatenate([[0], np.cumsum(cuts)[:-1]])
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[i[cuts]] = last_b[j[cuts]] = True
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        group_a[i], group_b[j] = group, group
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.concatenate([[0], ends_b])[group_a]] = 2 * a + last_a
        written[np.arange(len(b)) + ends_a[group_b]] = 2 * (self._a.size + b) + last_b
        signs = list(map(self._written.__getitem__, written.tolist()))
        links = a[i] * self._b.size + b[j] + cuts * _CUT
        links += np.diff(i, prepend=-1).astype(bool) * _NEW_A + np.diff(j, prepend=-1).astype(bool) * _NEW_B
        last = [np.searchsorted(np.cumsum(lengths[ids]), borders) + 1 for lengths, ids in zip(self._lengths, (a, b))]
        start_sign = start_link = 0
        for sign, link in zip((last[0] + last[1]).tolist(), np.searchsorted(i, last[0]).tolist()):
            yield "".join(signs[start_sign:sign])[:-1], links[start_link:link].tobytes()
            start_sign, start_link = sign, link

    def _learn(self, texts: list[list[str] | None]) -> list[str]:
        """Make all words of the texts known, and return those too long to be remembered.

        A text that one of the tokenizers changes becomes None in the list.
        """
        if self._room < 0:
            self._older, self._known, self._room = self._known, {}, REMEMBERED_MB << 20
        known, older = self._known, self._older
        new, tokens, sizes = set(), [], []
        for n, words in enumerate(texts):
            unmet = set(words or ()).difference(known).difference(new)
            met = unmet & older.keys()
            known.update((word, older[word]) for word in met)
            self._room -= _memory(met)
            unmet -= met
            if not unmet:
                continue
            # White space at the end of a text is its last word, and stays at the end. Words after line feeds come late,
            # since both tokenizers put a space before the first word.
            unmet = [*sorted(unmet.difference(words[-1:]), reverse=True), *unmet.intersection(words[-1:])]
            spaced = list(map(_spaced, unmet))
            if spaced[0][0] != " ":
                unmet.insert(0, "a")
                spaced.insert(0, " a")
            pair = self._tokens("".join(spaced)[1:])
            if pair is None:
                texts[n] = None
                continue
            new.update(unmet)
            tokens.append(pair)
            sizes += [(word, len(whole.encode("utf-8", "surrogatepass"))) for word, whole in zip(unmet, spaced)]
        if tokens:
            words, lengths = zip(*sizes)
            known.update(zip(words, self._merge(tokens, np.cumsum(lengths))))
            self._room -= _memory(new)
        return [word for word in new if len(word) > _LONGEST_WORD]

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text the number of tokens on either side, of groups and of links, the groups, and linked pairs.

        Pairs are numbers, ``first id * size of the second vocabulary + second id``, with how often each is linked.
        """
        split = _words if self._b.splits_words else lambda text: [text if text[0] not in " \n" else " " + text]
        words = [split(text) if text else None for text in texts]
        long = self._learn(words)
        groups, linked = [], []
        for some in words:
            written, links = zip(*map(self._known.__getitem__, some)) if some else ((), ())
            groups.append(";".join(written))
            linked.append(b"".join(links))
        for word in long:
            del self._known[word]
        n_links = np.array([len(links) // 8 for links in linked])
        links = np.frombuffer(b"".join(linked), np.int64)
        # Links of all texts are counted at once, apart by the number of the text.
        text = np.repeat(np.arange(len(texts)), n_links)
        marked = [np.bincount(text[links & mark != 0], minlength=len(texts)).tolist() for mark in (_NEW_A, _NEW_B, _CUT)]
        sizes = self._a.size * self._b.size
        pairs, times = np.unique(text * sizes + (links & (_NEW_A - 1)), return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(texts) + 1) * sizes).tolist()
        pairs %= sizes
        own = [slice(*borders) for borders in zip(first, first[1:])]
        return list(zip(*marked, n_links.tolist(), groups, (pairs[part] for part in own), (times[part] for part in own)))


def _batches(batches) -> Iterator[tuple]:
    """Tables of rows with about as many characters as are aligned together, and their texts."""
    import pyarrow as pa

    rows, texts, characters = [], [], 0
    for row in slices(batches, 1):
        text = row["text"][0].as_py()
        if texts and (len(texts) == BATCH_TEXTS or characters + len(text or "") > BATCH_CHARACTERS):
            yield pa.Table.from_batches(rows), texts
            rows, texts, characters = [], [], 0
        rows.append(row)
        texts.append(text)
        characters += len(text or "")
    if texts:
        yield pa.Table.from_batches(rows), texts


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


#: What :func:`align_texts` adds to each row.
_ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def align_texts(docs: DataFrame, first: str, second: str, digest: bool = False) -> DataFrame:
    """``docs`` with ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times`` in place of ``text``.

    ``first`` is the file of a byte-level BPE, ``second`` that of a ``sentencepiece`` model. ``groups`` is written as
    ``a1,a2|b1;a3|b2,b3`` with the ids of either side, or with ``digest`` as the sha256 of that. ``pairs`` are linked
    ids, as first id times the size of the second vocabulary plus second id, each with how often it is linked. A text
    that is null, empty, or changed by one of the tokenizers has no tokens: its numbers are 0 and the rest is empty.
    Columns of these names that are there are replaced.
    """
    added = T.StructType.fromDDL(_ALIGNMENT)
    docs = docs.drop(*added.names)
    kept = [field for field in docs.schema.fields if field.name != "text"]
    names = [field.name for field in kept]

    def align(batches) -> Iterator:
        import pyarrow as pa

        if (first, second) not in _ALIGNERS:
            _ALIGNERS[first, second] = Aligner(first, second)
        for rows, texts in _batches(batches):
            *numbers, groups, pairs, times = zip(*_ALIGNERS[first, second].align(texts))
            if digest:
                groups = [sha256(text.encode()).hexdigest() if text else "" for text in groups]
            found = [
                *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups, pa.string()),
                *(pa.array(lists, pa.list_(pa.int64())) for lists in (pairs, times)),
            ]
            yield from pa.table([*map(rows.column, names), *found], names=[*names, *added.names]).combine_chunks().to_batches()

    return docs.mapInArrow(align, T.StructType([*kept, *added.fields]))


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``pair``, ``count``, and ``best``.

    ``best`` is true where no id of the first tokenizer is linked with the pair's second id more often.
    """
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).toDF("pair", "times")
    counts = stage(links.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    second = F.col("pair") % second_size
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return counts.withColumn("second", second).join(most, "second").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")
    )


def align_corpus(docs: DataFrame, first: str, second: str, digest: bool = False) -> DataFrame:
    """``docs`` without ``text``, with each text's alignment and how well its links agree with all others.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` (see :func:`align_texts`), ``n_best`` (links that are
    the most frequent ones of their second id, in all texts) and ``count_sum`` (the sum of its links' frequencies).
    Columns of these names that are there are replaced. Repeated rows are counted as often as they stand there.
    """
    from sentencepiece import SentencePieceProcessor

    aligned = align_texts(docs.drop("n_best", "count_sum"), first, second, digest)
    aligned = stage(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    size = SentencePieceProcessor(model_file=second).get_piece_size()
    counts = stage(pair_counts(aligned, size), "pair-ranks")
    total = aligned.agg(F.sum("n_links")).first()[0] or 0
    common = F.col("count") * COMMON_PAIRS > total
    links = aligned.select("_row", F.inline(F.arrays_zip("pairs", "times"))).toDF("_row", "pair", "times")

    def sums(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        return rows.join(pairs, "pair").groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("count") * F.col("times")).alias("count_sum"),
        )

    # The few pairs that make up most links are looked up in place. Only the others are shuffled, and none of them is hot.
    frequent = F.broadcast(counts.filter(common))
    rare = links.join(frequent.select("pair"), "pair", "left_anti")
    found = sums(frequent, links).unionByName(sums(counts.filter(~common), rare)).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    texts = aligned.drop("pairs", "times").join(found, "_row", "left").drop("_row")
    return texts.withColumns({n: F.coalesce(n, F.lit(0)).cast("long") for n in ("n_best", "count_sum")})
