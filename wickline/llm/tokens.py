"""Token ids of whole texts, with each distinct piece between spaces encoded once.

A tokenizer never merges across the borders used here, so the ids of a text
are the ids of its pieces in a row. Texts repeat most of their pieces, and a
worker that remembers them encodes a corpus several times faster than one that
hands every text whole to the library.
"""

from __future__ import annotations

import os
import re

#: Memory in MB for the pieces that a worker learns before it forgets those not met since it last
#: forgot some. Up to twice as much is held, as older pieces stay until then.
REMEMBERED_MB = 130
#: About what a remembered piece takes: so many bytes, and more for each of its characters.
_PIECE_BYTES, _CHARACTER_BYTES = 170, 3

# A space or line feed before a letter, digit or sign always starts a new piece.
# The range leaves out every kind of white space.
_LEADING_SPACE = re.compile(" (?=[!-~¡-ᙿ])|(?=\n[!-~¡-ᙿ])")
_OTHER_SPACE = re.compile("[ \n](?![!-~¡-ᙿ])")

# A word of Western European letters, the mark or line feed before it, and the
# signs after it. Tokenizers split all three, and byte-level alphabets are fixed.
_PLAIN_WORD = re.compile("([\0\n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-`{-~]*)")
_ACCENTED = [chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)]


class PieceEncoder:
    """Encode texts to ids, as bytes of little-endian unsigned 32-bit integers.

    The tokenizer must be a byte-level BPE. ``spaces`` says what it does with
    white space:

    - ``"dropped"``: letters become lower case, and white space only separates words;
    - ``"leading"``: a word and the one space before it are split off together.

    Special tokens written out in a text count as ordinary text.
    """

    def __init__(self, path: str, spaces: str, remembered_mb: int = REMEMBERED_MB):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        if spaces not in ("dropped", "leading"):
            raise ValueError(f"spaces must be 'dropped' or 'leading', not {spaces!r}")
        self._leading = spaces == "leading"
        self._room = self._memory = remembered_mb << 20
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        # The same model for words that are already in the byte-level alphabet, one space between them.
        self._words = Tokenizer(self._whole.model)
        self._words.normalizer = normalizers.Sequence([])
        self._words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {ord(c): alphabet.pre_tokenize_str(c)[0][0] for c in _ACCENTED}
        self._space = alphabet.pre_tokenize_str(" ")[0][0] if self._leading else ""

    def _pieces(self, text: str) -> list[str]:
        if self._leading:
            if _OTHER_SPACE.search(text):
                pieces = _LEADING_SPACE.split(text)
            else:
                pieces = text.replace("\n", " \n").split(" ")
            # No space stands before the first piece; the mark keeps it apart from the same word after one.
            pieces[0] = "\0" + pieces[0]
            return pieces
        return text.replace("\n", " ").split(" ")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words of plain letters, many in one call; no space stands before a marked word."""
        import numpy as np

        found: list[bytes] = []
        for start in range(0, len(words), 64):
            some = words[start:start + 64]
            joined = " " + " ".join(some)
            if not joined.isascii():
                joined = joined.translate(self._letters)
            joined = joined.replace(" ", " " + self._space).replace(self._space + "\0", "")
            encoding = self._words.encode(joined, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            ends = np.searchsorted(np.array(encoding.word_ids), np.arange(len(some) + 1)) * 4
            found += [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return found

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        import numpy as np

        return [np.array(e.ids, "<u4").tobytes() for e in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that are new to this worker; words apart from the signs around them."""
        known, fold = self._ids, not self._leading
        stems, joined, other = {}, [], []
        for piece in pieces:
            plain = _PLAIN_WORD.fullmatch(piece)
            if plain is None or fold and plain[1]:
                other.append(piece)
                continue
            before, stem, after = plain.groups()
            if fold:
                stem = stem.lower()
            elif before:
                stem = "\0" + stem
            if stem not in known:
                stems[stem] = None
            if stem != piece:
                joined.append((piece, before.strip("\0"), stem, after))
        known.update(zip(stems, self._encode_words(list(stems))))
        signs = list({sign for _, before, _, after in joined for sign in (before, after)})
        around = dict(zip(signs, self._encode_whole(signs)))
        for piece, before, stem, after in joined:
            known[piece] = around[before] + known[stem] + around[after]
        if other:
            texts = [p[1:] if p[:1] == "\0" else p if p[:1] == "\n" else " " + p for p in other] if self._leading else other
            known.update(zip(other, self._encode_whole(texts)))

    def _recall(self, pieces: set[str]) -> None:
        """Make sure that all of the pieces are known, and forget old ones if they take too much memory."""
        needed = _PIECE_BYTES * len(pieces) + _CHARACTER_BYTES * sum(map(len, pieces))
        if needed > self._room:
            self._older, self._ids, self._room = self._ids, {}, self._memory
        self._room -= needed
        older = self._older
        met = pieces & older.keys()
        self._ids.update((piece, older[piece]) for piece in met)
        self._learn(pieces - met)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        found = []
        for text in texts:
            pieces = self._pieces(text) if text else []
            ids = list(map(self._ids.get, pieces))
            if None in ids:
                self._recall({piece for piece, got in zip(pieces, ids) if got is None})
                known = self._ids
                ids = [known[piece] if got is None else got for piece, got in zip(pieces, ids)]
            found.append(b"".join(ids))
        return found


_ENCODERS: dict[tuple[str, str, int], PieceEncoder] = {}


def encoder(path: str, spaces: str, remembered_mb: int = REMEMBERED_MB) -> PieceEncoder:
    """This worker's encoder for a tokenizer file; it keeps its memory between tasks."""
    key = (path, spaces, remembered_mb)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(path, spaces, remembered_mb)
    return _ENCODERS[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
