"""BPE encoding and decoding of whole texts by a prefix-sharing walk over their distinct words.

The merge result of a word's prefix is fixed by one *last token* per prefix: the token that ends
there and does not merge with the last token before it. Words are visited in sorted order, which is
the depth-first order of their trie; the states of a shared prefix stay on the path and are
computed once. A word's ids are read backwards along its path.

Works for byte-level BPE files of the tokenizers library, with or without an end-of-word suffix.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.text import arrow_bytes, held

#: A size of the caches of encoded pieces and words that a Python worker keeps between batches.
CACHED_WORDS = 200_000
_NEVER = 1 << 60

#: The split pattern of lower-casing word tokenizers, and the same for text below U+0250, where
#: letters and numbers can be listed and normalisation only lower-cases.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS, _NUMBERS = "a-zA-Z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PLAIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
#: Pieces left to the library: control characters, other white space, and possible added tokens.
PLAIN_ODD = re.compile("[\x00-\x20\x7f-\xa0\xad]|<\\|")
#: Punctuation that such tokenizers part from the letters before it, all of it together.
AFTER_WORDS = b".,;:!?"


def byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_NAMES = byte_names()


class PrefixEncoder:
    """Encodes pre-tokenised words with the merges of a BPE model."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = "") -> None:
        self.suffix = suffix
        ends = {t.removesuffix(suffix): i for t, i in vocab.items() if suffix and t.endswith(suffix)}
        inner = {t: i for t, i in vocab.items() if not (suffix and t.endswith(suffix))}
        #: For tokens inside and at the end of a word: ids, and the longest token by last characters.
        self.tables = [(tokens, self._reach(tokens)) for tokens in (inner, ends)]
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            parts.setdefault(whole, pair)
        self.left_edge = {t: self._edge(t, parts, 0) for t in vocab.values()}
        self.right_edge = {t: self._edge(t, parts, 1) for t in vocab.values()}
        self.separate: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _reach(tokens: dict[str, int]) -> dict[str, int]:
        reach: dict[str, int] = {}
        for token in tokens:
            reach[token[-3:]] = max(len(token), reach.get(token[-3:], 2))
        return reach

    def _edge(self, token: int, parts: dict[int, tuple[int, int]], side: int) -> tuple:
        """The token's pieces along one edge, smallest first, each with the merge that ends it."""
        edge, until = [], _NEVER
        while True:
            edge.append((token, until))
            if token not in parts:
                return tuple(reversed(edge))
            until, token = self.rank[parts[token]], parts[token][side]

    def stay_apart(self, before: int, after: int) -> bool:
        """Whether two neighbouring tokens survive all merges across their border."""
        lefts, rights = self.right_edge[before], self.left_edge[after]
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = lefts[i], rights[j]
            rank = self.rank.get((left, right), _NEVER)
            if rank < left_until and rank <= right_until and rank != _NEVER:
                return False
            if left_until == right_until == _NEVER:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def _extend(self, word: str, until: int, final: bool, states: list[int], sizes: list[int]) -> None:
        """Add the last token, and its length, of each prefix of the word up to `until` characters."""
        (tokens, reach), apart = self.tables[final], self.separate
        for end in range(len(states), until + 1):
            for start in range(max(0, end - reach.get(word[max(0, end - 3):end], 2)), end):
                token = tokens.get(word[start:end])
                if token is not None:
                    if start == 0:
                        break
                    pair = states[start], token
                    separate = apart.get(pair)
                    if separate is None:
                        separate = apart[pair] = self.stay_apart(*pair)
                    if separate:
                        break
            else:
                raise ValueError(f"the vocabulary has no token that ends {word[:end]!r}")
            states.append(token)
            sizes.append(end - start)

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield every distinct word with its ids, in sorted order."""
        if len(self.separate) > CACHED_WORDS:
            self.separate.clear()
        states, sizes, before = [0], [0], ""
        for word in sorted(set(words)):
            shared, end = 0, len(word)
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:], sizes[shared + 1:]
            if self.suffix:
                del states[end:], sizes[end:]
                self._extend(word, end - 1, False, states, sizes)
                self._extend(word, end, True, states, sizes)
            else:
                self._extend(word, end, False, states, sizes)
            ids = []
            while end > 0:
                ids.append(states[end])
                end -= sizes[end]
            if self.suffix:
                del states[-1], sizes[-1]
            before = word
            yield word, ids[::-1]


class TextEncoder:
    """Encodes and decodes whole texts as the tokenizers library does for the same file.

    White space separates the words of such a tokenizer, so a text's ids are those of its
    white-space-separated pieces in order, and each distinct piece is encoded once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.words = PrefixEncoder(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.names = {i: t.encode() for t, i in (model["vocab"] | self.added).items()}
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.older: dict[bytes, tuple[bytes, bytes]] = {}
        self.coded_added = {i: (pack("<I", i), t.encode()) for t, i in self.added.items()}
        self.coded: dict[str | int, tuple[bytes, bytes]] = dict(self.coded_added)
        splits = [p.get("pattern", {}).get("Regex") for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", ())]
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", ())]
        self.plain = splits[:1] == [WORD_PATTERN] and kinds == ["NFC", "Replace", "Lowercase"]

    def _split(self, piece: bytes) -> list[str | int]:
        """The piece's words after normalisation, and the ids of added tokens that it spells out."""
        text = piece.decode()
        if self.plain:
            lower = text.lower()
            letters = piece.rstrip(AFTER_WORDS)
            if letters.isalpha():
                return [lower] if len(letters) == len(piece) else [lower[:len(letters)], lower[len(letters):]]
            if max(lower) < "\u0250" and not PLAIN_ODD.search(text):
                words = PLAIN_WORDS.findall(lower)
                return words if lower.isascii() else [w.encode().decode("latin-1").translate(BYTE_NAMES) for w in words]
        out: list[str | int] = []
        for part in self.split_added.split(text) if self.added else [text]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part)
                out += [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def learn(self, pieces: set[bytes]) -> None:
        """Encode pieces that neither cache has, all in one walk over their new words.

        The older cache goes when the newer one is full, so pieces that keep coming stay known.
        """
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new, older = pieces.difference(self.known), self.older
        self.known.update((p, older[p]) for p in new if p in older)
        new.difference_update(self.known)
        if len(self.coded) > CACHED_WORDS:
            self.coded = dict(self.coded_added)
        split = {piece: self._split(piece) for piece in new}
        known, coded, names = self.known, self.coded, self.names
        words = {w for ws in split.values() for w in ws}
        for word, ids in self.words.encode(words.difference(coded)):
            coded[word] = pack(f"<{len(ids)}I", *ids), b" ".join([names[i] for i in ids])
        for piece, words in split.items():
            if len(words) == 1:
                known[piece] = coded[words[0]]
            else:
                pairs = [coded[w] for w in words]
                known[piece] = b"".join([p[0] for p in pairs]), b" ".join([p[1] for p in pairs])

    def _pieces(self, text: bytes) -> list[bytes]:
        """The text's pieces; added tokens such as <|name|> are found before lower-casing."""
        return (text.lower() if self.plain and b"<|" not in text else text).split()

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        split = list(map(self._pieces, texts))
        self.learn(set().union(*split))
        for pieces in split:
            yield b"".join([self.known[p][0] for p in pieces])

    def encode(self, texts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each text's ids as little-endian 32-bit integers, and the text they decode to."""
        split = list(map(self._pieces, texts))
        self.learn(set().union(*split))
        known = self.known
        for pieces in split:
            pairs = [known[p] for p in pieces]
            yield b"".join([p[0] for p in pairs]), b" ".join([p[1] for p in pairs if p[1]])


ENCODED = T.StructType([
    T.StructField("ids", T.BinaryType()),
    T.StructField("decoded", T.BinaryType()),
])


def bpe_encode(text: Column, tokenizer_path: str) -> Column:
    """Struct of `ids` (little-endian unsigned 32-bit integers) and `decoded` (UTF-8 bytes).

    `decoded` is what the library's decode gives for the ids, special tokens included. A null or
    empty text has no ids and decodes to nothing. Each row stands alone, so repeated rows, extra
    columns and empty tables need no special care.
    """
    return _encoder_udf(tokenizer_path, False)(text.cast("binary"))


def bpe_ids(text: Column, tokenizer_path: str) -> Column:
    """The `ids` of `bpe_encode` alone."""
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = held(TextEncoder, tokenizer_path)
        for batch in batches:
            yield pa.array([ids for texts in arrow_bytes(batch) for ids in encoder.ids(texts)], pa.binary())

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "binary")(text.cast("binary"))


def bpe_digests(text: Column, tokenizer_path: str) -> Column:
    """Like `bpe_encode`, with the number of ids and SHA-256 digests in place of the data."""
    return _encoder_udf(tokenizer_path, True)(text.cast("binary"))


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _encoder_udf(path: str, digests: bool):
    from hashlib import sha256

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = held(TextEncoder, path)
        for batch in batches:
            columns: tuple[list, ...] = ([], [], []) if digests else ([], [])
            for texts in arrow_bytes(batch):
                for ids, decoded in encoder.encode(texts):
                    row = (len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()) if digests else (ids, decoded)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
            if digests:
                kinds, names = (pa.int64(), pa.string(), pa.string()), ("n_tokens", "ids_sha256", "decoded_sha256")
            else:
                kinds, names = (pa.binary(), pa.binary()), ("ids", "decoded")
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, DIGESTS if digests else ENCODED)
