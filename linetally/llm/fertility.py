"""Quality rules from text counts and from how well a public vocabulary fits the text.

Natural text of a known language yields few tokens per character, hardly any bytes that the
vocabulary must spell out, and a wide but not flat spread of tokens. Scrambled text, binary junk and
endless repeats leave these bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.text import arrow_bytes, held

SYMBOLS = b"#*$%&|<>"
_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))

#: Tokenised words kept by a Python worker between batches.
CACHED_WORDS = 200_000


class Band(NamedTuple):
    """Values of natural text: outside them a document is rejected."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    least_entropy: float
    most_symbol_share: float


#: Bands in the vocabulary of `piece_bpe_32k.model`. The least characters per token of a language lie
#: where about one in a hundred clean documents falls below. In French and Spanish much symbol-laden
#: text lies above that, so the share of symbols has its own bound: clean text stays far under it.
LATIN = Band(1.6, 12.0, 0.10, 4.0, 0.05)
OTHER = Band(0.35, 12.0, 0.95, 3.5, 0.05)
BANDS = {
    "en": LATIN._replace(least_chars_per_token=2.1),
    "de": LATIN._replace(least_chars_per_token=2.13),
    "fr": LATIN._replace(least_chars_per_token=1.84),
    "es": LATIN._replace(least_chars_per_token=1.82),
}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)
_NAMES = [x.split()[0] for x in MEASURES.split(", ")]


class Vocabulary:
    """Token ids of words under a SentencePiece model, each distinct word encoded once."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(self.model.get_piece_size())])
        self._clear()

    def _clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.tokens, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; equal words have equal numbers until the next call."""
        new = set(words).difference(self.number)
        if len(self.number) + len(new) > CACHED_WORDS:
            self._clear()
            new = set(words)
        if new:
            ordered = list(new)
            ids = self.model.encode([w.decode() for w in ordered], num_threads=1)
            self.number.update(zip(ordered, range(len(self.number), len(self.number) + len(ordered)), strict=True))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.tokens = np.concatenate([self.tokens, np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum()))])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def spread(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' token ids in a row, and the number of tokens of each word."""
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        ends = np.cumsum(sizes)
        return self.tokens[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


def repeated_words(words: np.ndarray, rows: np.ndarray, n_rows: int, size: int = 3) -> np.ndarray:
    """Per row, the words covered by windows of `size` words that its text holds more than once."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(n_rows, np.int64)
    inside = np.flatnonzero(rows[:n] == rows[size - 1:])
    codes = rows[inside]
    for k in range(size):
        codes = np.unique(codes * (int(words.max()) + 1) + words[inside + k], return_inverse=True)[1]
    again = inside[np.bincount(codes, minlength=1)[codes] > 1]
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[again + k] = True
    return np.bincount(rows[covered], minlength=n_rows)


def _shares(rows: np.ndarray, tokens: np.ndarray, n_rows: int, n_tokens: np.ndarray) -> np.ndarray:
    """Per row, the entropy of its tokens in bits."""
    pairs, counts = np.unique(rows * (1 << 32) + tokens, return_counts=True)
    own = n_tokens[pairs >> 32]
    return np.bincount(pairs >> 32, counts / own * np.log2(own / counts), minlength=n_rows)


def measure(texts: list[bytes], vocab: Vocabulary) -> dict[str, np.ndarray]:
    """The columns of `MEASURES` for some texts."""
    split = [t.split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    word_rows = np.repeat(np.arange(len(texts)), n_words)
    numbers = vocab.numbers([w for words in split for w in words])
    tokens, sizes = vocab.spread(numbers)
    token_rows = np.repeat(word_rows, sizes)
    n_tokens = np.bincount(token_rows, minlength=len(texts))
    chars = np.array([len(t.translate(None, _NOT_COUNTED)) for t in texts], np.int64)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    some = np.maximum(n_tokens, 1)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated_words(numbers, word_rows, len(texts)),
        "n_tokens": n_tokens,
        "chars_per_token": chars / some,
        "byte_share": np.bincount(token_rows, vocab.is_byte[tokens], minlength=len(texts)) / some,
        "entropy": _shares(token_rows, tokens, len(texts), n_tokens),
    }


def text_measures(text: Column, model_path: str) -> Column:
    """Struct of the columns in `MEASURES`; a null or empty text has only zeros."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = held(Vocabulary, model_path)
        for batch in batches:
            parts = [measure(texts, vocab) for texts in arrow_bytes(batch)] or [measure([], vocab)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[n] for p in parts])) for n in _NAMES], _NAMES)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, MEASURES)(text.cast("binary"))


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def within_band(m: Column, lang: Column, bands: dict[str, Band] | None = None, other: Band = OTHER) -> Column:
    """Whether the measures lie in the band of the language; unknown and null ones share `other`."""
    def test(band: Band) -> Column:
        return (
            m["chars_per_token"].between(band.least_chars_per_token, band.most_chars_per_token)
            & (m["byte_share"] <= band.most_byte_share)
            & (m["entropy"] >= band.least_entropy)
            & (m["n_symbols"] <= band.most_symbol_share * m["word_chars"])
        )

    verdict = F
    for name, band in (BANDS if bands is None else bands).items():
        verdict = verdict.when(lang == name, test(band))
    return test(other) if verdict is F else verdict.otherwise(test(other))
