"""Token ids in binary files, packed by Simple-8b into 64-bit words.

A word holds a 4-bit selector and 60 bits of ids, all equally wide: from sixty ids of one bit to one
of sixty. A larger id takes an escape word and a raw one. A document's ids are cut into blocks that
start on a word, so that any block decodes on its own and many at once.

A file holds, in little-endian order: the words of all documents; for each block its first word and
its number of ids (two u64); for each document its id, whether it has one, and its number of blocks
(three i64); then the number of blocks, of documents, and `MAGIC` (three u64).
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import compress, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.files import opened, written
from linetally.llm.text import arrow_bytes, held
from linetally.session import new_work_dir

MAGIC = int.from_bytes(b"IDSPACK1", "little")
BLOCK_IDS = 1024
#: Ids per word by selector; an id has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
#: A size of the cache of encoded pieces; a worker holds two.
CACHED_PIECES = 300_000
#: Words encoded by one call of the library, and joined to one of its texts.
WORDS_PER_CALL, WORDS_PER_LINE = 8192, 64
#: Letters before this one have one lower-case form and are not changed by normalisation.
SIMPLE_LETTERS = "\u0250"
#: Punctuation that is encoded apart from the word before it; a closing > may end an added token.
AFTER_WORDS = b".,;:!?$%&*#|"
#: Bytes of text encoded and packed at a time: the arrays for packing take many times as much.
CHUNK_BYTES = 4 << 20


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack blocks of ids; returns the words of all blocks in a row and the words of each block."""
    gap = int(COUNTS[0])
    ends = np.cumsum(sizes + gap) - gap
    # Zeros after each block fill up its last word.
    padded = np.zeros(len(ids) + gap * len(sizes), np.uint64)
    padded[np.arange(len(ids)) + np.repeat(gap * np.arange(len(sizes)), sizes)] = ids
    widest, have = np.frexp(padded.astype(float))[1].astype(np.uint8), 1
    fitting = np.zeros(len(padded), np.uint8)
    for count in COUNTS[::-1].tolist():
        if count > have:
            widest, have = np.maximum(widest[:have - count], widest[count - have:]), count
        fitting[:len(widest)] += widest <= 60 // count
    step = np.append(1, COUNTS[::-1])
    chosen = np.zeros(len(padded), bool)
    at, end = (ends - sizes)[sizes > 0], ends[sizes > 0]
    while len(at):
        chosen[at] = True
        at = at + step[fitting[at]]
        going = at < end
        at, end = at[going], end[going]
    starts = np.flatnonzero(chosen)
    fits = fitting[starts]
    to = np.append(0, np.cumsum(1 + (fits == 0)))
    words = np.zeros(int(to[-1]), np.uint64)
    for number in np.unique(fits).tolist():
        own = np.flatnonzero(fits == number)
        if not number:
            words[to[own]], words[to[own] + 1] = np.uint64(ESCAPE << 60), padded[starts[own]]
            continue
        count = int(step[number])
        packed = np.full(len(own), np.uint64((len(COUNTS) - number) << 60))
        for k in range(count):
            packed |= padded[starts[own] + k] << np.uint64(k * (60 // count))
        words[to[own]] = packed
    return words, np.diff(to[np.append(0, np.searchsorted(starts, ends))])


def unpack(words: np.ndarray, block_words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks, given the words and the number of ids of each."""
    kinds = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(kinds == ESCAPE):
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 1, np.append(COUNTS, [0, 0])[kinds])
    to = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[to[raw]] = words[raw]
    for number, count in enumerate(COUNTS):
        own = np.flatnonzero((kinds == number) & ~raw)
        width = 60 // int(count)
        for k in range(count if len(own) else 0):
            out[to[own] + k] = words[own] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    first = np.append(to, counts.sum())[np.cumsum(block_words) - block_words]
    return out[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


class PieceEncoder:
    """Ids from the tokenizers library, each distinct white-space-separated piece encoded once.

    For tokenizers that lower-case, drop white space, part words from the punctuation after them and
    mark the last token of a word. Pieces of letters alone are one word each and need neither
    normalisation nor the split pattern; they are encoded many in a line and told apart by the marks.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words.no_truncation()
        self.words.no_padding()
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _add_words(self, pieces: list[bytes], words: list[str]) -> None:
        """Encode pieces that are one lower-case word each."""
        for start in range(0, len(words), WORDS_PER_CALL):
            part = words[start:start + WORDS_PER_CALL]
            lines = [" ".join(part[k:k + WORDS_PER_LINE]) for k in range(0, len(part), WORDS_PER_LINE)]
            coded = self.words.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.array([i for x in coded for i in x.ids], "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) != len(part):
                raise ValueError("the tokenizer does not mark the last token of each word")
            data = ids.tobytes()
            self.known.update(zip(pieces[start:start + WORDS_PER_CALL], (data[a:b] for a, b in pairwise([0, *ends])), strict=True))

    def _add(self, pieces: set[bytes]) -> None:
        """Encode pieces that neither cache has; the older cache goes when the newer one is full."""
        known, older = self.known, self.older
        new = list(pieces.difference(known))
        known.update((p, older[p]) for p in new if p in older)
        new = [p for p in new if p not in known]
        lower = b" ".join(new).decode().lower().split(" ") if new else []
        plain = [w.isalpha() and (w.isascii() or max(w) < SIMPLE_LETTERS) for w in lower]
        self._add_words(list(compress(new, plain)), list(compress(lower, plain)))
        other = [p for p, is_plain in zip(new, plain, strict=True) if not is_plain]
        coded = self.tokenizer.encode_batch_fast([p.decode() for p in other], add_special_tokens=False)
        known.update((p, array("I", x.ids).tobytes()) for p, x in zip(other, coded, strict=True))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.

        Words are told apart and numbered by Arrow, so that only a chunk's distinct ones are looked up.
        """
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        # Added tokens such as <|name|> are found before lower-casing.
        lower = pa.array([t if b"<|" in t else t.lower() for t in texts], pa.binary()).cast(pa.string())
        split = pc.ascii_split_whitespace(lower)
        numbered = split.flatten().dictionary_encode()
        all_pieces = numbered.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        known = self.known
        # White space at a text's ends leaves an empty piece there.
        known[b""] = b""
        coded = list(map(known.get, all_pieces))
        pieces = {p for p, ids in zip(all_pieces, coded, strict=True) if ids is None}
        cores = {p: core for p in pieces if (core := p.rstrip(AFTER_WORDS)) != p and core[-1:].islower()}
        self._add(pieces.difference(cores).union(cores.values(), {p[len(core):] for p, core in cores.items()}))
        known.update((p, known[core] + known[p[len(core):]]) for p, core in cores.items())
        coded = [known[p] if ids is None else ids for p, ids in zip(all_pieces, coded, strict=True)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts, words = np.cumsum(sizes) - sizes, numbered.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[words]))
        places = np.repeat(starts[words] - ends[:-1], sizes[words]) + np.arange(ends[-1])
        return np.frombuffer(b"".join(coded), "<u4")[places], np.diff(ends[split.offsets.to_numpy()])


def _cut(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block sizes for documents of these sizes, and the number of blocks of each."""
    blocks = -(-sizes // BLOCK_IDS)
    out = np.full(int(blocks.sum()), BLOCK_IDS)
    some = blocks > 0
    out[np.cumsum(blocks)[some] - 1] = sizes[some] - (blocks[some] - 1) * BLOCK_IDS
    return out, blocks


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, int]]:
    """Encode all texts and write them in ascending id order; returns each file with its number of ids.

    Every document ends with `end_id`; a null or empty text has that id alone. Null ids come first,
    and rows that share an id follow in the order of their packed words. The files cover ranges of
    ids with about equally many documents. Texts are encoded before they move, so only packed words
    are shuffled. The list has one entry per file.
    """
    spark = docs.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = np.array(docs.approxQuantile(id_column, [k / n for k in range(1, n)], 0.1 / n) if n > 1 else [], float)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(PieceEncoder, tokenizer_path)
        for batch in batches:
            start = 0
            for texts in arrow_bytes(batch.column(1), CHUNK_BYTES):
                token_ids, sizes = encoder.encode(texts)
                token_ids, sizes = np.insert(token_ids, np.cumsum(sizes), end_id), sizes + 1
                blocks, per_doc = _cut(sizes)
                words, block_words = pack(token_ids, blocks)
                cuts = np.cumsum(per_doc)
                doc_words = np.add.reduceat(block_words, cuts - per_doc)
                ends = np.cumsum(doc_words)
                data = [words[e - w:e].tobytes() for e, w in zip(ends, doc_words, strict=True)]
                lengths = [block_words[c - k:c].astype("<u4").tobytes() for c, k in zip(cuts, per_doc, strict=True)]
                ids = batch.column(0).slice(start, len(texts)).cast(pa.int64())
                part = np.searchsorted(bounds, ids.fill_null(0).to_numpy(zero_copy_only=False).astype(float), side="left").astype(np.int32)
                part[ids.is_null().to_numpy(zero_copy_only=False)] = 0
                yield pa.record_batch([pa.array(part), ids, pa.array(sizes), pa.array(data), pa.array(lengths)], ["part", "id", "size", "words", "lengths"])
                start += len(texts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path, at, total = f"{folder}/ids-{TaskContext.get().partitionId():06d}.bin", 0, 0
        index, table = [], []
        with written(path) as out:
            for batch in (b for x in ([first], batches) for b in x):
                columns = {name: batch.column(name) for name in ("id", "size", "words", "lengths")}
                sizes = columns["size"].to_numpy()
                for data in columns["words"]:
                    out.write(data.as_buffer())
                lengths = np.frombuffer(b"".join(columns["lengths"].to_pylist()), "<u4").astype(np.int64)
                blocks, per_doc = _cut(sizes)
                index.append(np.stack([at + np.cumsum(lengths) - lengths, blocks], axis=1))
                known = columns["id"].is_valid().to_numpy(zero_copy_only=False)
                table.append(np.stack([columns["id"].fill_null(0).to_numpy(), known, per_doc], axis=1))
                at += int(lengths.sum())
                total += int(sizes.sum())
            tail = [np.concatenate(index).astype("<i8"), np.concatenate(table).astype("<i8")]
            for part in (*tail, np.array([len(tail[0]), len(tail[1]), MAGIC], "<u8")):
                out.write(part.tobytes())
        yield pa.record_batch([[path], [total]], ["path", "n_ids"])

    packed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(
        encode, "part int, id long, size long, words binary, lengths binary")
    ordered = packed.repartitionById(n, "part").sortWithinPartitions(F.col("id").asc_nulls_first(), "words")
    return sorted(tuple(r) for r in ordered.mapInArrow(write, "path string, n_ids long").collect())


def read_token_file(path: str, most_ids: int = 1 << 20) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and its token ids, in file order; about `most_ids` ids are decoded at a time."""
    with opened(path) as file:
        size = file.size()
        n_blocks, n_docs, magic = np.frombuffer(file.read_at(24, size - 24), "<u8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        tail = size - 24 - 24 * n_docs
        table = np.frombuffer(file.read_at(24 * n_docs, tail), "<i8").reshape(-1, 3)
        index = np.frombuffer(file.read_at(16 * n_blocks, tail - 16 * n_blocks), "<i8").reshape(-1, 2)
        words_end = (tail - 16 * n_blocks) // 8
        starts, sizes = np.append(index[:, 0], words_end), index[:, 1]
        last_block = np.cumsum(table[:, 2])
        doc_ids = np.add.reduceat(sizes, last_block - table[:, 2])
        group = (np.cumsum(doc_ids) - 1) // most_ids
        for chunk in np.split(np.arange(n_docs), np.flatnonzero(np.diff(group)) + 1):
            a, b = last_block[chunk[0]] - table[chunk[0], 2], last_block[chunk[-1]]
            words = np.frombuffer(file.read_at(int(starts[b] - starts[a]) * 8, int(starts[a]) * 8), "<u8")
            ids = unpack(words, np.diff(starts[a:b + 1]), sizes[a:b])
            for doc, own in zip(chunk, np.split(ids, np.cumsum(doc_ids[chunk])[:-1]), strict=True):
                yield (int(table[doc, 0]) if table[doc, 1] else None), own


TOKEN_ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"


def token_rows(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the token files of a table in the shared folder and describe each document from them."""
    spark = docs.sparkSession
    files = write_token_files(docs, new_work_dir(spark, "token-files"), tokenizer_path, end_id)
    starts = np.cumsum([0, *[n for _, n in files]]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for doc, ids in read_token_file(path):
                    rows.append((doc, at, len(ids), crc32(ids.astype("<u4").tobytes()), path))
                    at += len(ids)
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], schema=pa.schema([
                    ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("file", pa.string())]))

    listed = spark.createDataFrame([(p, s) for (p, _), s in zip(files, starts, strict=False)], "path string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, TOKEN_ROWS)
