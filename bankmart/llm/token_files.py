"""Token ids of documents in packed binary files, for training.

Every id takes as many bits as the largest id of the vocabulary needs.  Ids are
packed in blocks of a fixed number, lowest bit first:

    blocks            ids of all documents, one after the other
    index             int64 each: the keys of the documents, the ids up to the
                      end of each document, the byte offset of each block
    trailer           see TRAILER

So any run of ids is read by unpacking the blocks that hold it, each with
numpy in one step.  Documents are written in order of their keys, over many
files.  Every task writes files of its own and reports them in a manifest; what
a lost or repeated task has left behind is in no manifest and never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankmart.llm.token_counts import word_ranks
from bankmart.llm.warc import _open_uri
from bankmart.session import ensure_checkpoint_dir, shared_dir

MAGIC = b"TOKENIDS"
TRAILER = struct.Struct("<8sIIQQQQ")  # magic, bits of an id, ids of a block, documents, those without a key, ids, index offset
BLOCK_IDS = 8192
FILE_IDS = 250_000_000
READ_IDS = 1_000_000       # ids that a reader unpacks at once, or one document's
CACHED_WORDS = 500_000

# How a lower-casing word tokenizer parts texts.  A text with no characters but
# these is parted alike by `WORD`, and each word can be encoded by itself.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD = re.compile(r"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
OTHER_CHARACTERS = re.compile(r"[^\t-\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u017e\u0400-\u0481"
                              r"\u2010-\u2027\u20a0-\u20bf\u3001\u3002\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]")

WORD_END = "\0"  # not among those characters


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids of `bits` bits each, without gaps; the last byte is filled up."""
    wide = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids packed in `data`."""
    single = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    wide = np.zeros((count, 4), np.uint8)
    wide[:, :(bits + 7) // 8] = np.packbits(single, axis=1, bitorder="little")
    return wide.view("<u4").ravel()


class _Remembered(dict):
    """Results of a function by its argument; starts over when it is full."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[text] = found = self.find(text)
        return found


def word_codes(definition: str) -> Callable[[str], list[int]] | None:
    """Single words as ids, much faster than by the tokenizer.  A word's last
    piece has ids of its own; here they are those of the piece and WORD_END,
    which joins the character before it first.  None where merges do not follow
    the order of ids."""
    ranks = word_ranks(definition)
    if ranks is None:
        return None
    ends = {w.removesuffix(b"</w>") + WORD_END.encode(): i for w, i in ranks.items() if w.endswith(b"</w>")}
    pieces = {w: i for w, i in ranks.items() if not w.endswith(b"</w>")}
    encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ends | pieces, special_tokens={}).encode_ordinary
    return lambda word: encode(word.lower() + WORD_END)


class TextEncoder:
    """Whole texts as ids, exactly as the tokenizer gives them without added
    begin or end tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        given = json.loads(definition)
        parts = [p.get("pattern", {}).get("Regex") for p in (given["pre_tokenizer"] or {}).get("pretokenizers", [])]
        changes = [n["type"] for n in (given["normalizer"] or {}).get("normalizers", [])]
        self.by_words = parts == [WORD_RULE, None] and changes == ["NFC", "Replace", "Lowercase"]
        # White space parts words too, and most pieces between it are met again.
        encode = word_codes(definition) or self._encoded
        words = _Remembered(lambda word: np.asarray(encode(word), "<u4").tobytes())
        self.pieces = _Remembered(lambda piece: b"".join(map(words.__getitem__, WORD.findall(piece))))

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_words or any(s in text for s in self.special) or OTHER_CHARACTERS.search(text):
            return self._encoded(text)
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, text.split())), "<u4")


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return TextEncoder(definition)


class TokenFileWriter:
    """Writes documents, given in order with those without a key first."""

    def __init__(self, stream: BinaryIO, bits: int):
        self.stream, self.bits = stream, bits
        self.keys, self.ends, self.offsets = [], [], []
        self.pending, self.waiting = [], 0
        self.ids = self.unnamed = self.written = 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.unnamed += key is None
        self.ids += len(ids)
        self.keys.append(key or 0)
        self.ends.append(self.ids)
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._write(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.empty(0, "<u4")
        for at in range(0, count, BLOCK_IDS):
            data = pack_ids(ids[at:min(at + BLOCK_IDS, count)], self.bits)
            self.offsets.append(self.written)
            self.stream.write(data)
            self.written += len(data)
        self.pending, self.waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self.waiting)
        self.stream.write(np.array([*self.keys, *self.ends, *self.offsets], "<i8").tobytes())
        self.stream.write(TRAILER.pack(MAGIC, self.bits, BLOCK_IDS, len(self.keys), self.unnamed, self.ids, self.written))
        self.stream.close()


class TokenFile:
    """Random access to a file of packed ids."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        size = stream.seek(0, 2)
        stream.seek(max(0, size - TRAILER.size))
        magic, self.bits, self.block, documents, self.unnamed, self.count, index = TRAILER.unpack(stream.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        stream.seek(index)
        table = np.frombuffer(stream.read(size - TRAILER.size - index), "<i8")
        self.keys, self.ends = table[:documents], table[documents:2 * documents]
        self.offsets = np.append(table[2 * documents:], index)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids number `first` up to `end` of the file, from their blocks alone."""
        if first >= end:
            return np.empty(0, "<u4")
        low, high = first // self.block, (end - 1) // self.block + 1
        self.stream.seek(self.offsets[low])
        data = self.stream.read(self.offsets[high] - self.offsets[low])
        # Full blocks end on whole bytes, so that those read together unpack as one.
        found = unpack_ids(data, self.bits, min(high * self.block, self.count) - low * self.block)
        return found[first - low * self.block:end - low * self.block]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(key, ids before it, ids) of every document in order."""
        starts = np.append(0, self.ends)
        at = 0
        while at < len(self.keys):
            end = max(at + 1, int(np.searchsorted(self.ends, starts[at] + READ_IDS, "right")))
            ids = self.ids(starts[at], starts[end])
            for i in range(at, end):
                yield (None if i < self.unnamed else int(self.keys[i]), int(starts[i]), ids[starts[i] - starts[at]:starts[i + 1] - starts[at]])
            at = end


def write_token_files(docs: DataFrame, end_id: int, key: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Encode every whole text of `docs`, end it with `end_id`, and write all
    ids in ascending order of the keys.  Returns the manifest (path, number,
    documents, ids, first): files in order, `first` being the ids before each.

    Keys are whole numbers.  Rows without a key come first; rows that share one
    stand together.  NULL and empty texts hold the end id only.  No other column
    is read.  `tokenizer_file` is read by the driver alone.  `folder` is a URI that all
    executors reach; by default a new one under the session's shared folder."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = f"{folder or shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    largest = max(end_id, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = text_encoder(shared.value), TaskContext.get()
        system, root = _open_uri(folder)
        system.create_dir(root, recursive=True)
        out, files, end = None, [], np.array([end_id], "<u4")

        def close() -> None:
            out.close()
            files[-1] += [len(out.keys), out.ids]

        for batch in batches:
            for own, text in zip(*(c.to_pylist() for c in batch.columns[:2])):
                if out is None or out.ids >= FILE_IDS:
                    if out:
                        close()
                    name = f"{task.partitionId():05d}-{task.taskAttemptId()}-{len(files)}.ids"
                    out = TokenFileWriter(system.open_output_stream(f"{root}/{name}", compression=None), largest.bit_length())
                    files.append([f"{folder}/{name}", task.partitionId(), len(files)])
                out.add(own, np.append(encode(text), end))
        if out:
            close()
        for path, part, place, documents, ids in files:
            yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "place": [place], "documents": [documents], "ids": [ids]})

    # The second column splits rows that share a key over several tasks.
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    files = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(write, "path string, part long, place long, documents long, ids long")).checkpoint()
    # One row for each file of up to FILE_IDS ids.
    in_order = Window.orderBy("part", "place")
    return files.select("path", (F.row_number().over(in_order) - 1).alias("number"), "documents", "ids",
                        (F.sum("ids").over(in_order) - F.col("ids")).alias("first")).checkpoint()


def read_token_files(files: DataFrame, ids: bool = True) -> DataFrame:
    """The documents of the files in a manifest, one task a file: (key, start,
    n_tokens, ids_crc32, ids).  start counts the ids of all documents before it,
    n_tokens its own with the end id; ids_crc32 is the checksum of the ids as
    little-endian 32-bit numbers, and ids the numbers, NULL unless asked for."""
    schema = pa.schema({"key": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.list_(pa.int32())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:2]))):
            system, name = _open_uri(path)
            with system.open_input_file(name) as stream:
                rows, held = [], 0
                for key, start, found in TokenFile(stream).documents():
                    rows.append((key, first + start, len(found), zlib.crc32(found.tobytes()), found.view(np.int32) if ids else None))
                    held += len(found) if ids else 8
                    if held > READ_IDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (files.select("path", "first", "number").repartitionById(max(1, files.count()), F.col("number").cast("int"))
            .mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long, ids array<int>"))
