"""Token ids of a corpus in binary files that are read by document.

A file is a row of independent Zstandard frames, one per document in ascending
id order, and one more frame with the ids of the documents.  It ends in a seek
table, itself a skippable frame that ordinary Zstandard tools pass over: for
each frame its compressed size, its size, and the low 32 bits of the XXH64 of
its content, then the number of frames, a flag byte and a magic number.  A
reader fetches the table, then decompresses and checks only the frames it wants.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.llm.tokens import word_tokenizer
from clinicmart.session import materialize, run_folder

SKIPPABLE_MAGIC, SEEKABLE_MAGIC, CHECKSUM_FLAG = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("check", "<u4")])
FOOTER = struct.Struct("<IBI")

# Documents that are encoded at once.
ENCODED_ROWS = 2000
# Files that one reading task opens.
FILES_PER_TASK = 1


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path.removeprefix("file:").replace("///", "/", 1) if path.startswith("file:") else path)


class TokenFileWriter:
    """Writes documents as frames; the file appears under its name when it is whole."""

    def __init__(self, path: str):
        self.files, self.path = _open(path)
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.unfinished"
        self.out = self.files.open_output_stream(self.temporary)
        self.packer, self.entries, self.ids = zstandard.ZstdCompressor(level=1), [], []

    def _frame(self, content: bytes) -> None:
        stored = self.packer.compress(content)
        self.out.write(stored)
        self.entries.append((len(stored), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def add(self, doc_id, ids: bytes) -> None:
        """Adds a document by its little-endian unsigned 32-bit token ids."""
        self._frame(ids)
        self.ids.append(doc_id)

    def close(self, id_type: pa.DataType) -> None:
        sink = pa.BufferOutputStream()
        batch = pa.RecordBatch.from_arrays([pa.array(self.ids, id_type)], ["doc_id"])
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        self._frame(sink.getvalue().to_pybytes())
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        self.files.move(self.temporary, self.path)


class TokenFile:
    """Reads single documents of a file by their position in it."""

    def __init__(self, path: str):
        files, where = _open(path)
        self.file = files.open_input_file(where)
        size = self.file.size()
        frames, _, magic = FOOTER.unpack(self._bytes(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self._bytes(size - FOOTER.size - frames * ENTRY.itemsize, frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype="i8")])
        self.unpacker = zstandard.ZstdDecompressor()

    def _bytes(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def __len__(self) -> int:
        return len(self.entries) - 1

    def _frame(self, k: int) -> bytes:
        stored, size, check = self.entries[k].tolist()
        content = self.unpacker.decompress(self._bytes(int(self.starts[k]), stored), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return content

    def doc_ids(self) -> pa.Array:
        with pa.ipc.open_stream(self._frame(len(self))) as stream:
            return stream.read_all().column(0).combine_chunks()

    def tokens(self, k: int) -> np.ndarray:
        """Token ids of the document at position ``k``."""
        return np.frombuffer(self._frame(k), "<u4")

    def close(self) -> None:
        self.file.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Writes every document's ids and ``end_id`` below ``folder``, a path or
    URI that all executors reach, and returns the files: path, first_id,
    n_docs, n_tokens, and ``start``, the ids in all files before it.

    Files follow the order of document ids, nulls first.  A null text counts as
    empty and holds the end id alone.  An empty table makes no file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, total, ids = None, f"{folder}/tokens-{uuid.uuid4().hex}.zst", 0, None
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                part = batch.slice(at, ENCODED_ROWS)
                out, ids = out or TokenFileWriter(path), ids or part.column(0)
                for doc_id, found in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1))):
                    out.add(doc_id, found.tobytes() + end)
                    total += len(found) + 1
        if out:
            out.close(ids.type)
            row = [pa.array([path]), ids.slice(0, 1), pa.array([len(out.ids)], pa.int64()), pa.array([total], pa.int64())]
            yield pa.RecordBatch.from_arrays(row, ["path", "first_id", "n_docs", "n_tokens"])

    files, where = _open(folder)
    files.create_dir(where, recursive=True)
    id_type = docs.schema[id_col].dataType.simpleString()
    written = materialize(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, f"path string, first_id {id_type}, n_docs long, n_tokens long")
    )
    # One row per file, however many documents it holds.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns)):
            file = TokenFile(path)
            starts, sizes, sums = [], [], []
            for k in range(len(file)):
                ids = file.tokens(k)
                starts.append(start)
                sizes.append(len(ids))
                sums.append(zlib.crc32(ids))
                start += len(ids)
            columns = [file.doc_ids(), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums))]
            file.close()
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(files: DataFrame) -> DataFrame:
    """Per document of the given files, read back from them: doc_id, start,
    n_tokens and the crc32 of its ids as little-endian unsigned 32-bit integers."""
    id_type = files.schema["first_id"].dataType.simpleString()
    tasks = max(1, files.count() // FILES_PER_TASK)
    return (
        files.select("path", "start")
        .repartition(tasks)
        .mapInArrow(_read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
    )


def tokenized_corpus(docs: DataFrame, tokenizer_file: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files and returns what reading them back gives."""
    folder = folder or run_folder(docs.sparkSession, "tokens")
    return token_file_index(write_token_files(docs, folder, tokenizer_file, end_id))
