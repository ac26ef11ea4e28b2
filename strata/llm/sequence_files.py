"""Token ids in Arrow files of equal-length sequences, open to random access.

A file holds record batches of BATCH sequences.  A sequence is a fixed-size list of ids with a
fixed-size list of bits that masks its padding, so any sequence lies at a place that its number
alone tells, and a memory-mapped file gives both without a copy.  Documents follow each
other without gaps; only a file's last sequence is padded.

The index, a Spark table, names each document's file and place.  It is written when a task
succeeds, so files that a lost or repeated task leaves behind belong to no document.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokenizing import byte_ranks
from strata.session import new_location
from strata.sources.tables import read_table

BATCH = 256
FILE_TOKENS = 1 << 26

#: How these vocabularies split a text, besides white space, before merging bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"


class WordEncoder:
    """Token ids of whole texts for vocabularies that lower the case and drop white space.

    Such a vocabulary marks the tokens that end a word.  No token holds a space, so a space after
    each word serves as that mark, and the merges of byte-level BPE give the ids of a text at once.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        ranks = {token[:-len(WORD_END)] + b" " if token.endswith(WORD_END.encode()) and len(token) > len(WORD_END) else token: rank
                 for token, rank in byte_ranks(tokenizer_file).items()}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.coder = tiktoken.Encoding("word_bpe", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")  # a sigma is lowered alike in all places
        words = [word if word.isalpha() else " ".join(PIECES.findall(word)) for word in text.lower().replace("\n", " ").split(" ")]
        line = " ".join(filter(None, words))
        return self.coder.encode_to_numpy(line + " ", disallowed_special=()).astype(self.dtype).tobytes() if line else b""


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(tokenizer_file)


class SequenceWriter:
    """Writes token ids, given in parts of any length, as sequences of ``length``."""

    def __init__(self, uri: str, length: int, dtype: np.dtype):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.length, self.dtype, self.held, self.written = length, dtype, bytearray(), 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.stream = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def append(self, ids: bytes) -> None:
        self.held += ids
        self.written += len(ids) // self.dtype.itemsize
        size = BATCH * self.length * self.dtype.itemsize
        while len(self.held) >= size:
            self._write(bytes(self.held[:size]))
            del self.held[:size]

    def _write(self, ids: bytes) -> None:
        tokens = np.frombuffer(ids, self.dtype)
        padded = np.zeros(-(-len(tokens) // self.length) * self.length, self.dtype)
        padded[:len(tokens)] = tokens
        mask = np.arange(len(padded)) < len(tokens)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (padded, mask)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(bytes(self.held))
        self.file.close()
        self.stream.close()


class SequenceFile:
    """Random access to the sequences, masks and token runs of one file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size

    def __len__(self) -> int:
        last = self.file.num_record_batches - 1
        return last * BATCH + self.file.get_batch(last).num_rows if last >= 0 else 0

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array]:
        """The ids and the mask (false: padding) of a sequence, as views of the file."""
        batch, row = divmod(number, BATCH)
        ids, mask = self.file.get_batch(batch).columns
        return ids.values.slice(row * self.length, self.length), mask.values.slice(row * self.length, self.length)

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from the file's token ``start`` on, in one array for each batch that holds some."""
        size = BATCH * self.length
        while count > 0:
            batch, at = divmod(start, size)
            part = self.file.get_batch(batch).column(0).values.slice(at, count).to_numpy()
            yield part
            start, count = start + len(part), count - len(part)


def write_sequences(spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1,
                    length: int = 1024, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the tokens of documents (doc_id, text) in order of doc_id; returns the index.

    The index has ``doc_id``, ``file``, ``at`` (the document's first token in its file), ``start``
    (that in the whole dataset) and ``n_tokens``, with the closing ``end_id``.  ``folder`` is any
    address that pyarrow's file systems and Spark both know.  A null text is empty, documents without an id come first,
    and repeated rows are written again.  A document lies in one file; files end after the one that
    brings them to ``file_tokens``.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, writer, encoder = TaskContext.get().partitionId(), 0, None, word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if writer is None:
                    file, number = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.arrow", number + 1
                    writer = SequenceWriter(f"{folder}/{file}", length, encoder.dtype)
                at = writer.written
                writer.append(encoder.encode(text or "") + end)
                rows.append((doc_id, file, at, writer.written - at))
                if writer.written >= file_tokens:
                    writer.close()
                    writer = None
            doc_ids, files, places, counts = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(files, pa.string()), pa.array(places, pa.int64()),
                                   pa.array(counts, pa.int64())], names=["doc_id", "file", "at", "n_tokens"])
        if writer is not None:
            writer.close()

    path = new_location(spark, "sequence-index")
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "doc_id long, file string, at long, n_tokens long").write.parquet(path))
    index = spark.read.parquet(path)
    # One row per file, whose names sort in the order of their documents.
    before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select("file", before.alias("before"))
    return index.join(files, "file").select("doc_id", "file", "at", (F.col("before") + F.col("at")).alias("start"), "n_tokens")


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the documents in an index, from the files.

    ``ids_crc32`` is the checksum of a document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for wanted, at, count in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if wanted != name:
                    name, file = wanted, SequenceFile(f"{folder}/{wanted}")
                total = 0
                for ids in file.tokens(at, count):
                    total = zlib.crc32(ids.astype("<u4").tobytes(), total)
                sums.append(total)
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (index.repartition("file").sortWithinPartitions("file", "at")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token sequences and read each document back from them."""
    files = new_location(spark, "sequences")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_sequences(spark, read_table(spark, folder, "documents"), tokenizer_file, files), files)
