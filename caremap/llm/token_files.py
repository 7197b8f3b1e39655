"""Token ids in Arrow stream files of fixed-size lists.

Documents are encoded, an end id is appended to each, and their ids are laid
end to end in ascending document order.  The stream is cut into sequences of
equal length, written as record batches of fixed-size lists, ids beside a mask
that is 0 where the last sequence of a file is padded.  A reader that maps a
file finds sequence ``i`` at a fixed offset, without copying or decoding.

Each task writes the files of one range of documents.  Files get unique names
and only those that a finished task reported are read, so a task that runs
twice does no harm.  A small index table keeps where each document starts.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap.session import new_workspace
from caremap.llm.common import stored
from caremap.tables import read_table

#: A space between two characters that are no white space: byte-level tokenizers always cut
#: before it, so the text on either side can be encoded by itself.
CUT = re.compile(r"(?<=\S) (?=\S)")
INDEX = "file string, part int, doc_id long, first_id long, n_tokens long"


class WordEncoder:
    """Encodes whole texts by remembering the ids of the words they are made of.

    Gives the ids that the tokenizer gives for the whole text, because it
    encodes the pieces between its own cuts.  Only for tokenizers that cut
    before a single space, as byte-level ones do.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 1_000_000, longest: int = 48):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        self.remembered, self.longest = remembered, longest
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        code = "H" if self.type == "<u2" else "I"
        return [array(code, x.ids).tobytes() for x in found]

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned integers, of 16 bits if the vocabulary allows it, else of 32."""
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        first, *rest = text.split(" ")
        new = set(rest).difference(known)
        # Pieces next to other white space aren't remembered, so that they are always noticed here.
        if "" in new or first[-1:].isspace() or not first or any(x[0].isspace() or x[-1].isspace() for x in new):
            first, *rest = CUT.split(text)
            new = set(rest).difference(known)
        new = list(new)
        start, *found = self._encode([first, *[" " + x for x in new]])
        known.update(zip(new, found, strict=True))
        ids = start + b"".join(map(known.__getitem__, rest))
        for x in new:
            if len(x) > self.longest or x[0].isspace() or x[-1].isspace():
                del known[x]
        return ids


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, which serves many tasks.

    Spark already runs a worker per core.  The tokenizer's own threads would
    only wait for each other, since the words of one text are too few to share.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a local path."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_sequences(ids: Iterator[bytes], sink, length: int, kind: str, sequences_per_batch: int = 256) -> None:
    """Write a stream of ids of a numpy type as batches of ``length`` ids and their mask."""
    schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
    step = length * sequences_per_batch * np.dtype(kind).itemsize
    with pa.ipc.new_stream(sink, schema) as out:
        def put(block: bytes) -> None:
            values = np.frombuffer(block, kind)
            padding = -len(values) % length
            mask = np.arange(len(values) + padding) < len(values)
            arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), length)
                      for x in (np.pad(values, (0, padding)), mask)]
            out.write_batch(pa.record_batch(arrays, schema=schema))

        held = bytearray()
        for block in ids:
            held += block
            while len(held) >= step:
                put(bytes(held[:step]))
                del held[:step]
        if held:
            put(bytes(held))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text", files: int | None = None) -> DataFrame:
    """Write the ids of every row of ``docs`` and return the index: file, part, doc_id, first_id, n_tokens.

    ``part`` numbers the files in document order; ``first_id`` counts from the
    start of the file.  A NULL or empty text has the end id alone; rows that
    share an id follow each other; an empty table writes no file.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
            .withColumn("part", F.spark_partition_id()))
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        end = np.array([end_id], encode.type)
        index: list[tuple[int, int, int]] = []
        at = 0

        def blocks() -> Iterator[bytes]:
            nonlocal at
            for batch in batches:
                for part, doc, text in zip(batch["part"], batch["doc_id"], batch["text"], strict=True):
                    ids = encode(text.as_py()) + end.tobytes()
                    index.append((part.as_py(), doc.as_py(), at))
                    at += len(ids) // end.itemsize
                    yield ids

        stream = blocks()
        first = next(stream, None)
        if first is None:
            return
        name = f"ids-{index[0][0]:05d}-{uuid.uuid4().hex}.arrows"
        where, path = open_folder(folder)
        with where.open_output_stream(f"{path}/{name}") as sink:
            write_sequences(_chained(first, stream), sink, length, encode.type)
        part, doc, start = (np.array(x, "i8") for x in zip(*index, strict=True))
        yield pa.record_batch([pa.array([name] * len(doc)), pa.array(part.astype("i4")), pa.array(doc),
                               pa.array(start), pa.array(np.diff(start, append=at))],
                              names=["file", "part", "doc_id", "first_id", "n_tokens"])

    return stored(rows.select("part", "doc_id", "text").mapInArrow(write, INDEX), "token-index")


def _chained(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents of an index back from their files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before.  One task reads a file,
    batch by batch, and finds its documents by their places in the stream.
    """
    spark = index.sparkSession
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start"))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (index.join(starts, "part").repartition(files, "part").sortWithinPartitions("part", "first_id", "doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = open_folder(folder)
        name, source = None, None
        held, left = np.empty(0, "<u4"), iter(())
        for batch in batches:
            out = []
            cols = [batch[c].to_pylist() for c in ("file", "doc_id", "first_id", "n_tokens", "file_start")]
            for file, doc, first, n, start in zip(*cols, strict=True):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, where.open_input_stream(f"{path}/{file}")
                    held, left = np.empty(0, "<u4"), _values(pa.ipc.open_stream(source))
                crc, missing = 0, n
                while missing:
                    if not len(held):
                        held = next(left)
                    piece, held = held[:missing], held[missing:]
                    crc, missing = zlib.crc32(piece.astype("<u4").tobytes(), crc), missing - len(piece)
                out.append((doc, start + first, n, crc))
            if out:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out, strict=True)],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])
        if source:
            source.close()

    return (rows.select("file", "doc_id", "first_id", "n_tokens", "file_start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _values(stream: pa.ipc.RecordBatchStreamReader) -> Iterator[np.ndarray]:
    """Ids of each batch without its padding."""
    for batch in stream:
        ids, mask = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
        yield ids if mask[-1] else ids[: int(mask.sum())]


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and read each document's place and checksum back."""
    folder = new_workspace(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, folder, vocabulary, end_id=2), folder)
