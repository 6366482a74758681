"""Binary token ID files with Elias-Fano encoded document boundaries.

A corpus is a directory containing ``data`` (the token files) and ``index`` (a Parquet table with
each file's document ID range and global token offset). The file layout is little-endian: a 64-byte
header, the concatenated token IDs of whole documents (2 or 4 bytes each, suitable for memory
mapping), the document boundaries, and the document IDs as offsets from the first ID. The last two
sections are Elias-Fano encoded.

Files are committed by Spark's text writer, each as a single record followed by a line feed. This
works on any file system that Spark supports, and task retries leave no orphaned files.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring, substring_index, xxhash64

from caretime.llm import elias_fano
from caretime.llm.batches import (
    Batches,
    map_batches,
    find_run_bounds,
    split_batches_by_size,
)
from caretime.llm.frames import LOW_RESOURCE_CONF, document_id, text_bytes
from caretime.llm.tokenizing import BroadcastTokenizer
from caretime.operators.running import with_running_aggregates
from caretime.session import materialize, tuned

_MAGIC = b"CTTOKEN1"
_HEADER_STRUCT = struct.Struct("<8sIIIIIIQqq8x")
_TOKENS_PER_BATCH = 1 << 20


class _Header(NamedTuple):
    magic: bytes
    task: int
    serial: int
    id_bytes: int
    n_docs: int
    boundary_bytes: int
    doc_id_bytes: int
    n_tokens: int
    first_doc_id: int
    last_doc_id: int

    @classmethod
    def of(cls, content: memoryview | bytes) -> "_Header":
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("This is not a token file.")
        return cls(*_HEADER_STRUCT.unpack_from(content))


class TokenFile:
    """Random-access reader for the documents in a token file, backed by bytes or a memory map."""

    def __init__(self, content):
        content = memoryview(content)
        self._header = header = _Header.of(content)
        self.tokens = np.frombuffer(
            content, f"<u{header.id_bytes}", header.n_tokens, _HEADER_STRUCT.size
        )
        footer = content[_HEADER_STRUCT.size + self.tokens.nbytes :]
        if len(footer) < header.boundary_bytes + header.doc_id_bytes:
            raise ValueError("This token file is cut off.")
        self.boundaries = elias_fano.EliasFano(footer[: header.boundary_bytes])
        self._doc_ids = elias_fano.EliasFano(
            footer[header.boundary_bytes :][: header.doc_id_bytes]
        )

    def __len__(self) -> int:
        return self._header.n_docs

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens[self.boundaries[position] : self.boundaries[position + 1]]

    def doc_ids(self) -> list[int | None]:
        non_null_ids = [
            self._header.first_doc_id + offset
            for offset in self._doc_ids.to_array().tolist()
        ]
        return [None] * (len(self) - len(non_null_ids)) + non_null_ids


def write_token_files(
    docs: DataFrame,
    vocabulary: BroadcastTokenizer,
    corpus_dir: str,
    file_tokens: int = 1 << 23,
) -> None:
    """Tokenize and write all documents in ``doc_id`` order to a directory with no existing corpus.

    A file rolls over after the document that brings it to at least ``file_tokens`` tokens. Null IDs
    sort first, and duplicate IDs are all written. Null or empty text is encoded as just the
    end-of-document token.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(document_id(), text_bytes())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = map_batches(
        sorted_texts, _encode_files, "content binary", vocabulary, file_tokens
    )
    writer = files.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with tuned(docs.sparkSession, LOW_RESOURCE_CONF):
        writer.text(f"{corpus_dir}/data", compression="none")

    headers = _files(docs.sparkSession, corpus_dir).withColumn(
        "content", substring("content", 1, _HEADER_STRUCT.size)
    )
    schema = "file string, task int, serial int, n_tokens long, first_doc_id long, last_doc_id long"
    file_metadata = materialize(map_batches(headers, _describe_files, schema))
    offset_aggs = {"first_token": ("sum", col("n_tokens"))}
    index = with_running_aggregates(
        file_metadata, [], ["task", "serial"], offset_aggs
    ).drop("task", "serial")
    index.write.parquet(f"{corpus_dir}/index")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus into one row per document.

    Returns ``doc_id``, ``file``, ``offset`` (within the file), ``n_tokens`` and ``token_ids``.
    Token IDs are packed as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, file string, offset long, n_tokens long, token_ids binary"
    return map_batches(_files(spark, corpus_dir), _decode_files, schema)


def with_corpus_offset(docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add ``start``, each document's global token offset, to the output of ``read_token_files``."""
    index = docs.sparkSession.read.parquet(f"{corpus_dir}/index").select(
        "file", "first_token"
    )
    with_offsets = docs.join(index, "file").withColumn(
        "start", expr("first_token + offset")
    )
    return with_offsets.drop("first_token")


def _files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{corpus_dir}/data").filter("length > 0")
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _encode_files(
    batches: Batches, vocabulary: BroadcastTokenizer, file_tokens: int
) -> Iterator[tuple]:
    doc_ids = []
    boundaries = [0]
    tokens = bytearray()
    serial = 0
    for batch in split_batches_by_size(batches, "text"):
        encoded = vocabulary.encode(batch["text"].to_pylist())
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
            doc_ids.append(doc_id)
            boundaries.append(boundaries[-1] + len(token_ids))
            tokens += token_ids.tobytes()
            if boundaries[-1] >= file_tokens:
                yield ([_serialize_file(serial, doc_ids, boundaries, tokens)],)
                doc_ids = []
                boundaries = [0]
                tokens = bytearray()
                serial = serial + 1
    if doc_ids:
        yield ([_serialize_file(serial, doc_ids, boundaries, tokens)],)


def _serialize_file(
    serial: int, doc_ids: list, boundaries: list[int], tokens: bytearray
) -> bytes:
    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    encoded_boundaries = elias_fano.encode(boundaries)
    encoded_doc_ids = elias_fano.encode(
        [doc_id - non_null_ids[0] for doc_id in non_null_ids]
    )
    header = _Header(
        magic=_MAGIC,
        task=TaskContext.get().partitionId(),
        serial=serial,
        id_bytes=len(tokens) // boundaries[-1],
        n_docs=len(doc_ids),
        boundary_bytes=len(encoded_boundaries),
        doc_id_bytes=len(encoded_doc_ids),
        n_tokens=boundaries[-1],
        first_doc_id=min(non_null_ids, default=0),
        last_doc_id=max(non_null_ids, default=-1),
    )
    return b"".join(
        [_HEADER_STRUCT.pack(*header), tokens, encoded_boundaries, encoded_doc_ids]
    )


def _describe_files(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        headers = map(_Header.of, batch["content"].to_pylist())
        rows = [
            (h.task, h.serial, h.n_tokens, h.first_doc_id, h.last_doc_id)
            for h in headers
        ]
        yield batch["file"], *zip(*rows)


def _decode_files(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
            file = TokenFile(content.as_buffer())
            doc_ids = file.doc_ids()
            boundaries = file.boundaries.to_array().astype(np.int64)
            for first, last in find_run_bounds(boundaries[:-1] // _TOKENS_PER_BATCH):
                starts, stops = boundaries[first:last], boundaries[first + 1 : last + 1]
                token_ids = [
                    file.tokens[a:b].astype("<u4").tobytes()
                    for a, b in zip(starts, stops)
                ]
                yield doc_ids[first:last], [file_name] * len(
                    token_ids
                ), starts, stops - starts, token_ids
