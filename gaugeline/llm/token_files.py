"""Read and write training files that store token ids in range-coded, checksummed blocks.

A file consists of ``MAGIC`` followed by independently decodable blocks:

    header   four uint32: token count, number of documents that end in the block, body size in
             bytes, and a CRC-32 of those three fields and the body
    body     a CRC-32 of the decoded ids, one ``_DOCUMENT_DTYPE`` record per document, and the
             compressed ids

All values are little-endian. A long document can span multiple blocks, but never multiple files.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.frames import cumulative_window
from gaugeline.llm import range_coder, shards
from gaugeline.llm.pretokens import broadcast_tokenizer, get_worker_encoder
from gaugeline.llm.workers import split_batches, sanitize_text

MAGIC = b"GLTOKRC1"

_BLOCK_HEADER = struct.Struct("<III")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("end", "<u4")])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    *,
    end_id: int = 2,
    keep_order: bool = False,
    block_ids: int = 1 << 22,
    file_bytes: int = 256 << 20,
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write to ``folder`` and return the manifest.

    Documents are sorted by ascending ``doc_id``, with about ``range_bytes`` of text per partition.
    With ``keep_order`` they are written in input order without a Spark shuffle, which suits an
    already randomized corpus. The range coder's model is reset after at most ``block_ids`` tokens.
    ``tokenizer`` is the path to a ``tokenizers`` JSON file; no other special tokens are added.

    A null or empty text is written as just ``end_id``, and long texts are not truncated. Null
    ``doc_id`` values sort first, and rows with duplicate ids are all written, in deterministic
    order. Empty input produces an empty manifest. Other columns are ignored.
    """
    tokenizer_config = broadcast_tokenizer(docs.sparkSession, tokenizer)
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    if not keep_order:
        df = shards.range_partition_and_sort(
            df, "doc_id", F.octet_length("text"), range_bytes
        )

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int]]:
        encoder = get_worker_encoder(tokenizer_config.value)
        eos_token = np.array([end_id], np.int32)
        buffer, doc_records = bytearray(), []
        for batch in split_batches(batches):
            batch_tokens, offsets = encoder.encode(batch["text"])
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(batch_tokens, offsets[1:-1])
            ):
                if doc_records and len(buffer) // 4 + len(doc_tokens) >= block_ids:
                    yield _encode_blocks(
                        np.frombuffer(buffer, np.int32), doc_records, block_ids
                    ), len(buffer) // 4
                    buffer, doc_records = bytearray(), []
                buffer += doc_tokens.data
                buffer += eos_token.data
                doc_records.append((doc_id or 0, doc_id is None, len(buffer) // 4))
        if doc_records:
            yield _encode_blocks(
                np.frombuffer(buffer, np.int32), doc_records, block_ids
            ), len(buffer) // 4

    return shards.write_shards(
        df, folder, encode_partition, lambda _: MAGIC, ".tokens", file_bytes
    )


def _encode_blocks(ids: np.ndarray, doc_records: list[tuple], block_ids: int) -> bytes:
    """Encode complete documents as one block, or as several if a document exceeds ``block_ids``."""
    documents = np.array(doc_records, _DOCUMENT_DTYPE)
    parts = []
    for start in range(0, len(ids), block_ids):
        block_tokens = ids[start : start + block_ids].astype("<i4", copy=False)
        completed_docs = documents[
            (documents["end"] > start) & (documents["end"] <= start + len(block_tokens))
        ]
        completed_docs["end"] -= start
        body = (
            _CHECKSUM.pack(zlib.crc32(block_tokens))
            + completed_docs.tobytes()
            + range_coder.compress(block_tokens)
        )
        header = _BLOCK_HEADER.pack(len(block_tokens), len(completed_docs), len(body))
        parts += [header, _CHECKSUM.pack(zlib.crc32(body, zlib.crc32(header))), body]
    return b"".join(parts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in a folder of token files. A corrupt or truncated file raises an error.

    Returns ``doc_id``, ``start`` (the document's global token offset across all files),
    ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit integers, including the EOS token).
    """
    start_offset = F.sum("n_items").over(
        cumulative_window(Window.orderBy("file"))
    ) - F.col("n_items")
    manifest = shards.read_manifest(spark, folder).withColumn("start", start_offset)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards.read_shards(manifest, folder, _decode_documents, schema)


def _decode_documents(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    start, pending_blocks = entry["start"], []
    for ids, documents in _decode_blocks(stream, entry["file"]):
        ends = documents["end"].astype(np.int64) + sum(map(len, pending_blocks))
        pending_blocks.append(ids)
        if len(documents):
            token_offsets = np.concatenate([[0], ends])
            byte_offsets = (4 * token_offsets).astype(np.int32)
            data = np.concatenate(pending_blocks)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["no_id"].copy()
                    ),
                    "start": start + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
                }
            )
            start, pending_blocks = start + len(data), []


def _decode_blocks(
    stream: pa.NativeFile, name: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError(f"{name} is not a token file")
    while header := stream.read(_BLOCK_HEADER.size):
        n_ids, n_documents, body_size = _BLOCK_HEADER.unpack(header)
        checksum = stream.read(_CHECKSUM.size)
        body = stream.read(min(body_size, stream.size()))
        if checksum != _CHECKSUM.pack(zlib.crc32(body, zlib.crc32(header))):
            raise ValueError(f"{name} has a damaged block")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _CHECKSUM.size)
        ids = range_coder.decompress(body[_CHECKSUM.size + documents.nbytes :], n_ids)
        ids = ids.astype("<i4", copy=False)
        if not body.startswith(_CHECKSUM.pack(zlib.crc32(ids))):
            raise ValueError(
                f"{name} has a block that decodes to other ids than were written"
            )
        yield ids, documents
