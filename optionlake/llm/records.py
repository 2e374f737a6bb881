"""Token ids in length-delimited binary record files with a separate offset index.

A record file is a sequence of frames::

    length      uint64   bytes of the payload
    check       uint32   masked CRC-32 of the eight length bytes
    payload     length   int64 document id, uint8 1 if that id is set, uint8 bytes of a
                         token id (2 or 4), then the token ids
    check       uint32   masked CRC-32 of the payload

All numbers are little-endian.  A checksum is masked by rotating it right by 15
bits and adding a constant, so that a payload that itself holds checksums is
still told from damage.  Beside ``NAME.records``, ``NAME.index`` holds the
uint64 offset of each frame, so that readers can fetch records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optionlake.llm.shared import range_of, tasks
from optionlake.llm.tokens import encoder, tokenizer_path
from optionlake.session import new_run_dir

_MASK = 0xA282EAD8
_BATCH_BYTES = 4 << 20

FILES = "file string, shard long, n_records long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def _read_frame(f) -> bytes | None:
    head = f.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    n = struct.unpack("<Q", head[:8])[0]
    payload, check = f.read(n), f.read(4)
    if len(payload) < n or len(check) < 4 or struct.unpack("<I", check)[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def read_record(file: str, number: int) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of one record, found through the index."""
    where, path = _opened(file)
    with where.open_input_file(path.removesuffix(".records") + ".index") as f:
        f.seek(8 * number)
        at = struct.unpack("<Q", f.read(8))[0]
    with where.open_input_file(path) as f:
        f.seek(at)
        return _parsed(_read_frame(f))


def _parsed(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, known, width = struct.unpack_from("<qBB", payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=10).astype("<u4")


def write_records(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)``, each ended by ``end_id``, in ascending doc_id order.

    Returns one row per file: its path, its place in the order, its records and
    tokens.  A null or empty text gives a record of the end id alone; a null
    doc_id comes first; repeated rows give repeated records; further columns
    are ignored.  Each attempt of a task writes files of its own names, and only
    those of the attempt that succeeded are listed.
    """
    spark, path = docs.sparkSession, tokenizer or tokenizer_path()
    folder = folder or new_run_dir(spark, "records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        where, base = _opened(folder)
        where.create_dir(base, recursive=True)
        name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
        width = 2 if max(end_id, encoder(path).tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        end, at, offsets, n_tokens, out = np.array([end_id], f"<u{width}").tobytes(), 0, [], 0, None
        for batch in batches:
            out = out or where.open_output_stream(f"{base}/{name}.records")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(path).encode(batch.column("text"))):
                record = frame(struct.pack("<qBB", doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes() + end)
                out.write(record)
                offsets.append(at)
                at += len(record)
                n_tokens += len(ids) + 1
        if out:
            out.close()
            with where.open_output_stream(f"{base}/{name}.index") as f:
                f.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}.records"], "shard": [shard], "n_records": [len(offsets)], "n_tokens": [n_tokens]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = tasks(spark)
    files = rows.repartitionById(parts, range_of(docs, "doc_id", parts)).sortWithinPartitions("doc_id").mapInArrow(write, FILES)
    listed = f"{new_run_dir(spark, 'record-files')}/rows"
    files.write.parquet(listed)
    return spark.read.schema(FILES).parquet(listed)


def read_records(files: DataFrame) -> DataFrame:
    """Every record of the listed files: doc_id, start (tokens of all records before it), ids (binary, uint32).

    Both checksums of each record are verified.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("file", "shard", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                where, path = _opened(file)
                rows, size = [], 0
                with where.open_input_stream(path, buffer_size=1 << 20) as f:
                    while (payload := _read_frame(f)) is not None:
                        doc_id, ids = _parsed(payload)
                        rows.append((doc_id, start, ids.tobytes()))
                        start, size = start + len(ids), size + len(payload)
                        if size >= _BATCH_BYTES:
                            yield made(rows)
                            rows, size = [], 0
                if rows:
                    yield made(rows)

    return placed.repartitionByRange(max(1, files.count()), "shard").mapInArrow(read, "doc_id long, start long, ids binary")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as record files, read them back, and describe each record."""
    records = read_records(write_records(spark.read.parquet(f"{folder}/documents.parquet")))
    return records.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
