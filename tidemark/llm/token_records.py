"""Token ids in binary record files, with an index that finds every record for shuffled reads.

A record frames the ids of one document in the TFRecord layout: 8 bytes of length, the masked
CRC-32C of those, the data and its masked CRC-32C, all little-endian.  The data is the number of
ids in 4 bytes, then the ids, in 2 bytes each where the vocabulary allows it and else in 4, filled
up with zeros to a multiple of 4 bytes.  The index is a Parquet table beside the files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.checksums import crc32c, masked
from tidemark.llm.storage import documents
from tidemark.llm.tokens import default_tokenizer, word_ids
from tidemark.session import fresh_location

#: Words of 4 bytes before and after the data of a record.
HEADER_WORDS, FOOTER_WORDS = 3, 1
#: Words that a worker remembers while it writes, up to twice; nothing else needs its memory.
REMEMBERED_WORDS = 400_000
#: A task reads or writes about so many bytes at once.
BLOCK_BYTES = 4 << 20
INDEX_DDL = "part int, file string, offset long, n_bytes long, start_in_part long, n_tokens long, doc_id long"


def _opened(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path there."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def serialized(ids: np.ndarray, short: bool) -> np.ndarray:
    """The data of a record with these ids, as 32-bit words; ``short`` ids take 2 bytes."""
    data = np.zeros(1 + (-(-len(ids) // 2) if short else len(ids)), "<u4")
    data[0] = len(ids)
    data[1:].view("<u2" if short else "<u4")[: len(ids)] = ids
    return data


def deserialized(data: np.ndarray) -> np.ndarray:
    """The ids in the data of a record.  A single id reads alike in 2 and in 4 bytes."""
    n, ids = int(data[0]), data[1:]
    return ids if len(ids) == n else ids.view("<u2")[:n].astype("<u4")


def framed(records: list[np.ndarray]) -> np.ndarray:
    """The data of records as one array of 32-bit words, each with its length and checksums."""
    lengths = [np.array([4 * len(r) & 0xFFFFFFFF, 4 * len(r) >> 32], np.uint32) for r in records]
    sums = masked(crc32c(lengths + records))
    parts = zip(lengths, sums[: len(records), None], records, sums[len(records) :, None])
    return np.concatenate([x for part in parts for x in part])


def unframed(words: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """The data of records that follow each other, of ``sizes`` words each; damage raises an error."""
    starts = np.cumsum([0, *sizes])
    records = [words[s + HEADER_WORDS : s + n - FOOTER_WORDS] for s, n in zip(starts, sizes)]
    if len(words) != starts[-1] or not np.array_equal(framed(records), words):
        raise ValueError("a record is damaged, or the index belongs to another file")
    return records


def _blocks(sizes: list[int]) -> Iterator[slice]:
    """Cut a list into slices of about ``BLOCK_BYTES``, given the bytes of each item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > BLOCK_BYTES:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if sizes:
        yield slice(start, len(sizes))


def write_token_records(docs: DataFrame, path: str, end_id: int = 1, tokenizer_path: str | None = None) -> None:
    """Write each document's token ids, then ``end_id``, to record files in ascending order of doc_id.

    Documents are sorted over all tasks, and each task writes one file under a name of its own.
    Only files of tasks that finished are in the index, so a repeated or lost task leaves no
    record twice.  Rows without doc_id come first, rows that share one are ordered by a hash of
    their text.  Null texts count as empty: their record holds only ``end_id``.  No rows give
    an empty index; other columns are ignored.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    files = f"{path}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, out, offset, tokens = word_ids(tokenizer_json.value, REMEMBERED_WORDS), None, 0, 0
        short = max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tfrecord"
        for batch in batches:
            texts = batch["text"].to_pylist()
            for block in _blocks([len(t or "") for t in texts]):
                if out is None:
                    system, folder = _opened(files)
                    system.create_dir(folder)
                    out = system.open_output_stream(f"{folder}/{name}")
                ids = [known.of_text(t, end) for t in texts[block]]
                data = [serialized(i, short) for i in ids]
                out.write(framed(data).tobytes())
                sizes, n_bytes = np.array([len(i) for i in ids]), np.array([4 * (len(d) + HEADER_WORDS + FOOTER_WORDS) for d in data])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(sizes), pa.int32()),
                    "file": [name] * len(sizes),
                    "offset": offset + np.cumsum(n_bytes) - n_bytes,
                    "n_bytes": n_bytes,
                    "start_in_part": tokens + np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "doc_id": batch["doc_id"][block.start : block.stop],
                })
                offset, tokens = offset + int(n_bytes.sum()), tokens + int(sizes.sum())
        if out is not None:
            out.close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(write, INDEX_DDL).write.parquet(f"{path}/index")


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: doc_id, file, offset, n_bytes, ``start`` (ids of all records before it), n_tokens."""
    index = spark.read.schema(INDEX_DDL).parquet(f"{path}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row for each file
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return index.join(F.broadcast(parts), "part").select("doc_id", "file", "offset", "n_bytes", start, "n_tokens")


def read_token_records(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` lists, in its order: doc_id, start and ``ids``, 4 bytes each.

    The index may be filtered or shuffled.  Records that follow each other in the index and in
    their file are read at once.  Lengths and checksums are verified.
    """
    files = f"{path}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _opened(files)
        opened, source = None, None
        for batch in batches:
            names, offsets, sizes = (batch[c].to_pylist() for c in ("file", "offset", "n_bytes"))
            ends = [o + n for o, n in zip(offsets, sizes)]
            for block in _blocks(sizes):
                ids, first = [], block.start
                for i in range(block.start + 1, block.stop + 1):
                    if i < block.stop and names[i] == names[first] and offsets[i] == ends[i - 1]:
                        continue
                    if names[first] != opened:
                        opened, source = names[first], system.open_input_file(f"{folder}/{names[first]}")
                    source.seek(offsets[first])
                    words = np.frombuffer(source.read(ends[i - 1] - offsets[first]), "<u4")
                    ids += map(deserialized, unframed(words, [n // 4 for n in sizes[first:i]]))
                    first = i
                columns = [batch[c][block.start : block.stop] for c in ("doc_id", "start")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([r.tobytes() for r in ids], pa.binary())], ["doc_id", "start", "ids"])

    return index.mapInArrow(read, "doc_id long, start long, ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and sum up each record.

    Returns doc_id, start, n_tokens and ids_crc32 of the ids as read.
    """
    path = fresh_location(spark, "token-records")
    write_token_records(documents(spark, tables_dir), path)
    read = read_token_records(record_index(spark, path), path)
    n_tokens = F.expr("octet_length(ids) div 4").cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
