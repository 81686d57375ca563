"""Token ids of a corpus as compressed, checksummed files in document order, and back."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from attention_curves.llm import range_coder
from attention_curves.llm.batches import texts_of
from attention_curves.llm.token_counts import tokenizer_path
from attention_curves.llm.word_ids import SpacedEncoder, worker_encoder

SEGMENT = 1000 * range_coder.BLOCK  # ids coded side by side
SEGMENTS = "shard int, start bigint, n_ids bigint, doc_ids binary, lengths binary, blocks array<binary>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Every task sorts and writes its own range of documents.  A file holds
    segments: the documents' ids and lengths, and blocks of token ids that can be
    decoded and checked one by one (see ``range_coder``).  Files lie in a Parquet
    folder, so any storage that Spark writes to will do and a failed task leaves
    nothing behind.

    A null text counts as empty.  Repeated rows are written as often as they
    come; rows without a ``doc_id`` come first.  Other columns are ignored.
    """
    tokenizer = tokenizer or tokenizer_path("byte_bpe_50k.json")
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches):
        encoder, shard, start = worker_encoder(SpacedEncoder, tokenizer), TaskContext.get().partitionId(), 0

        def segment(held):
            ids = np.frombuffer(b"".join(x for _, x in held), np.uint32)
            lengths = np.array([len(x) // 4 for _, x in held], np.uint32)
            doc_ids = pa.array([d for d, _ in held], pa.int64())
            known = np.array([d is not None for d, _ in held], np.uint8)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([known.tobytes() + doc_ids.fill_null(0).to_numpy().tobytes()], pa.binary()), pa.array([lengths.tobytes()], pa.binary()),
                 pa.array([range_coder.encode(ids)], pa.list_(pa.binary()))],
                names=["shard", "start", "n_ids", "doc_ids", "lengths", "blocks"]), len(ids)

        held, size = [], 0
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), texts_of(batch)
            for at in range(0, len(texts), 500):
                for doc, found in zip(ids[at:at + 500], encoder.encode(texts[at:at + 500])):
                    held.append((doc, found + end))
                    size += len(found) // 4 + 1
                    if size >= SEGMENT:
                        out, n = segment(held)
                        yield out
                        start, held, size = start + n, [], 0
        if held:
            yield segment(held)[0]

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SEGMENTS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode the files of ``write_tokens``: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian
    unsigned 32-bit numbers and ``ids_crc32`` is their checksum.  A damaged block
    raises an error.
    """
    schema = "doc_id bigint, shard int, within bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
                n, stops = len(lengths), np.cumsum(lengths)
                data = range_coder.decode(row["blocks"]).astype(np.uint32)
                unknown, doc_ids = np.frombuffer(row["doc_ids"], np.uint8, n) == 0, np.frombuffer(row["doc_ids"], np.int64, offset=n)
                for at in range(0, n, 2000):
                    part = slice(at, at + 2000)
                    ids = [data[b - k:b].tobytes() for b, k in zip(stops[part].tolist(), lengths[part].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[part], mask=unknown[part]), pa.array([row["shard"]] * len(ids), pa.int32()),
                         pa.array(row["start"] + (stops - lengths)[part]), pa.array(lengths[part]),
                         pa.array([zlib.crc32(x) for x in ids], pa.int64()), *([pa.array(ids, pa.binary())] if with_ids else [])], names=names)

    segments = spark.read.parquet(path)
    # One row per writing task: the running sum is over a list as short as the list of files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (segments.groupBy("shard").agg(F.sum("n_ids").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return (segments.mapInArrow(run, schema).join(shards, "shard")
            .select("doc_id", (F.col("base") + F.col("within")).alias("start"), *names[3:]))
