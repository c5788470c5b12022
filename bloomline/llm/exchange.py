"""Ask the whole corpus about the n-grams of each document, in one compact exchange.

Documents are handled in blocks of a few megabytes. Each block sends its
distinct fingerprints, as packed columns, to the bucket that owns them; a
bucket sees every block's question about a fingerprint together, answers
all of them, and the answers meet the block's text again. A fingerprint
that a third of all documents hold reaches its bucket once per block, not
once per document, and no task holds more than a bucket or a block.

The documents are read twice, so they must come from stored tables or
another plan that gives the same rows in the same order each time; a
mismatch is detected and raised, never scored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

BLOCK_BYTES = 4 << 20


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, last: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    With ``last``, nothing reads ``df`` itself again, and what was shuffled
    for it leaves the disk at once, not at some later garbage collection.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true" if last else before)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch of (id, text) rows into parts of about ``size`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, size):
            yield number, part
            number += 1


def pack(columns: list[np.ndarray]) -> bytes:
    """Columns of equal length as byte planes, which the shuffle's compression shrinks."""
    return b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T).tobytes() for c in columns)


def unpack(data: bytes, kinds: list[str]) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        planes = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
        at += n * size
    return out


def squeeze(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True)


def pack_sorted(columns: list[np.ndarray]) -> bytes:
    """Like ``pack``, smaller where the first column ascends: the gaps between its values take its place."""
    return squeeze(pack([np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]]))


def unpack_sorted(data: bytes, kinds: list[str]) -> list[np.ndarray]:
    gaps, *rest = unpack(unsqueeze(data), kinds)
    return [np.cumsum(gaps, dtype=gaps.dtype), *rest]


def pack_rows(columns: list[np.ndarray]) -> bytes:
    """Like ``pack``, smaller where few combinations of values make up most rows: each row's values lie side by side."""
    return squeeze(np.rec.fromarrays(columns).tobytes())


def unpack_rows(data: bytes, kinds: list[str]) -> list[np.ndarray]:
    rows = np.frombuffer(unsqueeze(data), [(f"f{i}", k) for i, k in enumerate(kinds)])
    return [np.ascontiguousarray(rows[name]) for name in rows.dtype.names]


def exchange(docs: DataFrame, asks: list[list[str]], replies: list[list[str]], ask: Callable, answer: Callable,
             finish: Callable, schema: str, totals: int = 0, compact: bool = False) -> DataFrame:
    """Rows that ``finish`` makes of each block of ``docs`` (two columns: id, text).

    ask(block) -> (state, [(route, columns)]): for each kind of question
    the uint32 that picks its bucket and its columns, typed as in ``asks``.
    answer([columns], [source]) -> ([columns], [numbers]): over one
    bucket, the reply to each question, typed as in ``replies``, and
    numbers whose sums over all buckets reach ``finish`` as ``totals``.
    finish(block, state, [columns], totals) -> table.
    ``compact`` spends more time on compression to keep less on disk; the
    first column of every question must ascend, and so must its route.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = range(len(asks))
    small = np.uint16 if buckets < 1 << 16 else np.uint32
    size = BLOCK_BYTES * (2 if compact else 1)  # fewer fingerprints repeat between larger blocks
    pack_ask, unpack_ask = (pack_sorted, unpack_sorted) if compact else (pack, unpack)
    pack_reply, unpack_reply = (pack_rows, unpack_rows) if compact else (pack, unpack)

    def dealt(route):
        bucket = ((route.astype(np.uint64) * np.uint64(buckets)) >> np.uint64(32)).astype(small)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def send(batches):
        for number, block in _blocks(batches, size):
            rows = []
            for kind, (route, columns) in enumerate(ask(block)[1]):
                order, cut = dealt(route)
                columns = [c[order] for c in columns]
                rows += [(b, kind, pack_ask([c[cut[b] : cut[b + 1]] for c in columns]))
                         for b in np.flatnonzero(np.diff(cut))]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                pa.array([number] * len(rows), pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                ["bucket", "kind", "block", "data"])

    def reply(table):
        bucket, kind = table["bucket"][0].as_py(), table["kind"].to_numpy()
        block, data = table["block"].to_numpy(), table["data"]
        rows, columns, sources = [], [], []
        for k in kinds:
            own = np.flatnonzero(kind == k)
            parts = [unpack_ask(data[int(i)].as_py(), asks[k]) for i in own]
            rows.append((own, np.cumsum([0, *(len(p[0]) for p in parts)])))
            columns.append([np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, t) for t in asks[k]])
            sources.append(np.repeat(np.arange(len(parts)), np.diff(rows[-1][1])))
        said, numbers = answer(columns, sources)
        out = [(int(block[i]), k, pack_reply([c[a:b] for c in said[k]]))
               for k in kinds for i, a, b in zip(rows[k][0], rows[k][1], rows[k][1][1:])]
        numbers = [[float(x) for x in numbers]] + [None] * (len(out) - 1)
        return pa.table({"block": pa.array([r[0] for r in out], pa.int64()), "bucket": pa.array([bucket] * len(out), pa.int32()),
                         "kind": pa.array([r[1] for r in out], pa.int32()), "data": pa.array([r[2] for r in out], pa.binary()),
                         "numbers": pa.array(numbers, pa.list_(pa.float64()))})

    def home(batches):
        for number, block in _blocks(batches, size):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd" if compact else None)) as out:
                out.write_batch(block)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["block", "data"])

    answers = (docs.mapInArrow(send, "bucket int, kind int, block long, data binary").groupBy("bucket")
               .applyInArrow(reply, "block long, bucket int, kind int, data binary, numbers array<double>"))
    sums = [0.0] * totals
    if totals:
        answers = saved(answers, "answers", last=True)
        row = answers.where("numbers IS NOT NULL").agg(*[F.sum(F.col("numbers")[i]) for i in range(totals)]).first()
        sums = [x or 0.0 for x in row]

    def meet(blocks, answers):
        tables, order = [], np.lexsort((answers["bucket"].to_numpy(), answers["kind"].to_numpy()))
        kind = answers["kind"].to_numpy()[order]
        said = [[unpack_reply(answers["data"][int(i)].as_py(), replies[k]) for i in order[kind == k]] for k in kinds]
        for data in blocks["data"]:
            block = pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks()
            block = block.to_batches()[0]
            state, questions = ask(block)
            got = []
            for k, (route, _) in enumerate(questions):
                place, columns = dealt(route)[0], []
                for c, t in enumerate(replies[k]):
                    flat = np.concatenate([p[c] for p in said[k]]) if said[k] else np.zeros(0, t)
                    if len(flat) != len(route):
                        raise RuntimeError("the documents changed between two reads; store them as a table first")
                    column = np.empty_like(flat)
                    column[place] = flat
                    columns.append(column)
                got.append(columns)
            tables.append(finish(block, state, got, sums))
        return pa.concat_tables(tables) if tables else empty

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    empty = to_arrow_schema(_parse_datatype_string(schema)).empty_table()
    blocks = docs.mapInArrow(home, "block long, data binary")
    return (blocks.groupBy("block").cogroup(answers.drop("numbers").groupBy("block"))
            .applyInArrow(meet, schema))
