"""Token ids of a corpus in Arrow files that can be mapped into memory.

A file holds equal-length sequences: ``ids`` and ``mask`` are fixed-size lists, so any
sequence is found by its number and read without a copy. Documents follow each other in
ascending id without padding between them; only the last sequence of a file is filled
up, with a false mask. Ids take 16 bits each where the vocabulary allows. ``documents`` lists the documents that end in a sequence and where.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillscope.llm.texts import tidy
from drillscope.llm.tokens import encoding, token_blocks, vocabulary_size
from drillscope.session import materialize

#: Sequences of a record batch.
BATCH = 512


def file_schema(size: int, ids: pa.DataType) -> pa.Schema:
    ends = pa.list_(pa.struct([("doc", pa.int64()), ("end", pa.int32())]))
    return pa.schema([("ids", pa.list_(ids, size)), ("mask", pa.list_(pa.bool_(), size)), ("documents", ends)])


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given by path or URI, and the path there."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = f"file://{folder.removeprefix('file:')}"
    return fs.FileSystem.from_uri(folder)


def _sequences(ids: np.ndarray, docs: list[tuple[int | None, int]], schema: pa.Schema) -> pa.RecordBatch:
    """Ids from a sequence's start on, the last sequence filled up; ``docs`` has (document, end among the ids)."""
    size = schema.field("ids").type.list_size
    n = -(-len(ids) // size)
    full, mask = np.zeros(n * size, schema.field("ids").type.value_type.to_pandas_dtype()), np.arange(n * size) < len(ids)
    full[:len(ids)] = ids
    end = np.array([e for _, e in docs], np.int64)
    offsets = np.searchsorted(end, np.arange(n + 1) * size, "right")
    offsets[0] = 0
    entries = pa.StructArray.from_arrays([pa.array([d for d, _ in docs], pa.int64()), pa.array(end - np.maximum(end - 1, 0) // size * size, pa.int32())], ["doc", "end"])
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(full), size), pa.FixedSizeListArray.from_arrays(pa.array(mask), size),
                            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries).cast(schema.field("documents").type)], schema=schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, size: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the corpus and return its files in order: (file, start, tokens), ``start`` counting the tokens before a file.

    ``folder`` must be shared by all executors. Each task writes one file for a range of ids, in
    pieces, under a name of its own; if it is run again, only the file of the run that succeeded is
    listed. Null texts count as empty, rows without an id come first, and an empty table gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = store(folder)
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.arrow"
        schema = file_schema(size, pa.uint16() if vocabulary_size(tokenizer) <= 1 << 16 else pa.uint32())
        out, ids, ends, total = None, np.zeros(0, np.uint32), [], 0
        for batch in batches:
            doc = batch.column("doc").to_pylist()
            for rows, new, offsets in token_blocks(batch.column("text"), tokenizer, end_id):
                if out is None:
                    sink = place.open_output_stream(f"{path}/{name}")
                    out = pa.ipc.new_file(sink, schema)
                ends += zip(doc[rows], (offsets[1:] + len(ids)).tolist())
                ids = np.concatenate([ids, new])
                total += len(new)
                while len(ids) > BATCH * size:
                    cut = BATCH * size
                    done = sum(e <= cut for _, e in ends)
                    out.write_batch(_sequences(ids[:cut], ends[:done], schema))
                    ids, ends = ids[cut:], [(d, e - cut) for d, e in ends[done:]]
        if out is not None:
            out.write_batch(_sequences(ids, ends, schema))
            out.close()
            sink.close()
            yield pa.record_batch({"part": pa.array([task.partitionId()], pa.int32()), "file": [name], "tokens": [total]})

    place, path = store(folder)
    place.create_dir(path, recursive=True)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    files = materialize(texts.repartitionByRange("doc").sortWithinPartitions("doc").mapInArrow(encoding(write), "part int, file string, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row for each file
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc, start, n_tokens, ids) of every document in files listed by ``write_token_files``.

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id included.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = store(folder)
        for name, start in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            with place.open_input_file(f"{path}/{name}") as source:
                file = pa.ipc.open_file(source)
                held: list[np.ndarray] = []
                for i in range(file.num_record_batches):
                    batch = file.get_batch(i)
                    size = batch.schema.field("ids").type.list_size
                    ids = batch.column("ids").flatten().to_numpy()[batch.column("mask").flatten().to_numpy(zero_copy_only=False)].astype("<u4")
                    ends = batch.column("documents")
                    row = np.repeat(np.arange(len(batch)), ends.value_lengths().to_numpy())
                    end = ends.flatten().field("end").to_numpy() + row * size
                    if len(end):
                        joined = np.concatenate([*held, ids])
                        shift = len(joined) - len(ids)
                        bounds = np.concatenate([[0], end + shift])
                        binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(end), [None, pa.py_buffer(bounds * 4), pa.py_buffer(joined)])
                        yield pa.record_batch([ends.flatten().field("doc"), pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), binary.cast(pa.binary())],
                                              names=["doc", "start", "n_tokens", "ids"])
                        start += int(bounds[-1])
                        held, ids = [], joined[bounds[-1]:]
                    held.append(ids)

    # As many tasks as files: the rows are too small for Spark to see the work behind them.
    return files.repartition(max(1, files.count()), "file").mapInArrow(tidy(read), "doc long, start long, n_tokens long, ids binary")


def scratch_folder(root: str) -> str:
    """A new name under a shared folder."""
    return f"{root.rstrip('/')}/tokens-{uuid.uuid4().hex}"


def delete_folder(folder: str) -> None:
    place, path = store(folder)
    place.delete_dir(path)
