"""Documents of flat token files, found by their separators.

A token file is one long row of token ids in which a separator ends each
document; nothing says where documents start. Files are read in blocks. Each
block is searched for separators at once, and the documents that cross a
border are put together with running sums over the blocks of a file, for which
three numbers of each block suffice.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.words import lists
from parcelflow.llm.workspace import Workspace

_TASK_BYTES = 128 << 20
_ROW_BYTES = 2_000_000_000  # a row of Spark holds less than 2 GiB


def _open(path: str) -> pa.NativeFile:
    """A file by the name that Spark lists it under."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, name = fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
    return store.open_input_file(name)


def _read_ranges(files: DataFrame, block_bytes: int) -> DataFrame:
    """Blocks of ``files`` (file, length), dealt over the tasks; each task reads the bytes of its own blocks only."""

    def run(batches):
        for batch in batches:
            for path, number in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                with _open(path) as file:
                    tokens = file.read_at(min(block_bytes, file.size() - number * block_bytes), number * block_bytes)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([number], pa.int32()), pa.array([tokens], pa.binary())], ["file", "block", "tokens"])

    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-size // _TASK_BYTES))
    return files.select("file", _block_numbers(block_bytes)).repartition(tasks).mapInArrow(run, "file string, block int, tokens binary")


def _block_numbers(block_bytes: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes).cast("int"))).alias("block")


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 4 << 20) -> DataFrame:
    """(file, block, tokens) of all files below ``path``, in blocks of ``block_bytes`` (a multiple of the token width).

    Files may have any size. Those of a local or mounted folder are read in
    parallel by byte ranges. In other stores only files too large for one row
    are, as that needs a store that Arrow can open; Spark reads the rest.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    listed = files.select(F.col("path").alias("file"), "length")
    first = listed.first()
    if first is None or first.file.startswith("file:"):
        return _read_ranges(listed, block_bytes)
    whole = files.where(F.col("length") < _ROW_BYTES).select(F.col("path").alias("file"), _block_numbers(block_bytes), "content")
    whole = whole.select("file", "block", F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("tokens"))
    return whole.union(_read_ranges(listed.where(F.col("length") >= _ROW_BYTES), block_bytes))


def count_document_tokens(token_blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(file, document, first_token, n_tokens) of every document in ``token_blocks`` (file, block, tokens).

    ``tokens`` holds little-endian ids of ``width`` bytes (2 or 4); blocks of
    a file follow each other by number, gaps allowed. Documents are numbered
    from 0 in each file; the separator counts to none. Two separators in a row
    enclose an empty document; tokens after the last one are a document too.
    Null and empty blocks hold nothing. A repeated block number is an error in
    the input: such blocks follow each other in no fixed order.
    """
    kind = f"<u{width}"

    def run(batches):
        for batch in batches:
            found = [np.frombuffer(x.as_py() or b"", kind) for x in batch.column("tokens")]
            ends = [np.flatnonzero(x == separator) for x in found]
            lengths = [np.diff(x, prepend=-1) - 1 for x in ends]  # of the first one, the tokens in this block only
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), pa.array([len(x) for x in found], pa.int64()), lists(ends), lists(lengths)], ["file", "block", "size", "ends", "lengths"])

    work = Workspace(token_blocks.sparkSession, "token-files")
    rows = token_blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "tokens")
    scanned = work.save(rows.mapInArrow(run, "file string, block long, size long, ends array<long>, lengths array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = scanned.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    sums = sums.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn("last", F.col("start") + F.col("last"))
    sums = sums.withColumn("document", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("previous", F.coalesce(F.max("last").over(before), F.lit(-1)))

    ended = scanned.select("file", "block", F.posexplode(F.arrays_zip("ends", "lengths")).alias("at", "ended")).select("file", "block", "at", "ended.*")
    carried = F.when(F.col("at") == 0, F.col("start") - F.col("previous") - 1).otherwise(0)
    whole = ended.join(sums, ["file", "block"]).select(
        "file", (F.col("document") + F.col("at")).alias("document"), (F.col("start") + F.col("ends") - F.col("lengths") - carried).alias("first_token"), (F.col("lengths") + carried).alias("n_tokens")
    )
    files = sums.groupBy("file").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("first_token"), F.sum("size").alias("size"))
    rest = files.select("file", "document", "first_token", (F.col("size") - F.col("first_token")).alias("n_tokens")).where("n_tokens > 0")
    return whole.union(rest)
