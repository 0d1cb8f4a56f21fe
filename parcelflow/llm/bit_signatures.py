"""Near duplicates by SimHash fingerprints that differ in a few bits.

Three differing bits, cut into two halves, leave one half with one differing
bit at most. So the index lists every fingerprint by each half as it is and
with one of its bits left out: two fingerprints that link stand in a common
list. Lists are joined on equal keys, and their members are verified by
counting differing bits.

Few words of a common kind can fill a list. One that is too long to compare is
listed again by the halves of the bits that its members do not share yet. The
third such cut leaves eleven free bits, so no list is longer than 2,048.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.components import connected_components
from parcelflow.llm.words import blocks
from parcelflow.llm.workspace import Workspace
from parcelflow.sources.tables import read_table

MOST_APART = 3
_SEED = 42
_CHUNK = 1 << 16  # shingles hashed at once
_SHORT_LIST, _LONGEST_LIST = 32, 4096


def simhash(text: str | None, k: int = 3) -> int:
    """64 majority bits over the hashes of all ``k``-word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(k, len(words))
    total, ones = len(words) - size + 1 if words else 0, np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = words[at : at + _CHUNK + size - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in zip(*(part[i:] for i in range(size)))]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, k: int = 3) -> DataFrame:
    """(doc_id, fingerprint: long) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            prints = np.array([simhash(t, k) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _listed(members: DataFrame, width: int) -> DataFrame:
    """Members (list, free, fingerprint) by both halves of their ``width`` free bits, whole and without one bit.

    ``free`` is the first of the bits that the members of a list do not share.
    """
    half = width // 2
    rows = members.select("*", F.explode(F.array(F.lit(0), F.lit(half))).alias("side")).select("*", F.explode(F.sequence(F.lit(0), F.lit(half))).alias("bit"))
    # Bit number ``half`` lies outside the half, which leaves it whole.
    value = F.expr(f"shiftrightunsigned(fingerprint, free + side) & {(1 << half) - 1} & ~shiftleft(1L, bit)")
    return rows.select(F.xxhash64("list", "free", "side", "bit", value).alias("list"), (F.col("free") + half - F.col("side")).alias("free"), "fingerprint")


def _links_in_list(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Enough links between the members of one list to connect all that are connected in it."""
    left = prints
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            one = found.pop()
            near = np.bitwise_count(left ^ one) <= MOST_APART
            yield from ((one, other) for other in left[near])
            found.extend(left[near])
            left = left[~near]


def _verified(lists: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between members of equal lists; rows come sorted by list."""
    starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
    sizes = np.diff(np.append(starts, len(lists)))
    a, b = [], []
    size = np.repeat(sizes, sizes)
    in_short = np.flatnonzero((size > 1) & (size <= _SHORT_LIST))
    short_lists, short = lists[in_short], prints[in_short]
    for step in range(1, min(_SHORT_LIST, int(sizes.max(initial=0)))):
        near = (short_lists[step:] == short_lists[:-step]) & (np.bitwise_count(short[step:] ^ short[:-step]) <= MOST_APART)
        a.append(short[:-step][near]), b.append(short[step:][near])
    for start, n in zip(starts[sizes > _SHORT_LIST], sizes[sizes > _SHORT_LIST]):
        links = np.array([*_links_in_list(prints[start : start + n])], np.uint64).reshape(-1, 2)
        a.append(links[:, 0]), b.append(links[:, 1])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _compared(members: DataFrame) -> DataFrame:
    """Links (a, b) in the lists of ``members``; rows of lists too long to compare come back with ``list`` and ``free`` set."""

    def batch(a, b, lists=None, free=None):
        columns = [pa.array(np.asarray(c, np.uint64).view(np.int64)) for c in (a, b)]
        columns += [pa.nulls(len(a), t) if c is None else pa.array(c, t) for c, t in ((lists, pa.int64()), (free, pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "list", "free"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, free, prints = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
        too_long = None
        for part in batches:
            lists = np.concatenate([lists, np.asarray(part.column("list"))])
            free = np.concatenate([free, np.asarray(part.column("free"))])
            prints = np.concatenate([prints, np.asarray(part.column("fingerprint")).view(np.uint64)])
            if not len(lists):
                continue
            # The last list may go on in the next batch.
            last = int(np.searchsorted(lists, lists[-1]))
            if len(lists) - last > _LONGEST_LIST or lists[-1] == too_long:
                too_long = lists[-1]
                yield batch(prints[last:], prints[last:], lists[last:], free[last:])
                lists, free, prints = lists[:last], free[:last], prints[:last]
            done = len(lists) if lists[last:].size == 0 else last
            yield batch(*_verified(lists[:done], prints[:done]))
            lists, free, prints = lists[done:], free[done:], prints[done:]
        yield batch(*_verified(lists, prints))

    return members.repartition("list").sortWithinPartitions("list").mapInArrow(run, "a long, b long, list long, free int")


def near_duplicates(docs: DataFrame, k: int = 3) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and group documents by links of three bits or fewer.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links reach. Other columns of ``docs`` play no part. Null,
    empty and blank texts have the fingerprint zero and link like others.
    Repeated rows each come back. A null doc_id takes part; a group of such
    rows only has a null component_id.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    prints = work.save(simhashes(docs, k), "fingerprints")
    distinct = work.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    members = distinct.select(F.lit(0).cast("long").alias("list"), F.lit(0).alias("free"), "fingerprint")
    edges, width = None, 64
    while width > 8:
        found = work.save(_compared(_listed(members, width)), f"links-{width}")
        new = found.where("list is null").select("a", "b")
        edges = new if edges is None else edges.union(new)
        members = found.where("list is not null").select("list", "free", F.col("a").alias("fingerprint"))
        width //= 2
        if not members.limit(1).count():
            break
    labels = connected_components(edges, work, "components").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = work.save(labelled.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose SimHash fingerprints over three-word shingles almost agree."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
