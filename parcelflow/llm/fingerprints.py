"""Fingerprints of texts from prefix polynomial hashes.

The hashes of all prefixes of a text are running sums of its code points,
weighted by powers of a base, modulo a prime. From two of them follows the
hash of any span, so two spans are compared in one step, and the longest
common extension of two positions is found by binary search.

A fingerprint keeps the text's length, its hash, and the hashes of beginnings
and endings at lengths that grow by a fixed ratio. Two fingerprints alone
then tell, by the same search, about how much two texts share at both ends.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import blocks
from parcelflow.sources.tables import read_table

_PRIMES = (np.uint64(2147483647), np.uint64(2147483629))
_BASES = (np.uint64(911382323), np.uint64(972663749))


_powers_so_far: dict[tuple[int, bool], np.ndarray] = {}


def _powers(which: int, size: int, inverse: bool = False) -> np.ndarray:
    """At least ``size`` powers of a base, or of its inverse, modulo its prime; kept and doubled as needed."""
    prime, out = _PRIMES[which], _powers_so_far.get((which, inverse), np.ones(1, np.uint64))
    if len(out) < size:
        base = np.uint64(pow(int(_BASES[which]), -1, int(prime))) if inverse else _BASES[which]
        while len(out) < size:
            out = np.concatenate([out, out * (out[-1] * base % prime) % prime])
        _powers_so_far[which, inverse] = out
    return out


@lru_cache(maxsize=1)
def _lengths() -> np.ndarray:
    """1, 2, 3, ... and then about four lengths for each doubling."""
    out = [1]
    while out[-1] < 1 << 34:
        out.append(max(out[-1] + 1, int(out[-1] * 2**0.25)))
    return np.array(out)


class PrefixHashes:
    """Prefix hashes of one text, for comparing its spans with those of other texts."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self.sums = []
        for which, prime in enumerate(_PRIMES):
            terms = points * _powers(which, self.size)[: self.size] % prime
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % prime]))

    def span(self, start, end) -> np.ndarray:
        """62-bit hashes of the spans from start to end; equal spans have equal hashes wherever they stand."""
        start, end = np.atleast_1d(start), np.atleast_1d(end)
        out = []
        for which, (prime, sums) in enumerate(zip(_PRIMES, self.sums)):
            # Dividing by base ** start puts every span at the same place.
            back = _powers(which, self.size + 1, inverse=True)[start]
            out.append((sums[end] + prime - sums[start]) % prime * back % prime)
        return out[0] << np.uint64(31) | out[1]

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """Length of the longest span that starts here in this text and there in the other."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.span(at, at + middle)[0] == other.span(other_at, other_at + middle)[0]
            low, high = (middle, high) if same else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        """Length, hash of the whole text, and 24 bits for each beginning and ending that is kept."""
        kept = _lengths()[: np.searchsorted(_lengths(), self.size, "right")]
        ends = np.concatenate([self.span(np.zeros_like(kept), kept), self.span(self.size - kept, np.full_like(kept, self.size))])
        short = (ends % np.uint64(16777213)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
        return f"{self.size:x}.{int(self.span(0, self.size)[0]):016x}.{base64.b64encode(short).decode()}"


def likeness(one: str, two: str) -> float:
    """Share of the longer text that both have at their beginnings and endings, from their fingerprints alone.

    1 for equal texts only; otherwise a lower bound, at most a fifth too low.
    """
    if one == two:
        return 1.0
    (size_a, _, a), (size_b, _, b) = (x.split(".") for x in (one, two))
    size_a, size_b = int(size_a, 16), int(size_b, 16)
    a, b = (np.frombuffer(base64.b64decode(x), np.uint8).reshape(2, -1, 3) for x in (a, b))
    shared, kept = 0, min(a.shape[1], b.shape[1])
    for side in (0, 1):
        low, high = 0, kept
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if (a[side, middle - 1] == b[side, middle - 1]).all() else (low, middle - 1)
        shared += int(_lengths()[low - 1]) if low else 0
    return min(shared, min(size_a, size_b), max(size_a, size_b) - 1) / max(size_a, size_b, 1)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows (bucket, place, doc_id, text) such that each text's next one, by falling doc_id, follows in its bucket.

    Texts are shuffled once. Buckets are ranges of doc_id; the first row of a
    bucket is sent to the one before as well, with place 1, as the row that
    follows its last. The first row of all follows the last of all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    wanted = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.select(F.percentile_approx("doc_id", F.lit([i / wanted for i in range(1, wanted)]), F.lit(100 * wanted)).alias("at")).first()["at"] or []
    limits = np.unique(np.array(limits, np.int64))

    @F.arrow_udf("int")
    def bucket_of(ids: pa.Array) -> pa.Array:
        known = np.searchsorted(limits, ids.fill_null(0).to_numpy(), "right")
        return pa.array(np.where(ids.is_null().to_numpy(False), len(limits) + 1, len(limits) - known), pa.int32())

    firsts = sorted((r.bucket, r.first) for r in docs.select("doc_id", bucket_of("doc_id").alias("bucket")).groupBy("bucket").agg(F.max("doc_id").alias("first")).collect())
    follows = spark.createDataFrame([(first, firsts[i - 1][0], bucket) for i, (bucket, first) in enumerate(firsts)], "first long, into int, own int")
    placed = docs.withColumn("bucket", bucket_of("doc_id"))
    heads = (
        placed.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("bucket") == F.col("own")))
        .groupBy("into", "doc_id").agg(F.min("text").alias("text"))
        .select(F.col("into").alias("bucket"), F.lit(1).alias("place"), "doc_id", "text")
    )
    rows = placed.select("bucket", F.lit(0).alias("place"), "doc_id", "text").union(heads)
    return rows.repartition("bucket").sortWithinPartitions("bucket", "place", F.desc_nulls_last("doc_id"), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text), and of an edited form of it.

    In the edited text the last half (rounded down) gives way to as many code
    points from the start of the next document, by falling doc_id; the first
    follows the last. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the likeness of a text's
    fingerprint to that of its edited form and of the next text. A null text
    counts as empty. Rows of one doc_id follow each other by text, null ids
    come last; a single row is its own next document.
    """
    import hashlib

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches) -> Iterator[pa.RecordBatch]:
        held = None
        for part in blocks(batches):
            out = []
            for bucket, place, doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                print_ = PrefixHashes(text).fingerprint()
                if held and held[0] == bucket:
                    _, own_id, own, own_print = held
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    edited_print = PrefixHashes(edited).fingerprint()
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_print, edited_print, likeness(own_print, edited_print), likeness(own_print, print_)))
                held = None if place else (bucket, doc_id, text, print_)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 7, kinds)], names)

    return with_next_text(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and how they change when half of a text does."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
