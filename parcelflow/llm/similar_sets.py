"""Exact Jaccard join of word-shingle sets, returned as groups of linked documents.

Put the shingles of every set in one common order, rare ones first. Two sets
of similarity t or more then share a shingle among the first 1 - t of each. The
index lists sets by these shingles only, with their size and the position in
the set: members whose sizes or positions leave too little to share skip each
other without being read. What is left is first compared by parities, a few
bits for each set that differ in no more places than the sets do.

In each list one member, the pivot, is compared with every other, and members
that are then in one group need no comparison with each other. The others are
compared pair by pair, in longer lists only where sizes, positions and parities
leave few pairs. Where they leave many, as among thousands of near copies,
answers are derived from the list's centre,
the shingles that more than half of it have. Two sets can only link when their
differences from the centre share shingles early enough in a common order;
those that do are listed again. Such a list holds at most half of the one it
came from, so the loop ends soon, with no link lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.components import connected_components
from parcelflow.llm.words import blocks, lists, mix, shingles, split_words
from parcelflow.llm.workspace import Workspace
from parcelflow.sources.tables import read_table

# Lists up to this length are compared pair by pair: those of the index, and those made
# later of members that no pivot has joined.
_SHORT_LIST, _SHORT_LATER_LIST = 128, 32
# Up to this length, lists of the index are also compared pair by pair if no more pairs for
# each member can link than in a short one.
_LONGEST_PAIRED = 1 << 14
# Places of the parities that lists carry, in words of 64.
_FOLDED_WORDS = 8
# Shingles of one document in so many or more come last in the order, at most so many shingles.
_COMMON_SHARE, _MOST_COMMON = 2000, 1 << 20


class Similarity:
    """Jaccard threshold of ``percent`` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def most_apart(self, both_sizes):
        """Shingles in which two linked sets of so many shingles together can differ."""
        return both_sizes * (100 - self.percent) // (100 + self.percent)

    def index_length(self, size: int) -> int:
        """First shingles of a set of ``size`` that hold one of every set it links with."""
        return size - -(-size * self.percent // 100) + 1 if size else 0

    def parities(self, tokens: np.ndarray) -> bytes:
        """Whether an even or odd number of shingles falls on each of 512 or more places."""
        places = 1 << max((64 * _FOLDED_WORDS).bit_length() - 1, int(4 * self.most_apart(2 * len(tokens))).bit_length())
        odd = np.bincount((tokens & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(parities: bytes) -> np.ndarray:
    """Parities of the same shingles on the fewest places, as 64-bit words."""
    return np.bitwise_xor.reduce(np.frombuffer(parities, np.uint64).reshape(-1, _FOLDED_WORDS), axis=0)


def _places_apart(x: bytes, y: bytes) -> int:
    """Places in which two parities differ; the longer ones are folded to the length of the others."""
    x, y = (np.frombuffer(p, np.uint64) for p in (x, y))
    n = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(p.reshape(-1, n), axis=0) for p in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _token_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    words = split_words(texts)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(shingles(words.hash[a:b], k))


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0]) if len(tokens) else 0


def shingle_sets(docs: DataFrame, k: int, similarity: Similarity) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, parities, folded) of every row of ``docs`` (doc_id, text)."""

    def run(batches):
        for part in blocks(batches):
            sets = [(len(s), _set_id(s), similarity.parities(s)) for s in _token_sets(part.column("text"), k)]
            sizes, ids, parities = zip(*sets)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(parities, pa.binary()), lists([_folded(p) for p in parities])],
                ["doc_id", "text_hash", "n_shingles", "set_id", "parities", "folded"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id long, parities binary, folded array<long>")


def _common_shingles(docs: DataFrame, k: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents have, and their ranks from rare to common.

    They only set the order of the index, so links never depend on them. A
    shingle counts where it repeats within a few blocks of texts.
    """

    def run(batches):
        for parts in batched(blocks(batches), 4):
            sets = [s for part in parts for s in _token_sets(part.column("text"), k)]
            tokens, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1], pa.int64())], ["token", "n"])

    counts = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") * _COMMON_SHARE >= n_docs).orderBy(F.desc("n"), "token").limit(_MOST_COMMON).toArrow()
    tokens = common.column("token").to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], (len(tokens) - np.arange(len(tokens)))[order]


def _index(docs: DataFrame, k: int, similarity: Similarity, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(token, set_id, size, at): the first shingles of every set, rare ones first."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        (tokens, ranks), seen = shared.value, set()
        for part in blocks(batches):
            found = [(np.zeros(0, np.uint64), 0, 0)]
            for s in _token_sets(part.column("text"), k):
                set_id, size = _set_id(s), len(s)
                if set_id in seen:
                    continue
                seen.add(set_id)
                if len(tokens):
                    near = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
                    s = s[np.argsort(np.where(tokens[near] == s, ranks[near], 0), kind="stable")]
                found.append((s[: similarity.index_length(size)], set_id, size))
            first, ids, sizes = zip(*found)
            n = [len(x) for x in first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), n)), pa.array(np.repeat(np.array(sizes, np.int64), n)), pa.array(np.concatenate([np.arange(x) for x in n]), pa.int64())],
                ["token", "set_id", "size", "at"],
            )

    return docs.select("text").mapInArrow(run, "token long, set_id long, size long, at long")


def _member_sets(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """(set_id, tokens) of the sets in ``wanted`` (set_id, doc_id, text_hash), read from one document each."""

    def run(batches):
        for part in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("set_id"), lists(list(_token_sets(part.column("text"), k)))], ["set_id", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("hash"))
    same = wanted.doc_id.eqNullSafe(texts.id) & (wanted.text_hash == texts.hash)
    return wanted.join(texts, same).select("set_id", "text").mapInArrow(run, "set_id long, tokens array<long>").dropDuplicates(["set_id"])


def _token_columns(batch: pa.RecordBatch, *names: str) -> Iterator[list[np.ndarray]]:
    """The arrays of list columns ``names``, row by row."""
    columns = [batch.column(n) for n in names]
    flat = [np.asarray(c.flatten()).view(np.uint64) for c in columns]
    cuts = [np.asarray(c.offsets) - c.offsets[0].as_py() for c in columns]
    for i in range(batch.num_rows):
        yield [f[c[i] : c[i + 1]] for f, c in zip(flat, cuts)]


def _likely(pairs: DataFrame, parities: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) without those whose sizes or parities rule a link out."""

    def run(batches):
        for batch in batches:
            x, y, most = (batch.column(c).to_pylist() for c in ("x", "y", "most"))
            yield batch.select(["a", "b"]).filter(pa.array([_places_apart(*p) <= m for *p, m in zip(x, y, most)], pa.bool_()))

    x, y = (parities.select(F.col("set_id").alias(i), F.col("parities").alias(p), F.col("n_shingles").alias(n)) for i, p, n in (("a", "x", "n"), ("b", "y", "m")))
    most = F.expr(f"(n + m) * {100 - similarity.percent} div {100 + similarity.percent}")
    close = pairs.join(x, "a").join(y, "b").where(f"100 * least(n, m) >= {similarity.percent} * greatest(n, m)")
    return close.select("a", "b", "x", "y", most.alias("most")).mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""

    def run(batches):
        for batch in batches:
            linked = []
            for x, y in _token_columns(batch, "x", "y"):
                common = len(np.intersect1d(x, y, True)) if 100 * min(len(x), len(y)) >= similarity.percent * max(len(x), len(y)) else 0
                linked.append(100 * common >= similarity.percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    x, y = (sets.select(F.col("set_id").alias(i), F.col("tokens").alias(t)) for i, t in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _differences(members: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """How each member (context, set_id, component) differs from its context's centre.

    The set's own shingles come before those that only the centre has; the
    first ones are kept, as far as a possible link must share one of them.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for x, centre in _token_columns(batch, "tokens", "centre"):
                apart = np.concatenate([np.setdiff1d(x, centre, True), np.setdiff1d(centre, x, True)])
                most = int(similarity.most_apart(len(x) + len(x) * 100 // similarity.percent))
                rows.append((len(x), len(apart), apart[: most + 1]))
            size, apart, first = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(size, pa.int64()), pa.array(apart, pa.int64()), lists(list(first))],
                ["context", "set_id", "component", "size", "apart", "first"],
            )

    held = members.join(sets, "set_id")
    sizes = members.groupBy("context").agg(F.count("*").alias("members"))
    centres = (
        held.select("context", F.explode("tokens").alias("token")).groupBy("context", "token").agg(F.count("*").alias("n"))
        .join(sizes, "context").where("2 * n > members").groupBy("context").agg(F.collect_list("token").alias("centre"))
    )
    none = F.array().cast("array<long>")
    return (
        held.join(centres, "context", "left").select("context", "set_id", "component", "tokens", F.coalesce("centre", none).alias("centre"))
        .mapInArrow(run, "context long, set_id long, component long, size long, apart long, first array<long>")
    )


def _near_centre(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) that follow from the differences alone.

    Two sets close enough to the centre link without sharing a difference.
    The closest member of a context then links with both, which joins them.
    """
    slack = F.col("apart") * (100 + similarity.percent) - F.col("size") * (100 - similarity.percent)
    members = members.select("context", "set_id", slack.alias("slack"))
    closest = members.groupBy("context").agg(F.min(F.struct("slack", "set_id")).alias("closest"))
    return (
        members.join(closest, "context").where("slack + closest.slack <= 0 and set_id <> closest.set_id")
        .select(F.col("closest.set_id").alias("a"), F.col("set_id").alias("b"))
    )


def _may_link(differences: DataFrame, similarity: Similarity) -> DataFrame:
    """Lists (context, token, set_id, component) of members that may link with a member of another group.

    Rows of one list are first reduced to blocks of equal size, difference
    and position; blocks that cannot hold a link are skipped whole.
    """
    block = ["context", "token", "size", "apart", "at"]
    counted = differences.groupBy(*block).agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    can_differ = f"floor((one.size + two.size) * {100 - similarity.percent} / {100 + similarity.percent})"
    may_link = (
        "one.context = two.context and one.token = two.token"
        " and least(one.low, two.low) < greatest(one.high, two.high)"
        f" and 100 * least(one.size, two.size) >= {similarity.percent} * greatest(one.size, two.size)"
        f" and 2 * (one.apart - one.at) >= one.apart + two.apart - {can_differ}"
        f" and 2 * (two.apart - two.at) >= one.apart + two.apart - {can_differ}"
        " and (one.n > 1 or one.size <> two.size or one.apart <> two.apart or one.at <> two.at)"
    )
    kept = counted.alias("one").join(counted.alias("two"), F.expr(may_link), "left_semi")
    return differences.join(kept, block, "left_semi").select("context", "token", "set_id", "component")


def _pairs_of_lists(listed: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs (a, b) of two groups that share a list and could share enough from there on."""
    one, two = listed.alias("one"), listed.alias("two")
    return one.join(two, F.expr(_share_enough(similarity))).select(F.col("one.set_id").alias("a"), F.col("two.set_id").alias("b")).distinct()


def _share_enough(similarity: Similarity) -> str:
    return (
        "one.token = two.token and one.set_id < two.set_id and one.component <> two.component"
        f" and {100 + similarity.percent} * least(one.size - one.at, two.size - two.at) >= {similarity.percent} * (one.size + two.size)"
    )


def _pairs_of_long_lists(listed: DataFrame, parities: DataFrame, similarity: Similarity, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that may link in long lists, and the rows of ``listed`` in lists with too many of them.

    Texts of common words share lists without being alike. Their parities tell
    this within the join, so only pairs that may link leave it.
    """
    words = [f"word_{i}" for i in range(_FOLDED_WORDS)]
    folded = parities.select("set_id", *[F.col("folded")[i].alias(w) for i, w in enumerate(words)])
    paired = work.save(listed.where(F.col("n") <= _LONGEST_PAIRED).join(folded, "set_id"), "long-lists")
    places_apart = " + ".join(f"bit_count(one.{w} ^ two.{w})" for w in words)
    may_link = f"{_share_enough(similarity)} and {places_apart} <= (one.size + two.size) * {100 - similarity.percent} div {100 + similarity.percent}"

    def near(rows: DataFrame) -> DataFrame:
        return rows.alias("one").join(rows.alias("two"), F.expr(may_link))

    counted = near(paired).groupBy("one.token").agg((F.count("*") <= F.first("one.n") * (_SHORT_LIST // 2)).alias("few"))
    counted = work.save(counted, "long-list-pairs")
    pairs = near(paired.join(counted.where("few"), "token", "left_semi"))
    crowded = listed.join(counted.where("not few"), "token", "left_semi").union(listed.where(F.col("n") > _LONGEST_PAIRED))
    return pairs.select(F.col("one.set_id").alias("a"), F.col("two.set_id").alias("b")).distinct(), crowded


def _long_and_short(rows: DataFrame, work: Workspace, turn: int) -> tuple[DataFrame, DataFrame]:
    """Members (context, pivot, set_id) of long lists, and the pairs (a, b) of short ones.

    Near copies share most of their keys, so many lists have the same members.
    One of these says all, and the others are left out before any list is
    made. Sums over both ends of the member ids tell lists apart; a list too
    long for a sum stands for itself.
    """
    key = ["context", "token"]

    def summed(part: Column) -> Column:
        return F.coalesce(F.try_sum(part), F.col("token"))

    first, last = summed(F.shiftright("set_id", 24)), summed(F.col("set_id").bitwiseAND((1 << 40) - 1))
    kept = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("set_id").alias("pivot"), first.alias("first"), last.alias("last"))
        .where("low < high")
        .groupBy("context", "n", "pivot", "first", "last")
        .agg(F.min("token").alias("token"))
        .select(*key, (F.col("n") <= _SHORT_LATER_LIST).alias("short"), "pivot", F.xxhash64("context", "n", "first", "last").alias("same_members"))
    )
    listed = work.save(rows.join(work.save(kept, f"kept-{turn}"), key), f"lists-{turn}")
    long = listed.where("not short").select(F.col("same_members").alias("context"), "pivot", "set_id").distinct()
    one, two = listed.where("short").alias("one"), listed.where("short").alias("two")
    each = "one.context = two.context and one.token = two.token and one.set_id < two.set_id and one.component <> two.component"
    return long, one.join(two, F.expr(each)).select(F.col("one.set_id").alias("a"), F.col("two.set_id").alias("b"))


def similar_documents(docs: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """Group the documents that links of Jaccard similarity ``percent`` / 100 or more connect.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns play no part.
    Returns doc_id, n_shingles (distinct runs of ``k`` words; a shorter text
    is one run), component_id (smallest doc_id of the group) and n_direct
    (links found with other texts while grouping; copies and links between
    members of one group that needed no comparison are not counted) and
    text_hash (tells rows of one doc_id apart).

    A null, empty or blank text has no shingles and links with nothing.
    Repeated rows each come back; equal texts share a group. A null doc_id
    takes part, and a group of such rows only has a null component_id.
    """
    similarity = Similarity(percent)
    work = Workspace(docs.sparkSession, "similar-documents")
    members = work.save(shingle_sets(docs, k, similarity), "members")
    parities = work.save(members.select("set_id", "n_shingles", "parities", "folded").dropDuplicates(["set_id"]), "parities")

    def sets_of(name: str, *ids: DataFrame) -> DataFrame:
        wanted = reduce(DataFrame.union, ids).toDF("set_id").distinct()
        sources = members.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("source"))
        sources = work.save(sources.select("set_id", "source.doc_id", "source.text_hash"), f"{name}-sources")
        return work.save(_member_sets(docs, sources, k), name)

    index = work.save(_index(docs, k, similarity, _common_shingles(docs, k, members.count())), "index")
    shared = index.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    listed = work.save(index.join(work.save(shared.select("token"), "shared"), "token").distinct(), "listed")
    lengths = work.save(listed.groupBy("token").agg(F.count("*").alias("n"), F.min("set_id").alias("pivot")), "lists")
    work.drop("index", "shared")
    pivots = listed.join(lengths, "token").where("set_id <> pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    pivots = work.save(_likely(pivots, parities, similarity), "pivots")
    edges = work.save(_links(pivots, sets_of("pivot-sets", pivots.select("a"), pivots.select("b")), similarity), "pivot-links")
    labels = work.save(connected_components(edges, work, "pivot-components"), "pivot-labels").withColumnRenamed("node", "set_id")
    listed = listed.join(lengths, "token").join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    pairs, crowded = _pairs_of_long_lists(listed.where(F.col("n") > _SHORT_LIST), parities, similarity, work)
    pairs = _pairs_of_lists(listed.where(F.col("n") <= _SHORT_LIST), similarity).union(pairs).distinct()
    pairs = work.save(_likely(pairs, parities, similarity), "pairs")
    long = work.save(crowded.select(F.col("pivot").alias("context"), "pivot", "set_id").distinct(), "long-0")
    sets = sets_of("sets", pairs.select("a"), pairs.select("b"), long.select("set_id"))
    work.drop("pivots", "pivot-sets", "listed", "lists", "long-lists", "long-list-pairs", "parities")

    turn = 0
    while True:
        edges = work.save(edges.union(_links(pairs, sets, similarity)), f"links-{turn}")
        labels = work.save(connected_components(edges, work, f"components-{turn}"), f"labels-{turn}").withColumnRenamed("node", "set_id")
        grouped = long.select("context", "set_id").join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        still_open = grouped.groupBy("context").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        grouped = work.save(grouped.join(still_open.select("context"), "context", "left_semi"), f"open-{turn}")
        if not grouped.limit(1).count():
            break
        turn += 1
        columns = ["context", "set_id", "component", "size", "apart"]
        apart = work.save(_differences(grouped, sets, similarity).select(*columns, F.posexplode_outer("first").alias("at", "token")), f"differences-{turn}")
        edges = edges.union(_near_centre(apart.where("at is null or at = 0"), similarity))
        long, short = _long_and_short(_may_link(apart.where("at is not null"), similarity), work, turn)
        long, short = work.save(long, f"long-{turn}"), work.save(short.distinct(), f"short-{turn}")
        pairs = short.union(long.where("set_id <> pivot").select("pivot", "set_id")).distinct()
        work.drop(f"kept-{turn}", f"lists-{turn}", f"links-{turn - 2}", f"differences-{turn - 1}")
    work.drop("sets", f"differences-{turn}")

    direct = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("set_id")).agg(F.count("*").alias("n_direct"))
    grouped = (
        members.join(labels, "set_id", "left")
        .join(direct, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    empty = F.col("n_shingles") == 0
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_direct", F.lit(0).cast("long")).alias("n_direct"),
        "text_hash",
    )


def one_of_each_group(docs: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """``docs`` with one document of each group of ``similar_documents``: the one with the smallest doc_id.

    Documents without words all stay. Rows equal in doc_id and text are one
    document, and stay or go together.
    """
    groups = similar_documents(docs, percent, k).where("n_shingles > 0").select("doc_id", "component_id", "text_hash")
    groups = Workspace(docs.sparkSession, "groups").save(groups, "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    same_group = F.col("component_id").eqNullSafe(F.col("first_component"))
    others = (
        groups.join(first.withColumnRenamed("component_id", "first_component"), same_group)
        .where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
        .select(F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"))
    )
    same = F.col("other_id").eqNullSafe(docs.doc_id.cast("long")) & (F.col("other_hash") == F.xxhash64(docs.text))
    return docs.join(others, same, "left_anti")


def near_identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose sets of three-word shingles overlap by 90 % or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), percent=90, k=3)
