"""How two tokenizers cut the same texts: aligned tokens, and how often each pair of ids meets.

Copies of a text are common, so documents are first grouped by their full
text; each distinct text is tokenized and aligned once, and its pairs count as
often as the text occurs. Measures then go back to the documents.

Neither tokenizer joins the end of a word to a blank that follows it. So texts
are cut there into units, which both tokenizers treat alike wherever they
stand, and units met before are looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.byte_pairs import default_tokenizer
from parcelflow.llm.words import blocks, lists
from parcelflow.llm.workspace import Workspace
from parcelflow.sources.tables import read_table

_UNIT_BORDER = re.compile(r"(?<=[^\s▁]) (?!\Z)")
_REMEMBERED_CHARACTERS = 12 << 20
_PAIR_BASE = 1 << 20  # a pair of ids is a * _PAIR_BASE + b
_FREQUENT = 1 << 16  # a pair is frequent if it has more than this part of all links, so fewer than this many are


def _spelled_out(ids: np.ndarray, ends: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Decimal ids followed by each of ``ends``, to be looked up by id."""
    return {end: np.array([f"{i}{end}" for i in ids], object) for end in ends}


class Aligner:
    """Aligns the tokens of a byte-level BPE file (A, JSON) and a sentencepiece model (B)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_level_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation(), self.a.no_padding()
        letters = {c: b for b, c in enumerate(_letters_of_bytes())}
        spelled = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size(with_added_tokens=True))]
        self.a_bytes = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in spelled]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in spelling]) for spelling in (self.a_bytes, self.b_bytes)]
        self.a_text, self.b_text = _spelled_out(np.arange(len(spelled)), (",", "|")), _spelled_out(np.arange(len(pieces)), (",", ";", "\n"))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []  # a1,a2|b1;a3|b2 for each unit; empty where the tokens do not spell it
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A, tokens of B, groups, links
        self.pairs = np.zeros(0, np.int64)

    def _spells(self, unit: str, a: list[int], b: list[int]) -> bool:
        return b"".join(self.a_bytes[i] for i in a) == b"".join(self.b_bytes[i] for i in b) == b" " + unit.encode()

    def learn(self, units: list[str]) -> None:
        """Tokenize units, each with the blank before it, align their tokens and remember the results."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + u for u in units], add_special_tokens=False)]
        b = self.b.encode(units, num_threads=1)
        good = np.array([self._spells(*unit) for unit in zip(units, a, b)], bool)
        n_a, n_b = (np.array([len(t) if g else 0 for t, g in zip(tokens, good)], np.int64) for tokens in (a, b))
        a, b = (np.array([i for t, g in zip(tokens, good) if g for i in t], np.int64) for tokens in (a, b))
        # Both rows of tokens now spell the same bytes, so their ends can be compared.
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        borders = np.intersect1d(a_ends, b_ends, True)
        unit_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        a_group, b_group = np.searchsorted(borders, a_ends), np.searchsorted(borders, b_ends)
        # Written out group by group, A before B.
        text = np.empty(len(a) + len(b), object)
        last = np.append(a_group[1:] != a_group[:-1], True)[: len(a)]
        text[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = np.where(last, self.a_text["|"][a], self.a_text[","][a])
        last = np.append(b_group[1:] != b_group[:-1], True)[: len(b)]
        of_b = np.where(last, self.b_text[";"][b], self.b_text[","][b])
        of_b = np.where(np.isin(b_ends, unit_ends), self.b_text["\n"][b], of_b)
        text[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = of_b
        written = iter("".join(text.tolist()).split("\n"))
        self.groups += [next(written) if g else "" for g in good]
        n_groups, n_links = (np.diff(np.searchsorted(x, unit_ends, "right"), prepend=0) for x in (borders, ends))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.pairs = np.concatenate([self.pairs, a[in_a] * _PAIR_BASE + b[in_b]])

    def units(self, texts: list[str | None]) -> list[list[int]]:
        """Numbers of the units of each text; all are known afterwards."""
        if self.characters > _REMEMBERED_CHARACTERS:
            self.forget()
        split = [_UNIT_BORDER.split(t) if t else [] for t in texts]
        new = [*{u for units in split for u in units}.difference(self.known)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.characters += sum(map(len, new)) + 32 * len(new)
        if new:
            self.learn(new)
        return [[self.known[u] for u in units] for units in split]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its counts (tokens of A and B, groups) and groups; and text number, pair and places of all links."""
        units = self.units(texts)
        groups = [[self.groups[u] for u in numbers] for numbers in units]
        units = [numbers if all(g) else [] for numbers, g in zip(units, groups)]
        of_text, flat = np.repeat(np.arange(len(texts)), [len(u) for u in units]), np.array([u for numbers in units for u in numbers], np.int64)
        counts = np.zeros((len(texts), 3), np.int64)
        np.add.at(counts, of_text, self.counts[flat, :3])
        sizes, ends = self.counts[flat, 3], np.cumsum(self.counts[:, 3])
        at = np.arange(sizes.sum()) + np.repeat(ends[flat] - np.cumsum(sizes), sizes)
        linked, places = np.unique(np.repeat(of_text, sizes) * _PAIR_BASE**2 + self.pairs[at], return_counts=True)
        return counts, [";".join(g) if u else "" for u, g in zip(units, groups)], linked // _PAIR_BASE**2, linked % _PAIR_BASE**2, places


def _letters_of_bytes() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def aligned_texts(texts: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of each row of ``texts`` (text_no, text, copies).

    Returns text_no, text_key (SHA-256 of the text), copies, n_a, n_b, n_groups,
    groups_sha256, and ``links``: each pair of ids whose tokens overlap, with the
    number of places in this text. A text whose tokens do not spell it out, or
    an empty one, has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        for part in blocks(batches):
            texts = part.column("text").to_pylist()
            counts, groups, of_text, pairs, places = aligner.align(texts)
            offsets = pa.array(np.searchsorted(of_text, np.arange(len(texts) + 1)), pa.int32())
            links = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pairs), pa.array(places)], ["pair", "times"]))
            keys = pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())
            digests = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups])
            yield pa.RecordBatch.from_arrays([part.column("text_no"), keys, part.column("copies"), *map(pa.array, counts.T), digests, links], names)

    names = ["text_no", "text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    kinds = "text_no long, text_key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<pair: long, times: long>>"
    return texts.select("text_no", "text", "copies").mapInArrow(run, kinds)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*files: str) -> Aligner:
    """The aligner of this process; a Python worker keeps its known units from task to task."""
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) over all texts and their copies; ``best``: no other pair of its B id counts more."""
    links = aligned.select("copies", F.explode("links").alias("link"))
    counts = links.groupBy(F.col("link.pair").alias("pair")).agg(F.sum(F.col("link.times") * F.col("copies")).alias("count"))
    # A window holds the partners of one B id: no more than A has ids.
    of_b = Window.partitionBy(F.col("pair") % _PAIR_BASE)
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_b))


def sums_over_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(text_no, n_links, n_best, count_sum) of the texts that have links.

    Most links are of frequent pairs. By what makes a pair frequent there are
    fewer than 65,536 of them, so their counts go to every task, and only links
    of rare pairs are shuffled.
    """
    links = aligned.select("text_no", F.explode("links").alias("link")).select("text_no", "link.pair", "link.times")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("count") * _FREQUENT > total))
    counted = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(counts, "pair"))
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    return counted.groupBy("text_no").agg(F.sum("times").alias("n_links"), F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the two tokenizers' tokens of every text of ``docs`` (doc_id, text) fit together.

    Returns doc_id; n_a and n_b, the tokens of each; n_groups, the stretches
    between common token ends; n_links, the pairs of overlapping tokens; n_best,
    the links whose pair is the most frequent one of its B id; count_sum, the
    pairs' counts in all documents, summed over the links; and groups_sha256.
    Null and empty texts, and texts that one tokenizer alters, have zeros and
    an empty digest. Repeated rows each come back and count each time.
    """
    work = Workspace(docs.sparkSession, "aligned-documents")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_no", F.monotonically_increasing_id())
    aligned = work.save(aligned_texts(texts, byte_level_file, piece_file), "aligned")
    sums = sums_over_links(aligned, work.save(pair_counts(aligned), "pairs"))
    own, summed = ["text_key", "n_a", "n_b", "n_groups"], ["n_links", "n_best", "count_sum"]
    zero = F.lit(0).cast("long")
    measures = aligned.join(sums, "text_no", "left").select(*own, *(F.coalesce(c, zero).alias(c) for c in summed), "groups_sha256")
    measures = work.save(measures, "measures")
    work.drop("aligned", "pairs")
    keys = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("text_key"))
    return keys.join(measures, "text_key").drop("text_key")


def aligned_documents(spark: SparkSession, data_dir: str, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How byte-level BPE and sentencepiece tokens fit together in ``documents``."""
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_documents(read_table(spark, data_dir, "documents"), byte_level_file or default_tokenizer(), piece_file)
