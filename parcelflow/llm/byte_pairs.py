"""Byte-level BPE: encode texts to token ids and decode ids to texts.

Most words are what the longest vocabulary entries, taken greedily, make of
them. So every new word gets that guess, and all guesses of a block are
verified at once: a sequence of tokens is the merged one exactly when each two
neighbours would stay apart. Words that fail are merged pair by pair, in the
order of the merge list. Words seen before are looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import blocks
from parcelflow.sources.tables import read_table

# How byte-level vocabularies cut a text into words that tokens do not cross.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_WORDS = 600_000
_NEVER = np.int64(1) << 40


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if visible, else the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _ragged(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + size]``, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class BytePairs:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        self._encoder: _Encoder | None = None
        model = json.loads(Path(path).read_text(encoding="utf-8"))
        letters, vocabulary = _byte_letters(), model["model"]["vocab"]
        spelled = {t: bytes(letters[c] for c in t) for t in vocabulary if all(c in letters for c in t)}
        self.ids = {b: vocabulary[t] for t, b in spelled.items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        size = max(*vocabulary.values(), *self.special.values(), 0) + 1
        self.spelling = [b""] * size
        for b, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.spelling[i] = b
        # Merge n makes token made[n] of left and right; a token's rank is the merge that makes it, -1 for single bytes.
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        for column, values in ((self.rank, np.arange(len(pairs))), (self.left, pairs[:, 0]), (self.right, pairs[:, 1])):
            column[pairs[::-1, 2]] = values[::-1]
        self.made, self.byte_ids = pairs[:, 2], np.array([self.ids.get(bytes([b]), 0) for b in range(256)], np.int64)
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.size, self.pair_keys, self.pair_ranks = size, keys[order], order
        self.merges = {(int(a), int(b)): (n, int(c)) for n, (a, b, c) in reversed([*enumerate(pairs)])}
        self.guesses = {b: i for b, i in self.ids.items() if self.merge(b) == [i]}
        self.reach: dict[bytes, int] = {}  # length of the longest token with these first three bytes
        for b in self.guesses:
            self.reach[b[:3]] = max(self.reach.get(b[:3], 0), len(b))

    def encoder(self) -> _Encoder:
        """The encoder of this process; a Python worker keeps its known words from task to task."""
        self._encoder = self._encoder or _Encoder(self)
        return self._encoder

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word by exact merging, the earliest merge of the list first."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        while len(tokens) > 1:
            rank, made = min((self.merges.get(p, (_NEVER, 0)) for p in zip(tokens, tokens[1:])), key=lambda m: m[0])
            if rank == _NEVER:
                break
            out, i = [], 0
            while i < len(tokens):
                joined = self.merges.get(tuple(tokens[i : i + 2]), (_NEVER, 0))[0] == rank
                out.append(made if joined else tokens[i])
                i += 1 + joined
            tokens = out
        return tokens

    def guess(self, word: bytes) -> list[int]:
        tokens, at = [], 0
        while at < len(word):
            end = at + min(self.reach.get(word[at : at + 3], 2), len(word) - at)
            while (token := self.guesses.get(word[at:end])) is None:
                end -= 1
            tokens.append(token)
            at = end
        return tokens

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between tokens a and b.

        Undoes the latest merge on either side again and again. The border
        falls if the pieces that then touch there merge before the undone one.
        """
        a, b, apart = a.copy(), b.copy(), np.ones(len(a), bool)
        limit, todo = np.full(len(a), _NEVER), np.arange(len(a))
        while len(todo):
            keys = a[todo] * self.size + b[todo]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            apart[todo] = ~((self.pair_keys[at] == keys) & (self.pair_ranks[at] < limit[todo]))
            todo = todo[apart[todo] & ((self.rank[a[todo]] >= 0) | (self.rank[b[todo]] >= 0))]
            on_left = self.rank[a[todo]] > self.rank[b[todo]]
            one, two = todo[on_left], todo[~on_left]
            limit[one], limit[two] = self.rank[a[one]], self.rank[b[two]] + 1  # of equal merges, the left one comes first
            a[one], b[two] = self.right[a[one]], self.left[b[two]]
        return apart

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        tokens = [self.guess(w) for w in words]
        flat = np.array([t for word in tokens for t in word], np.int64)
        word = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        inside = np.flatnonzero(word[:-1] == word[1:])
        pairs, which = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        wrong = ~self.stay_apart(pairs // self.size, pairs % self.size)[which]
        failed = np.unique(word[inside[wrong]])
        for i, merged in zip(failed, self.merge_all([words[i] for i in failed])):
            tokens[i] = merged
        return tokens

    def merge_all(self, words: list[bytes]) -> list[np.ndarray]:
        """``merge`` for many words: each round applies the earliest merge of every word that has one left."""
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_tokens, done_words = [], []
        while len(tokens):
            keys = tokens[:-1] * self.size + tokens[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where((self.pair_keys[at] == keys) & (word[:-1] == word[1:]), self.pair_ranks[at], _NEVER)
            rank = np.append(rank, _NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            finished = least == _NEVER
            done_tokens.append(tokens[finished]), done_words.append(word[finished])
            joins = (rank == least) & ~finished
            # Of overlapping equal pairs, as in "aaa", every second one from the left merges.
            at = np.flatnonzero(joins)
            new_run = np.append(True, np.diff(at) > 1)[: len(at)]
            joins[at[(np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))) % 2 == 1]] = False
            tokens = np.where(joins, self.made[np.where(joins, rank, 0)], tokens)
            keep = ~np.append(False, joins[:-1]) & ~finished
            tokens, word = tokens[keep], word[keep]
        flat, owner = np.concatenate([*done_tokens, np.zeros(0, np.int64)]), np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        return np.split(flat[order], np.searchsorted(owner[order], np.arange(1, len(words)))) if words else []


class _Encoder:
    """Encodes blocks of texts and remembers the words it has met, up to a fixed number."""

    def __init__(self, model: BytePairs):
        self.model, self.pattern = model, regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(model.special, key=len, reverse=True))) + ")") if model.special else None
        self.forget()

    def forget(self):
        self.known = {t: i for i, t in enumerate(self.model.special)}
        self.flat, self.sizes = np.array([*self.model.special.values()], np.int64), np.ones(len(self.known), np.int64)

    def words(self, text: str) -> list[str]:
        if self.specials is None or not any(t in text for t in self.model.special):
            return self.pattern.findall(text)
        parts = self.specials.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.pattern.findall(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the number of them before each text and at the end."""
        if len(self.known) > _CACHED_WORDS:
            self.forget()
        split = [self.words(t) if t else [] for t in texts]
        new = [*{w for words in split for w in words}.difference(self.known)]
        if new:
            tokens = self.model.encode_words([w.encode("utf-8", "surrogatepass") for w in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.flat = np.concatenate([self.flat, np.array([t for word in tokens for t in word], np.int64)])
            self.sizes = np.concatenate([self.sizes, np.array([len(t) for t in tokens], np.int64)])
        number = np.fromiter((self.known[w] for words in split for w in words), np.int64)
        sizes = self.sizes[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)]
        return _ragged(self.flat, (np.cumsum(self.sizes) - self.sizes)[number], sizes), ends


def round_trip(spark: SparkSession, model: BytePairs):
    """A column function: text to its token ids and the text that these decode to (tokens, decoded).

    Null and empty texts give no tokens and decode to an empty text. Special
    tokens of the file are recognised where a text spells them; bytes that
    are no UTF-8 become U+FFFD. One Python worker does both steps.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<tokens: array<int>, decoded: string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state, spellings = shared.value.encoder(), shared.value.spelling
        spelling, sizes = np.frombuffer(b"".join(spellings), np.uint8), np.array([len(b) for b in spellings])
        starts = np.cumsum(sizes) - sizes
        for texts in batches:
            for part in blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
                ids, ends = state.encode(part.column(0).to_pylist())
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                each = (ids[a:b] for a, b in zip(ends[:-1], ends[1:]))
                decoded = pa.array([_ragged(spelling, starts[t], sizes[t]).tobytes().decode("utf-8", "replace") for t in each], pa.string())
                yield pa.StructArray.from_arrays([tokens, decoded], ["tokens", "decoded"])

    return code


def token_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with its texts as ``tokens`` (array<int>) and ``decoded``, the text that these give back.

    Columns of these names are replaced. A null text has no tokens and
    decodes to an empty text. Rows are independent of each other.
    """
    both = round_trip(docs.sparkSession, BytePairs(tokenizer_file))("text")
    kept = [docs[c] for c in docs.columns if c.lower() not in ("tokens", "decoded")]
    coded = docs.select(*kept, both.alias("_coded"))
    return coded.select(*(coded[c] for c in coded.columns[:-1]), "_coded.tokens", "_coded.decoded")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def default_tokenizer() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of ``documents``, and digests of their token ids and of the texts decoded from them."""
    docs = token_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file or default_tokenizer())
    return docs.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), _digest(F.array_join(F.col("tokens").cast("array<string>"), ",")).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256")
    )
