"""Languages of the parts of a text, word by word.

Every word gets a score for each language from its letter trigrams. The
scripts of its letters narrow the choice first: a language that does not use a
script is no candidate for a word written in it. The best sequence of
languages over all words of a text is then found with the Viterbi algorithm,
where each change of language costs a penalty, so that single foreign words
do not split a sentence but quoted passages stand out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import Words, blocks, split_words
from parcelflow.sources.tables import read_table

_SLOTS = 1 << 16
# First UTF-8 bytes of letters, by script.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "armenian and hebrew": [*range(0xD4, 0xD8)],
    "arabic": [*range(0xD8, 0xDC)],
    "indic and thai": [0xE0],
    "kana": [0xE3],
    "han": [*range(0xE4, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT_OF = np.zeros(256, np.int8)
for _number, _first_bytes in enumerate(SCRIPTS.values(), 1):
    _SCRIPT_OF[_first_bytes] = _number


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words with their edges, the word each is in, and each word's script."""
    size = words.end - words.start
    word = np.repeat(np.arange(len(size)), size + 1)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1) + np.repeat(words.start, size + 1)
    data = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    data[65 <= data] |= np.where((data[65 <= data] < 91), 32, 0).astype(np.uint32)
    first, last = words.start[word], words.end[word]
    a, b, c = (np.where((at + k >= first) & (at + k < last), data[at + k], 1) for k in (-1, 0, 1))
    slots = ((a * np.uint32(65536) + b * np.uint32(256) + c) * np.uint32(2654435761)) >> np.uint32(16)
    script = np.maximum.reduceat(np.append(_SCRIPT_OF[words.data], np.int8(0)), words.start) if len(size) else np.zeros(0, np.int8)
    return slots.astype(np.int64), word, script


class LanguageModel:
    """Trigram log-probabilities and scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, letters: np.ndarray, switch_penalty: float = 12.0):
        self.languages, self.switch_penalty = languages, switch_penalty
        counts = counts.astype(np.float64) + 0.5
        self.scores = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32) if languages else np.zeros((_SLOTS, 0), np.float32)
        # A script counts as a language's own from one word in a thousand on; words without letters fit any.
        self.uses = letters >= 0.001 * np.maximum(letters.sum(axis=1, keepdims=True), 1)
        self.uses[:, 0] = True
        self.uses[:, ~self.uses.any(axis=0)] = True

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        slots, word, script = _trigrams(words)
        out = np.stack([np.bincount(word, self.scores[slots, i], minlength=len(words.start)) for i in range(len(self.languages))], axis=1)
        out -= out.max(axis=1, keepdims=True)
        out[script == 0] = 0
        return np.where(self.uses[:, script].T, out, -1e3), script

    def label(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Language number of every word, all texts at once, and each word's script (0: no letter)."""
        scores, script = self.word_scores(words)
        sizes = np.diff(words.first)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = words.first[:-1][order], sizes[order]
        steps = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts with more words than t
        best, stay = np.zeros(len(scores), np.int8), np.zeros(scores.shape, bool)
        total = np.zeros((len(sizes), len(self.languages)))
        final = np.zeros(len(sizes), np.int64)
        for t in range(steps):
            n, at = active[t], first[: active[t]] + t
            if t:
                now = total[:n]
                top = now.argmax(axis=1)
                switched = now[np.arange(n), top][:, None] - self.switch_penalty
                best[at], stay[at] = top, now >= switched
                np.maximum(now, switched, out=now)
            total[:n] += scores[at]
        final[:] = total.argmax(axis=1) if len(self.languages) else 0
        path = np.zeros(len(scores), np.int64)
        for t in range(steps - 1, -1, -1):
            n, at = active[t], first[: active[t]] + t
            path[at] = final[:n]
            final[:n] = np.where(stay[at, final[:n]], final[:n], best[at])
        return path, script


def fit_languages(docs: DataFrame, max_texts: int = 20_000) -> LanguageModel:
    """Learn from the texts and non-null ``lang`` of ``docs`` (doc_id, text, lang).

    At most ``max_texts`` documents are used, chosen by a hash of their id.
    """
    known = docs.where("lang is not null and text is not null")
    chosen = known.select(F.col("doc_id").alias("chosen")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts).distinct()

    def run(batches):
        for part in blocks(batches):
            langs, inverse = np.unique(part.column("lang").to_numpy(False).astype(str), return_inverse=True)
            words = split_words(part.column("text"))
            slots, word, script = _trigrams(words)
            lang = inverse[np.searchsorted(words.first, np.arange(len(words.start)), "right") - 1]
            cells = np.concatenate([lang[word] * (_SLOTS + 16) + slots, lang * (_SLOTS + 16) + _SLOTS + script])
            cells, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs[cells // (_SLOTS + 16)]), pa.array(cells % (_SLOTS + 16), pa.int32()), pa.array(n, pa.int64())], ["lang", "slot", "n"])

    rows = known.join(F.broadcast(chosen), F.col("chosen") == known.doc_id).select("lang", "text").mapInArrow(run, "lang string, slot int, n long")
    sums = rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages, number = np.unique(sums.column("lang").to_numpy().astype(str), return_inverse=True)
    table = np.zeros((len(languages), _SLOTS + 16), np.int64)
    table[number, sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    return LanguageModel(languages.tolist(), table[:, :_SLOTS], table[:, _SLOTS:])


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row of ``docs`` (doc_id, text).

    spans lists the parts of the text in one language (lang, first_word,
    n_words). lang_pred is the language of most words that have letters,
    score their share. A text without letters, or null, is ``und`` with score
    0 and no spans; so is every text if the model knows no language.
    """

    def run(batches):
        for part in blocks(batches, limit=4 << 20):  # the longest text sets the number of steps for its whole block
            words = split_words(part.column("text"))
            path, script = model.label(words) if model.languages else (np.zeros(len(words.start), np.int64), np.zeros(len(words.start), np.int8))
            langs, scores, spans = [], [], []
            for a, b, letters in zip(words.first[:-1], words.first[1:], part.column("letters").to_pylist()):
                votes = np.bincount(path[a:b], script[a:b] > 0, minlength=1) if b > a else np.zeros(1)
                if not letters or not model.languages:
                    langs.append("und"), scores.append(0.0), spans.append([])
                    continue
                votes = votes if votes.sum() else np.bincount(path[a:b])
                langs.append(model.languages[int(votes.argmax())])
                scores.append(float(votes.max() / votes.sum()))
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(path[a:b])) + 1, [b - a]])
                spans.append([{"lang": model.languages[path[a + i]], "first_word": int(i), "n_words": int(j - i)} for i, j in zip(cuts[:-1], cuts[1:])])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["doc_id", "lang_pred", "score", "spans"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"
    return docs.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(run, schema)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every one of the ``documents``; a fifth of them, chosen by a checksum of the id, teach nothing."""
    docs, held_out = read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_spans(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
