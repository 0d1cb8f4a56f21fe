"""URL filter: domain rules first, then a comparison of two character models.

URLs that a rule blocks and URLs that a rule allows each teach a smoothed
variable-order Markov model. A URL without a rule is judged by the difference
of its log-likelihoods under both, divided by its length. The difference above
which a URL is blocked is calibrated on rule-matched URLs the models have not
seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.words import blocks, text_bytes
from parcelflow.sources.tables import read_table

_ORDERS = 6  # contexts of 0 to 5 characters
_CONTEXTS = 1 << 15
_SYMBOLS = 96
_STEPS = 400


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits (rule, verdict), else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(here, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of all URLs: the hashed context of every order, the character, and its URL."""
    data, offsets = text_bytes(urls)
    sizes = np.diff(offsets)
    url = np.repeat(np.arange(len(sizes)), sizes)
    symbol = np.where((data >= 32) & (data < 127), data - 31, 0).astype(np.int64)
    inside = np.arange(len(data)) - offsets[:-1][url]
    context, out = np.zeros(len(data), np.int64), []
    for order in range(_ORDERS):
        out.append((context * 40503 + order * 7919 >> 3) % _CONTEXTS)
        before = np.concatenate([np.zeros(order + 1, np.int64), symbol[: max(len(data) - order - 1, 0)]])[: len(data)]
        context = (context * 131 + np.where(inside > order, before + 1, 0)) & 0x3FFFFFFFFF
    return np.array(out).reshape(_ORDERS, -1), symbol, url


class UrlModel:
    """Character counts of blocked (0) and allowed (1) URLs by context, and the calibrated threshold."""

    def __init__(self, counts: np.ndarray, threshold: float = 0.0):
        self.counts, self.threshold = counts.reshape(2, _CONTEXTS, _SYMBOLS).astype(np.float32), threshold
        self.seen, self.kinds = self.counts.sum(axis=2), (self.counts > 0).sum(axis=2)

    def differences(self, urls: pa.Array) -> np.ndarray:
        """Mean log-likelihood of a URL's characters as a blocked one, less that as an allowed one."""
        contexts, symbol, url = _contexts(urls)
        logs = []
        for counts, seen, kinds in zip(self.counts, self.seen, self.kinds):
            chance = np.full(len(symbol), 1 / _SYMBOLS)
            for context in contexts:  # each order leaves a share to the shorter one, larger where followers vary
                left = kinds[context]
                known = seen[context] + left
                chance = np.where(known > 0, (counts[context, symbol] + left * chance) / np.maximum(known, 1), chance)
            logs.append(np.log(chance))
        return np.bincount(url, logs[0] - logs[1], minlength=len(urls)) / np.maximum(np.bincount(url, minlength=len(urls)), 1)


def fit_urls(judged: DataFrame) -> UrlModel:
    """Learn from the distinct URLs of ``judged`` (url, verdict: allow or block).

    Counts cover all of them and are summed by Spark; a model has a fixed
    number of cells. One URL in five is kept for the threshold, which is put
    where the shares of both kinds that it gets right are highest in sum.
    """
    judged = judged.where("url is not null and verdict is not null").select("url", (F.col("verdict") == "allow").cast("int").alias("kind")).distinct()
    kept = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    cells = _CONTEXTS * _SYMBOLS

    def count(batches):
        for part in blocks(batches, "url"):
            contexts, symbol, url = _contexts(part.column("url"))
            cell, n = np.unique(part.column("kind").to_numpy()[url] * cells + contexts * _SYMBOLS + symbol, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])

    sums = judged.where(~kept).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * cells, np.float32)
    counts[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    model = UrlModel(counts)

    shared = judged.sparkSession.sparkContext.broadcast(model)

    def place(batches):
        for part in blocks(batches, "url"):
            step = np.clip((shared.value.differences(part.column("url")) + 2) * _STEPS / 4, 0, _STEPS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("kind"), pa.array(step)], ["kind", "step"])

    spread = np.zeros((2, _STEPS))
    for row in judged.where(kept).mapInArrow(place, "kind int, step int").groupBy("kind", "step").count().collect():
        spread[row["kind"], row["step"]] = row["count"]
    blocked, allowed = spread / np.maximum(spread.sum(axis=1, keepdims=True), 1)
    right = np.concatenate([[0], np.cumsum(allowed)]) + 1 - np.concatenate([[0], np.cumsum(blocked)])
    best = np.flatnonzero(right >= right.max() - 1e-12)
    model.threshold = float(best[np.abs(best - _STEPS // 2).argmin()] * 4 / _STEPS - 2)
    return model


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, difference) of every row of ``pages`` (page_id, url).

    The longest fitting rule decides; without one, a URL is blocked if its
    difference is above the threshold. A null URL, one without ``://`` and all
    URLs of a table that no rule fits are judged by the models alike; a null or
    empty one has difference 0. Other columns play no part.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("fits"))
    model = fit_urls(parts.select("url", "fits.verdict"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def difference(urls: pa.Array) -> pa.Array:
        found = [shared.value.differences(b.column("url")) for b in blocks([pa.RecordBatch.from_arrays([urls], ["url"])], "url")]
        return pa.array(np.concatenate([*found, np.zeros(0)]))

    judged = parts.withColumn("difference", difference("url"))
    verdict = F.coalesce("fits.verdict", F.when(F.col("difference") > model.threshold, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "difference")


def verdicts_on_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of the ``pages`` may be used, by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
