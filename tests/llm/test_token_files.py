"""Documents of token files against a plain split, for blocks of any size."""

from __future__ import annotations

import numpy as np
import pytest

from parcelflow.llm.token_files import count_document_tokens, read_token_blocks


def plain(tokens, separator):
    out, start = [], 0
    for i, t in enumerate([*tokens, separator]):
        if t == separator:
            if i < len(tokens) or i > start:
                out.append((len(out), start, i - start))
            start = i + 1
    return out


@pytest.mark.parametrize("width, block_tokens", [(2, 1), (2, 7), (4, 1000)])
def test_files(spark, tmp_path, width, block_tokens):
    rng = np.random.default_rng(width)
    files = [rng.integers(0, n, size) for n, size in ((5, 300), (60, 900), (10**4, 500), (1, 9), (3, 0))]
    for i, tokens in enumerate(files):
        tokens.astype(f"<u{width}").tofile(tmp_path / f"{i}.bin")
    blocks = read_token_blocks(spark, str(tmp_path), block_tokens * width)
    rows = count_document_tokens(blocks, 0, width).collect()
    for i, tokens in enumerate(files):
        assert sorted(tuple(r)[1:] for r in rows if r.file.endswith(f"{i}.bin")) == plain(tokens, 0)


def test_odd_blocks(spark):
    rows = [("a", 1, bytearray(b"\1\0\0\0")), ("a", 5, None), ("a", 9, bytearray(b"\2\0")), (None, 0, bytearray()), ("b", 0, bytearray(b"\0\0"))]
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary")
    assert sorted(map(tuple, count_document_tokens(blocks, 0).collect())) == [("a", 0, 0, 1), ("a", 1, 2, 1), ("b", 0, 0, 0)]
    assert count_document_tokens(blocks.limit(0), 0).count() == 0


def test_file_too_large_for_one_row(spark, tmp_path):
    size = (2 << 30) + 6
    with open(tmp_path / "large file.bin", "wb") as file:
        file.seek(size - 2)
        file.write(b"\7\0")
    blocks = read_token_blocks(spark, str(tmp_path), 16 << 20).selectExpr("block", "length(tokens) as n", "hex(substring(tokens, -2)) as last", "spark_partition_id() as task")
    rows = sorted(blocks.collect())
    assert [r.block for r in rows] == list(range(129)) and sum(r.n for r in rows) == size
    assert rows[-1].last == "0700" and len({r.task for r in rows}) > 1
