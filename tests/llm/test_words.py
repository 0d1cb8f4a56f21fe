"""Blocks of texts, the unit that the word functions hold in memory."""

import pyarrow as pa

from parcelflow.llm.words import blocks


def test_blocks_hold_half_a_megabyte_or_one_text():
    texts = ["x" * 100_000] * 30 + ["y" * 3_000_000, "z"]
    parts = [b.column("text").to_pylist() for b in blocks([pa.RecordBatch.from_pydict({"text": texts})])]
    assert [t for part in parts for t in part] == texts
    assert all(len(part) == 1 or sum(map(len, part)) <= 1 << 19 for part in parts)
