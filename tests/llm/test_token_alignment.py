"""Alignment of two tokenizers against whole texts tokenized and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from parcelflow.llm.token_alignment import align_documents

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


def made_up_texts():
    rng = random.Random(3)
    letters = "aaabbcdeeehiilnoprsttuw   '\n\t.,!?#$12390éèßñ中文字🙂🙃　‍Å\x1c\x85\xa0"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 150))) for _ in range(300)]
    texts += ["a<|endoftext|>b </s> <s>", "I'll we've  the the", "x▁y z", " ", "  two", "end ", "x" * 3000, "word " * 20000, "\x00\x7f"]
    return [*texts, *texts[:40], texts[0], "", None]


def plain_alignment(texts, files):
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    letters = {}
    for b in range(256):
        visible = 0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or b >= 0xAE
        letters[chr(b) if visible else chr(0x100 + sum(not (0x21 <= c < 0x7F or 0xA1 <= c < 0xAD or c >= 0xAE) for c in range(b)))] = b
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(whole.decode(), add_special_tokens=False)
        b = b_model.encode(text or "")
        a_parts = [bytes(letters[c] for c in t) for t in a.tokens]
        b_parts = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            found.append(([], [], [], []))
            continue
        a_at, b_at = ([n for n, p in enumerate(parts) for _ in p] for parts in (a_parts, b_parts))
        links = sorted({*zip(a_at, b_at)})
        groups, last = [], 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (a_at[at] != a_at[at - 1] and b_at[at] != b_at[at - 1]):
                groups.append("|".join(",".join(str(ids[n]) for n in sorted({*places[last:at]})) for ids, places in ((a.ids, a_at), (b, b_at))))
                last = at
        found.append((a.ids, b, groups, [(a.ids[x], b[y]) for x, y in links]))
    counts = Counter(p for *_, links in found for p in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (i, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for i, (a, b, groups, links) in enumerate(found)
    ]


def test_same_as_whole_texts_compared_by_byte(spark, files):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, copies int").repartition(4)
    assert sorted(map(tuple, align_documents(docs, *files).collect())) == plain_alignment(texts, files)


def test_rows_without_id_and_empty_table(spark, files):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (1, None)], "doc_id long, text string")
    rows = align_documents(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.n_links, r.count_sum) for r in rows) == [(0, 2, 2, 4), (0, 2, 2, 4), (1, 0, 0, 0)]
    assert align_documents(docs.limit(0), *files).count() == 0
