"""Token alignment against a plain version that compares all tokens, on small made-up texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logtide.llm import alignment, queries
from logtide.llm.tokens import byte_letters, default_tokenizer, tokenizer_file

TEXTS = ["The quick brown fox", "the quick  brown\n\nfoxes", None, "", " ", "naïve café 語 🙂", "a<|endoftext|>b</s>", "x▁y",
         "The quick brown fox", "ab" * 500, "tab\tand\r\nmore", "1234567 8.90", "\u0000 nul", "The fox. The fox. The fox."]


def spans(tokens):
    """First and last byte (exclusive) of tokens."""
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def expected(texts):
    a_model = Tokenizer.from_file(default_tokenizer())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters, read, counts = byte_letters(), [], Counter()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if p[:3] == "<0x" and len(p) == 6 else p.replace("▁", " ").encode() for p in pieces]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
        counts.update(links)
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [(",".join(str(i) for i, (_, e) in zip(a, a_spans) if lo < e <= hi),
                   ",".join(str(j) for j, (_, e) in zip(b, b_spans) if lo < e <= hi)) for lo, hi in zip([0, *cuts], cuts)]
        read.append((a, b, links, groups))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if a else "")
            for a, b, links, groups in read]


@pytest.mark.parametrize("slice_pairs", [alignment.SLICE, 40])
def test_alignment_equals_plain_comparison(spark, slice_pairs):
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long").repartition(5)
    found = alignment.align_tokens(table, default_tokenizer(), tokenizer_file("piece_bpe_32k.model"), slice_pairs).collect()
    assert [tuple(r[1:]) for r in sorted(found)] == expected(TEXTS)


def test_pair_numbers_are_minimal_and_perfect():
    pairs = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 20_000).astype(np.uint64))
    numbers = alignment.PairNumbers.of(pairs)
    assert sorted(numbers.find(pairs)) == list(range(len(pairs)))
    assert (numbers.find(pairs + np.uint64(1))[~np.isin(pairs + np.uint64(1), pairs)] == -1).all()
    assert len(alignment.PairNumbers.of(pairs[:0]).find(pairs[:0])) == 0


def test_no_documents(spark, work_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    assert queries.aligned_tokens(spark, work_dir).count() == 0
