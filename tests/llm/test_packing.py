"""Packed token sequences against the vocabulary's own tokenizer."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from counterwatch.llm.packing import END, packed_documents


def test_sequences_hold_all_tokens_without_gaps(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [None, "", "one<|endoftext|> two", "word " * 3000, "é" * 5000, " " * 1023, " " * 1_100_000 + "x", "same text", "same text"]
    texts += ["a few words of text " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = packed_documents(docs, f"{folder}/byte_bpe_50k").collect()

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.piece)
        ids = [x for r in parts for x in np.frombuffer(r.tokens, "<u4").tolist()]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert [r.start for r in parts] == np.cumsum([0] + [r.length for r in parts])[:-1].tolist()
        assert all(r.length == 1024 for r in parts[1:])
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert ends[:-1] == [a for a, _ in sorted(places)] and ends[-1] <= 1024
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k").count() == 0
