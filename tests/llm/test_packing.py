import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.rows import odd_documents, random_text
from trustgraph.llm import packing

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
REFERENCE = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def encode(text):
    return REFERENCE.encode(text or "", add_special_tokens=False).ids


def test_chunks_give_the_same_tokens_as_whole_texts():
    rng = random.Random(1)
    texts = [None, "", " ", "a  ", "x   y　 z", "it's 's", "\n\nabc\n", "é è  ü ", "<|endoftext|> x", "a <|endoftext|>", "b<|endoftext|>\n\n <|endoftext|>c d", "\u0085 q", "🙂 🙂"]
    texts += ["".join(rng.choice([" ", "  ", "\n", "a", "é", "\xa0", " ", "9", "$", "'s", "\x1f", "\t", "　"])
                      for _ in range(rng.randrange(1, 30))) for _ in range(1500)]
    with open(RANKS, "rb") as f:
        tokenize = packing.ChunkTokenizer(f.read())
    for _ in range(2):  # the second time from what it remembers
        ids, sizes = tokenize(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [encode(t) for t in texts]


def test_best_fit_picks_the_tightest_open_sequence():
    sequences, offsets = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert sequences.tolist() == [2, 1, 1, 2, 0] and offsets.tolist() == [0, 0, 7, 6, 0]
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    sequences, _ = packing.best_fit(lengths, 100)
    assert np.bincount(sequences, lengths).max() <= 100
    assert sequences.max() + 1 <= 1.02 * lengths.sum() / 100


def test_pieces_tile_documents_and_sequences(spark):
    rng = random.Random(2)
    docs = odd_documents(spark, [random_text(rng, n) for n in (5, 50, 2000, 3000)]).repartition(2)
    want = sorted(encode(r.text) + [1] for r in docs.collect())
    for group_tokens in (1 << 20, 500):
        rows = packing.pack_documents(docs.where("doc_id NOT IN (5, 6)"), RANKS, group_tokens=group_tokens).collect()
        found, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert len(ids) == r.length
            found[r.doc_id, r.doc_tokens].append((r.start, ids))
            sequences[r.sequence_id].append((r.offset, r.length))
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= 2048
        texts = [sum((ids for _, ids in sorted(pieces)), []) for pieces in found.values()]
        assert all(t in want for t in texts) and max(map(len, texts)) == max(map(len, want))
    assert sum(r.length for r in packing.pack_documents(docs, RANKS).collect()) == sum(map(len, want))
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0


def test_many_small_partitions_leave_little_padding(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "repeat('word ', 300) text").repartition(100)
    rows = packing.pack_documents(docs, RANKS).collect()
    assert len({r.sequence_id for r in rows}) <= 1.2 * sum(r.length for r in rows) / 2048
