import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm.alignment import LONG, Loaded, PairIndex, Tokenizers, align_documents

#: Made-up texts: special tokens as plain text, bytes without a piece, runs of spaces, a text that the piece tokenizer changes.
TEXTS = ["Hello world, hello!", "<|endoftext|> <s> </s> <unk>", "naïve 漢字 😀\n\n  tab\t", "   ", "a▁b", "", None, "Hello world, hello!", "x" * 500,
         "the cat sat on the mat " * 200, "3.14159 == 22/7?", "\r\n"]


def tokens(text):
    """Ids and ends of both tokenizers' tokens, one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text or "▁" in text:
        return [], []
    end, a = 0, []
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    bytes_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    for i in first.encode(" " + text, add_special_tokens=False).ids:
        end += len(bytes(bytes_of[c] for c in first.id_to_token(i)))
        a.append((i, end))
    end, b = 0, []
    for i in second.encode(text):
        end += 1 if second.is_byte(i) else len(second.id_to_piece(i).encode().replace("▁".encode(), b" "))
        b.append((i, end))
    assert a[-1][1] == b[-1][1] == len(text.encode()) + 1
    return a, b


def brute_force(texts):
    found = [tokens(t) for t in texts]
    links = [[(i, j) for i, e in a for j, f in b if e == f] for a, b in found]
    counts = collections.Counter(pair for own in links for pair in own)
    best = {b: max(n for (_, j), n in counts.items() if j == b) for _, b in counts}
    rows = []
    for (a, b), own in zip(found, links):
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        groups = [",".join(str(i) for i, e in a if low < e <= high) + "|" + ",".join(str(i) for i, e in b if low < e <= high)
                  for low, high in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(cuts), len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), digest))
    return rows


def test_documents_equal_brute_force(spark, scratch):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a int").repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = align_documents(spark, scratch)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == brute_force(TEXTS)
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert align_documents(spark, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_every_pair_has_a_place_of_its_own(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**60, n).astype(np.uint64))
    index = PairIndex(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + np.uint64(2**61)) == -1).all()


@pytest.mark.parametrize("text", [" " * 2 * LONG + "a", "ab\n" * LONG])
def test_long_texts_have_the_same_tokens(text):
    folder = os.environ["TOKENIZER_DIR"]
    load = Loaded(Tokenizers.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    a, b = load.encode(text)
    assert a.tolist() == load.long.encode(" " + text).ids and load.piece_sizes[b].sum() == len(text) + 1
    short = text[-LONG // 2:]
    assert load.encode(short)[0].tolist() == load.long.encode(" " + short).ids
