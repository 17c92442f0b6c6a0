"""Token alignment against the tokenizers' own libraries, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from spokeline.llm import alignment

A_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, pairs string"
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "  two  spaces ", "a\n  b\t\n c", "Größe, naïve façade",
         "日本語のテキスト 🎉", "<|endoftext|> and </s> are plain", "a▁b", "\x00 \x1c ﬁ １２", "x" * 3000, "end ", "don't I'll  'tis 12345", " " * 700 + "z"]


def _token_bytes():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in printed]
    byte_of = {chr(x): x for x in printed} | {chr(256 + i): x for i, x in enumerate(other)}
    return (a, lambda i: bytes(byte_of[c] for c in a.id_to_token(i)),
            b, lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())


def _expected(texts: list[str | None]) -> list[tuple]:
    a, a_bytes, b, b_bytes = _token_bytes()
    links, found = [], []
    for text in texts:
        a_ids, b_ids, whole = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or ""), f" {text}".encode()
        if not text or b"".join(map(a_bytes, a_ids)) != whole or b"".join(map(b_bytes, b_ids)) != whole:
            links.append([])
            found.append((0, 0, 0, ""))
            continue
        a_ends, b_ends = ({end: i + 1 for i, end in enumerate(accumulate(len(of(x)) for x in ids))} for ids, of in ((a_ids, a_bytes), (b_ids, b_bytes)))
        both = sorted(a_ends.keys() & b_ends.keys())
        groups = ";".join(",".join(map(str, a_ids[a_ends.get(start, 0):a_ends[end]])) + "|" + ",".join(map(str, b_ids[b_ends.get(start, 0):b_ends[end]]))
                          for start, end in zip([0, *both], both))
        links.append([(a_ids[a_ends[end] - 1], b_ids[b_ends[end] - 1]) for end in both])
        found.append((len(a_ids), len(b_ids), len(both), hashlib.sha256(groups.encode()).hexdigest()))
    counts = Counter(link for row in links for link in row)
    most = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    return [(n_a, n_b, n, n, sum(counts[x] == most[x[1]] for x in row), sum(counts[x] for x in row), digest)
            for (n_a, n_b, n, digest), row in zip(found, links)]


def _aligned(spark, texts, path: str) -> list[tuple]:
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    alignment.write_alignment(docs, path, A_PATH, B_PATH)
    rows = alignment.score_links(spark.read.parquet(path), 32_000).orderBy("doc_id").collect()
    return [tuple(row)[1:] for row in rows]


def test_groups_and_links_equal_those_of_the_libraries(spark, tmp_path):
    assert _aligned(spark, TEXTS, str(tmp_path / "aligned")) == _expected(TEXTS)


def test_no_documents_give_no_rows(spark, tmp_path):
    assert _aligned(spark, [], str(tmp_path / "none")) == []


def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(alignment, "LONG_TEXT", 50)
    with open(A_PATH, "rb") as f:
        tokens = alignment.ByteTokens(f.read())
    text = " ".join(["words, and (signs)  12", "\n\n  lines"] * 40)
    assert tokens.encode(text).tolist() == tokens._encode(text)


@pytest.mark.parametrize("few, many", [(0, 5), (1, 1), (3, 900), (40, 60), (500, 20)])
def test_common_values_are_those_of_both_lists(few, many):
    rng = np.random.default_rng(few)
    a, b = (np.unique(rng.integers(1, 2000, n)) for n in (few, many))
    at_a, at_b = alignment.common_values(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
