"""Phrase mining against a count of every word sequence, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeline.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counts(rows) -> tuple[dict, Counter]:
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                found[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return found, total


def _expected(rows, least: int, top: int) -> set[tuple]:
    found, total = _counts(rows)
    result = set()
    for lang, counts in found.items():
        often = {phrase: a for phrase, a in counts.items() if a >= least and " " in phrase}
        within = {" ".join(words[i:j]) for phrase, a in often.items() for words in [phrase.split(" ")]
                  for i in range(len(words)) for j in range(i + 2, len(words) + 1)
                  if j - i < len(words) and a >= often[" ".join(words[i:j])]}
        scored = []
        for phrase in often.keys() - within:
            words, a = phrase.split(" "), often[phrase]
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), (phrase, a, left, right, total[lang], score)))
        result |= {(lang, rank, *row) for rank, (*_, row) in enumerate(sorted(scored)[:top], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["Éa", "b", "C", "dd", "e-e", "f\x00", "gé", "h"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(60)) for _ in range(40)]
    texts += ["new york city", "New York City!"] * 9 + [None, "", " ", ".,;", "one", "x" * 5000]
    return [(i, text, rng.choice(["aa", "aa", "bb", None]), "clash", "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize("least, top", [(3, 1000), (12, 1000), (12, 3), (10**6, 10)])
def test_phrases_equal_a_count_of_every_sequence(spark, rows, least, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(phrases.frequent_phrases(docs, least), top)
    assert {tuple(row) for row in found.collect()} == _expected(rows, least, top)


def test_results_do_not_depend_on_block_and_flush_sizes(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 40)
    monkeypatch.setattr(phrases, "HASHES_PER_FLUSH", 50)
    monkeypatch.setattr(phrases, "LEAST_BUCKETS", 1024)
    found = phrases.collocations(phrases.frequent_phrases(docs, 12))
    assert {tuple(row) for row in found.collect()} == _expected(rows, 12, 2000)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(phrases.frequent_phrases(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_summary_keeps_every_frequent_key_within_its_capacity():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 50_000, 30_000), np.repeat(np.arange(20), 100)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    kept = set(summary.frequent(100).tolist())
    assert {key for key, n in Counter(keys.tolist()).items() if n >= 100} <= kept
    assert len(kept) <= summary.capacity
