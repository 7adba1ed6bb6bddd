"""Token counts, ranked search and the conversation tree on small made-up tables, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import postings, prefix_tree, ranked_search, token_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _tokenizer():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_token_counts_equal_direct_encoding(spark):
    from tokenizers import Tokenizer

    content = _tokenizer()
    texts = ["", None, "it's <|endoftext|> a.b 'S x'S", "12ab3 <|ENDOFTEXT|> a<|startoftext|>b", "don't'll ...''--", "x" * 5000,
             "é a'́ .́ ́x", "日本語 漢字。かな １２", "tab\tand\x1cmore\x00", "many words " * 4000, "many words " * 4000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, content).collect()}
    tokenizer = Tokenizer.from_str(content)
    for i, text in enumerate(texts):
        assert found[i]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text
        assert found[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.count_tokens(docs.limit(0), content).count() == 0


def test_colliding_pieces_replace_each_other():
    table = token_counts.PieceLengths(2)
    hashes = np.array([1, 5, 2, 9], dtype=np.uint64)  # 1, 5 and 9 share a slot
    table.put(hashes, np.array([10, 50, 20, 90]))
    assert table.get(hashes).tolist() == [-1, -1, 20, 90]


def test_posting_blocks_survive_compression():
    draw = np.random.default_rng(1)
    docs = np.sort(np.concatenate((draw.integers(0, 60_000, 3000), np.full(700, 5))))
    terms = draw.choice([-3, 7, 8], len(docs))
    terms[docs == 5] = 7
    index = postings.Postings.of(terms, docs, np.arange(60_000) + 1)
    for number, term in enumerate(index.terms.tolist()):
        blocks = np.arange(index.first_block[number], index.first_block[number + 1])
        found, tf = index.read(blocks)
        assert dict(zip(found.tolist(), tf.tolist())) == Counter(docs[terms == term].tolist())
        assert index.most[blocks].max() == tf.max() and index.shortest[blocks].min() == found.min() + 1


def _ranked(docs: dict, items: dict, k: int) -> dict:
    counts = {key: Counter(WORD.findall(_lower(text or ""))) for key, text in docs.items()}
    counts = {key: c for key, c in counts.items() if c}
    total, frequency = sum(sum(c.values()) for c in counts.values()), Counter(w for c in counts.values() for w in c)
    out = {}
    for item, text in items.items():
        scores = Counter()
        for word in set(WORD.findall(_lower(text or ""))):
            for key, c in counts.items():
                if word in c:
                    weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * frequency[word] + 1)))
                    norm = 50 + 50 * sum(c.values()) * len(counts) // total
                    scores[key] += weight * (10**9 * c[word] // (1000 * c[word] + 20 * norm))
        best = sorted(((-s, key) for key, s in scores.items() if s > 0))[:k]
        out[item] = [(rank, key, -s) for rank, (s, key) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("shard", [7, 1 << 14])
def test_ranking_equals_brute_force(spark, monkeypatch, shard):
    draw = random.Random(7)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(4000)]
    docs = {i: " ".join(draw.choices(words, k=draw.choice([3, 30, 200]))) for i in range(150)}
    docs |= {200: docs[3], 201: docs[3].upper(), 202: None, 203: "", 204: "- !"}
    items = {1: docs[3], 2: "w1 w2 w3", 3: None, 4: "unheard of", 5: " ".join(words[:300]), None: "W1-w7"}
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 250)  # several blocks of queries
    texts = spark.createDataFrame([(k, v, 1) for k, v in docs.items()], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(k, v, 1) for k, v in items.items()], "item_id long, text string, rank int")
    found = defaultdict(list)
    for r in ranked_search.rank_documents(texts, asked, k=10, shard_documents=shard).collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    expected = _ranked(docs, items, 10)
    assert {item: sorted(rows) for item, rows in found.items()} == {item: rows for item, rows in expected.items() if rows}
    assert ranked_search.rank_documents(texts.limit(0), asked).count() == 0


def _nodes(conversations: dict[int, tuple]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in sorted(conversations.items()):
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(m[:-1] == n and m for m in members) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children, leaves, saved,
                 hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("steps", [5, 1000])
def test_conversation_tree_equals_brute_force(spark, several_partitions, steps):
    # made-up chat turns; half of the conversations are copies of one
    draw = random.Random(2)
    chats = {i: tuple((draw.choice(["user", ""]), draw.choice(["hi", "é", ""])) for _ in range(draw.randrange(6))) for i in range(40)}
    chats |= {i: (("user", "hi"), ("bot", "hello")) for i in range(100, 140)}
    rows = [(i, n or None, role or None, text or None, "x") for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    found = prefix_tree.prefix_tree(turns, ids, shard_steps=steps).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _nodes(chats)
    assert prefix_tree.prefix_tree(turns.where(F.lit(False))).count() == 0
