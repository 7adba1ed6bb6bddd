"""Text operators on small made-up documents, against brute force and round trips."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import decontamination, id_coder, jaccard_join, language, phrase_index, quality, toxicity, vector_tree
from ledgerlens.llm.words import ALPHANUMERIC, SPACED, iter_words

SCHEMA = "doc_id long, text string, n long, component string"


def _words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(count)]


def _components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["One two  THREE", None, "", "three\tone", "é" * 5 + " two", "x" * 200_000 + " one"]
    found = [w for words in iter_words(pa.array(texts), SPACED) for w in np.split(words.hashes, words.bounds[1:-1])]
    assert [len(w) for w in found] == [3, 0, 0, 2, 2, 2]
    assert found[0][0] == found[3][1] == found[5][1] and found[0][2] == found[3][0] and found[0][1] == found[4][1]
    assert [len(w.hashes) for w in iter_words(pa.array(["a-b c3é, d"]), ALPHANUMERIC)] == [4]


def test_near_duplicates_equal_brute_force(spark):
    base = _words(60, 1)
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(base[:57]), 4: " ".join(base[:30]), 5: None, 6: "",
             7: "two words", 8: "two  WORDS", 9: "two", 10: " ".join(_words(60, 2)), 11: "   ", 12: " ".join(base[3:60])}
    for number in range(13, 40):  # a chain in which only neighbours are alike
        texts[number] = " ".join(_words(200, 3)[4 * number:4 * number + 60])
    rows = [(key, text, 1, "kept") for key, text in texts.items()] + [(1, texts[1], 2, "again"), (None, texts[10], 3, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in jaccard_join.ngram_jaccard_components(docs).collect()}
    expected = _components(texts)
    assert {key: found[key]["component_id"] for key in texts} == expected
    assert found[None]["component_id"] == 10
    assert found[5]["n_ngrams"] == 0 and found[7]["n_ngrams"] == 1 and found[1]["n_ngrams"] == 56


def test_near_duplicates_keep_one_document_a_group(spark):
    base = " ".join(_words(40, 4))
    docs = spark.createDataFrame([(1, base, 1, "x"), (1, base, 1, "x"), (2, base + " end", 1, "x"), (3, None, 1, "x")], SCHEMA)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert jaccard_join.drop_near_duplicates(docs.limit(0)).count() == 0


def test_phrase_index_finds_every_occurrence():
    draw = np.random.default_rng(5)
    text = np.append(draw.integers(0, 4, 600), 0)
    index = phrase_index.PhraseIndex(text)
    for length in (1, 2, 4):
        phrases = np.unique(draw.integers(1, 5, (20, length)), axis=0)
        phrase, position = index.find(phrases)
        expected = {(p, i) for p, words in enumerate(phrases) for i in range(len(text) - length + 1)
                    if (text[i:i + length] == words).all()}
        assert set(zip(phrase.tolist(), position.tolist())) == expected


def test_benchmark_passages_are_found_and_cut(spark):
    item = _words(14, 6)
    passage = " ".join(item[2:13])
    docs = spark.createDataFrame([
        (1, f"Before. {passage.upper()}, after", 1, "x"), (2, "short Phrase here", 1, "x"), (3, " ".join(item[:9]), 1, "x"),
        (4, None, 1, "x"), (5, "", 1, "x"), (6, f"{passage} {passage}", 1, "x")], "doc_id long, text string, n_words long, items string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(item)), (11, "short-phrase"), (12, None), (None, "after")],
                                      "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    covered = {key: sum(s["last"] - s["first"] + 1 for s in r["spans"]) for key, r in found.items()}
    assert covered == {1: 11, 2: 2, 3: 0, 4: 0, 5: 0, 6: 22}
    assert sorted(found[1]["items"]) == [9, 10] and found[2]["items"] == [11] and found[4]["n_words"] == 0
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_passages(docs.drop("items"), benchmark).collect()}
    assert cut[1] == "Before. , after" and cut[2] == " here" and cut[3] == " ".join(item[:9]) and cut[4] is None


@pytest.mark.parametrize("ids", [[], [7], [0, 0, 0], list(range(5000)), [5, 6, 7] * 3000])
def test_token_ids_survive_coding(ids):
    ids = np.array(ids, dtype=np.uint32)
    table = id_coder.Frequencies.of(ids)
    blocks = id_coder.encode_blocks(ids, table, block=1000)
    assert id_coder.decode_blocks(blocks, table).tolist() == ids.tolist()
    if len(ids) > 1000:
        assert id_coder.decode_blocks(blocks[1:2], table).tolist() == ids[1000:2000].tolist()
        count, checksum, data = blocks[0]
        with pytest.raises(ValueError, match="damaged"):
            id_coder.decode_blocks([(count, checksum ^ 1, data)], table)


def _labelled(spark):
    rows = []
    for number in range(240):
        bad, rude = number % 3 == 0, number % 4 == 0
        words = _words(40, 100 + number)
        text = " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words)
        rows.append((number, text + (" nastyword" if rude else ""), 0 if bad else 1, int(rude), "de" if number % 2 else "en"))
    rows += [(1000, None, 1, 1, None), (1001, "", None, None, "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, score string")


def test_classifiers_rank_unseen_documents(spark):
    table = _labelled(spark)
    docs, labels = table.select("doc_id", "text", "score"), table.select("doc_id", "quality", "toxic")
    for train, score, label in ((quality.train_quality_model, quality.score_quality, "quality"),
                                (toxicity.train_toxicity_model, toxicity.score_toxicity, "toxic")):
        weights = train(docs.where("doc_id < 160"), labels)
        rows = score(docs, weights).join(labels, "doc_id").collect()
        assert len(rows) == 242 and all(0 <= r["score"] <= 1 for r in rows)
        unseen = [r for r in rows if 160 <= r["doc_id"] < 240]
        assert min(r["score"] for r in unseen if r[label]) > max(r["score"] for r in unseen if not r[label])


def test_language_filter(spark):
    spoken = {"en": "the other weather is with them there ", "de": "ich nicht schon auch machen durch "}
    rows = [(i, text * (1 + i % 3), lang) for i in range(20) for lang, text in spoken.items()]
    known = language.train_language_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "The weather there", 1), (2, "schon durch", 1), (3, None, 1), (4, "12 — !", 1), (5, "", 1)],
                                 "doc_id long, text string, score int")
    found = {r["doc_id"]: r for r in language.predict_language(docs, known).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert found[1]["score"] > 0.8 and found[3]["score"] == 0




def test_tree_join_leaves_out_only_impossible_pairs():
    draw = np.random.default_rng(8)
    key = np.sort(draw.choice([1, 2, 3, 9], 300, p=[0.7, 0.2, 0.09, 0.01]))
    component = draw.integers(0, 6, 300)
    counts = (draw.poisson(9, (5, 16))[draw.integers(0, 5, 300)] + draw.poisson(0.8, (300, 16))).astype(np.int32)
    size = counts.sum(axis=1) + draw.integers(0, 3, 300)
    a, b, room = vector_tree.possible_pairs(key, component, size, counts, 80)
    expected = {(i, j) for i in range(300) for j in range(i + 1, 300) if key[i] == key[j] and component[i] != component[j]
                and np.minimum(counts[i], counts[j]).sum() * 180 >= (size[i] + size[j]) * 80}
    assert expected and len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected and room.min() >= 0


def test_each_component_proposes_its_likeliest_pairs():
    a, b, room = np.array([1, 1, 1, 2, 5]), np.array([2, 3, 4, 3, 6]), np.array([0.9, 0.8, 0.7, 0.1, 0.0])
    assert vector_tree.best_of_each(a, b, room, 1).tolist() == [True, True, True, False, True]
    assert vector_tree.best_of_each(a, b, room, 2).all()
    assert vector_tree.best_of_each(a[:0], b[:0], room[:0], 1).tolist() == []
