"""Sharding, mixing, embeddings, pages and tokens on small made-up tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import embedding_dedup, html_text, mixing, sharding, token_output
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.dom import parse


def test_shards_follow_weights_and_stay_put(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3990, F.col("id")).alias("key"), F.lit("x").alias("slot"))
    found = [r.asDict() for r in sharding.assign_shards(rows, F.col("key"), [1, 2, 0, 1]).collect()]
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == {0, 1, 3} and 1800 < len(slots[1]) < 2200
    wider = {r["key"]: r["shard"] for r in rows.withColumn("shard", sharding.rendezvous_shard(F.col("key"), [1, 2, 0, 1, 1])).collect()}
    moved = [r for r in found if wider[r["key"]] != r["shard"]]
    assert 600 < len(moved) < 1000 and all(wider[r["key"]] == 4 for r in moved)
    assert sharding.assign_shards(rows.limit(0), F.col("key"), [1]).count() == 0


def test_sources_reach_their_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500), ("empty", 0)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [5, 2, 1], 1.5, 2.0).collect()}
    # b and the null source would share 2195 evenly, but the latter stops at twice its size like the rest
    assert targets == {"a": 200.0, "b": pytest.approx(1195.0), "c": 20.0, "empty": 0.0, None: 1000.0}


def test_mixed_documents_repeat_in_proportion(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("big")).alias("source"), F.lit(1).alias("size"))
    mixed = mixing.mix_sources(docs, weights=[1.0], total=1.5, most=2.0)
    assert mixed.columns == docs.columns
    counts = Counter(r["source"] for r in mixed.collect())
    assert counts[None] == 2000 and abs(counts["big"] - 2500) < 100
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    empty = docs.limit(3).withColumn("text", F.lit(None).cast("string"))
    assert {r["copies"] for r in mixing.with_copies(empty).collect()} == {0}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 7), (101, 100)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 120)}


def test_embedding_groups_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 16))
    vectors = [(i, (centres[i % 12] + 0.04 * draw.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    vectors += [(200, vectors[0][1], 0), (201, vectors[0][1], 1), (202, vectors[0][1], None), (203, None, 0), (204, [0.0] * 16, 0),
                (205, [float("nan")] * 16, 0), (206, [None] * 16, 0), (207, [], 0), (208, [1e300] * 16, 0), (209, [1e-300] * 16, 0)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("keys", F.lit(1))
    found = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(table).collect()}
    usable = {i: (np.array(v, dtype=float), label) for i, v, label in vectors if i <= 201 or i >= 208}
    unit = {i: (v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()), label) for i, (v, label) in usable.items()}
    links = {i: {j for j in unit if j != i and unit[i][1] == unit[j][1] and unit[i][0] @ unit[j][0] >= 0.98} for i in unit}
    true, got = sum(map(len, links.values())), sum(found[i]["n_links"] for i in unit)
    assert 0.9 * true <= got <= true
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(202, 208))
    assert found[200]["component_id"] == 0 and found[209]["component_id"] == 208
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0


def test_pages_are_read_leniently():
    page = parse("<p>One &amp;\n two<p><b>three<br>four<script>if (a < b) '</p>'</script><ul><li>x<li>y</ul>tail<!-- no")
    assert page.blocks == ["One & two", "three four", "x", "y", "tail"]
    assert parse("").blocks == [] and parse("a < b").blocks == ["a < b"]


def test_elements_without_end_tag_leave_the_text_after_them():
    assert parse("<head><title>T</title><meta charset=x><style>p {}</style><body><p>one").blocks == ["one"]
    assert parse("<head><script>'</head><p>no'</script><title>T</title><p>one</p>").blocks == ["one"]
    assert parse("<head><title>T</head><body><p>one").blocks == ["one"]
    assert parse("<head><script src=x /></head><body><p>one").blocks == ["one"]
    assert parse('<p>one <svg class="i"/> two</p><p>three').blocks == ["one two", "three"]
    assert parse("<p>one<svg><path d=x></p><p>two</p><svg><text>no</text></svg><p>three").blocks == ["one", "two", "three"]
    assert parse("<svg><foreignObject><p>no</p></foreignObject></svg><p>one").blocks == ["one"]
    assert parse("<p>one</p><script>'<p>no").blocks == ["one"]


def test_main_text_leaves_out_furniture(spark):
    prose = "<p>" + "A sentence, then one more. " * 6 + "</p>"
    furniture = '<nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav>'
    clear = f"<body>{furniture}<article><h1>Title</h1>{prose * 3}</article><div class='ad'>Buy it now.</div><footer>(c) us</footer>"
    table = spark.createDataFrame([(i, clear.replace("Title", f"Title {i}")) for i in range(30)], "page_id long, html string")
    trees = html_text.train_content_trees(table)
    clear = clear.replace("Title", "Title 40")
    pages = spark.createDataFrame([(1, clear), (2, None), (3, ""), (4, clear.replace("</article>", f'<div class="comments">{prose}</div></article>'))],
                                  "page_id long, html string").withColumn("text", F.lit(0))
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages, trees).collect()}
    expected = "\n".join(["Title 40"] + [("A sentence, then one more. " * 6).strip()] * 3)
    assert found == {1: expected, 2: "", 3: "", 4: expected}


def test_written_tokens_equal_direct_encoding(spark, tmp_path):
    from tokenizers import Tokenizer

    content = token_output.tokenizer_json()
    tokenizer = Tokenizer.from_str(content)
    texts = {5: "Hello  world, it's 42!\n\n next  line", 1: "", 2: None, 9: "café   noir   x y", 3: "a b " * 3000, 4: " lead and trail ",
             7: "a <|endoftext|> b<|endoftext|>  c"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, start int")
    token_output.write_tokens(docs, str(tmp_path / "tokens"), content)
    found = {r["doc_id"]: r for r in token_output.read_token_index(spark, str(tmp_path / "tokens")).collect()}

    start = 0
    for key in sorted(texts):
        ids = np.array(tokenizer.encode(texts[key] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert (found[key]["start"], found[key]["n_tokens"], found[key]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert corpus_pipeline.cut_benchmark_passages(spark, kept, folder).schema.names == docs.columns
