"""Extracting the main text of web pages with boosted trees over their elements.

The trees judge for each element whether it holds main text. An element can
only be kept inside a kept parent, so the choice over a page is made jointly:
the kept elements are the top part of the page's tree with the highest summed
log-odds.

Pages carry no labels. The model learns from pages whose markup is clear: text
inside ``article`` or ``main`` but outside page furniture. Each is also shown
with that markup hidden and with furniture moved between its paragraphs, so
that the model also relies on density, links and names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .dom import FURNITURE, Page, features, parse
from .stored import checkpointed

#: Pages to learn from, about.
SAMPLE = 400
PAGES_AT_ONCE = 200
_MOVABLE = re.compile(r"<(nav|aside|footer|form|div class=\"ad\")[^>]*>.*?</(?:nav|aside|footer|form|div)>", re.S | re.I)
_PARAGRAPH = re.compile(r"<p\b[^>]*>.*?</p\s*>", re.S | re.I)
_FRAMES = ('<div class="comments">{}</div>', "<aside>{}</aside>", '<section id="related">{}</section>')
_MARKED = frozenset({"article", "main"})


def _labels(page: Page) -> np.ndarray:
    """Whether each element holds main text, by clear markup."""
    inside, barred = [False] * len(page.tags), [False] * len(page.tags)
    for i, tag in enumerate(page.tags):
        parent = page.parents[i]
        barred[i] = (i > 0 and barred[parent]) or tag in FURNITURE or bool(page.names[i] & 1)
        inside[i] = (i > 0 and inside[parent]) or tag in _MARKED
    holds = np.zeros(len(page.tags))
    for owner in page.owners:
        if inside[owner] and not barred[owner]:
            while owner >= 0 and not holds[owner]:
                holds[owner] = 1.0
                owner = page.parents[owner]
    return holds


def _with_moved_furniture(source: str) -> str:
    """The page with its furniture, and with paragraphs framed as furniture, placed between those of its main text."""
    pieces = [m[0] for m in _MOVABLE.finditer(source)]
    # page furniture can read like main text, as comments do
    prose = _PARAGRAPH.findall(source)
    pieces += [frame.format("".join(prose[first:first + 3])) for first, frame in enumerate(_FRAMES)]
    ends = [m.end() for m in re.finditer(r"</p\s*>", source, re.I)]
    for number, piece in enumerate(pieces):
        if ends:
            place = ends[(number * 7 + 1) % len(ends)]
            source = source[:place] + piece + source[place:]
            ends = [end + len(piece) if end > place else end for end in ends]
    return source


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch["html"].to_pylist():
            for variant, hidden in ((source, frozenset()), (source, _MARKED), (_with_moved_furniture(source), frozenset()),
                                    (_with_moved_furniture(source), _MARKED)):
                page = parse(variant)
                labels = _labels(page)
                if labels.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(features(page, hidden).tolist(), pa.list_(pa.float64())), pa.array(labels)],
                        names=["features", "label"])


class Trees:
    """Boosted trees as arrays, small enough to travel with a task."""

    def __init__(self, model: GBTClassificationModel | None = None):
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights) if model else ():
            nodes: list[tuple] = []
            self._add(tree._call_java("rootNode"), nodes)
            feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes))
            self.trees.append((feature, threshold, left, right, value * weight))

    def _add(self, node, nodes: list[tuple]) -> int:
        place = len(nodes)
        nodes.append((0, np.inf, place, place, node.prediction()))
        if node.subtreeDepth():
            split = node.split()
            left, right = self._add(node.leftChild(), nodes), self._add(node.rightChild(), nodes)
            nodes[place] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return place

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(rows), dtype=np.int64)
            while (left[at] != at).any():
                at = np.where(rows[every, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 2 * total


def main_text(page: Page, log_odds: np.ndarray) -> str:
    """The blocks of the kept elements, one a line."""
    worth = log_odds.tolist()
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[page.parents[i]] += worth[i]
    kept = [True] * len(worth)
    for i in range(1, len(worth)):
        kept[i] = worth[i] > 0 and kept[page.parents[i]]
    # text straight in the page has no element of its own to judge
    return "\n".join(block for owner, block in zip(page.owners, page.blocks) if kept[owner] and (owner or log_odds[0] > 0))


def _extractor(html_col: str, trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for first in range(0, batch.num_rows, PAGES_AT_ONCE):
                pages = [parse(source or "") for source in batch[html_col].slice(first, PAGES_AT_ONCE).to_pylist()]
                odds = trees.log_odds(np.concatenate([features(page) for page in pages]))
                ends = np.cumsum([len(page.tags) for page in pages])
                texts += [main_text(page, part) for page, part in zip(pages, np.split(odds, ends[:-1]))]
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(texts, pa.string())], names=batch.schema.names + ["text"])
    return run


def train_content_trees(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE) -> Trees:
    """Learn from about ``sample`` pages with clear markup; without any, no element is kept."""
    clear = pages.where(F.col(html_col).rlike(r"(?i)<(article|main)\b")).select(F.col(html_col).alias("html"))
    share = min(1.0, sample / max(clear.count(), 1))
    drawn = clear.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    examples = checkpointed(drawn.mapInArrow(_examples, "features array<double>, label double"))
    if examples.agg(F.countDistinct("label")).first()[0] < 2:
        return Trees()
    table = examples.select(array_to_vector("features").alias("features"), "label")
    return Trees(GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, subsamplingRate=0.8,
                               featureSubsetStrategy="0.5").fit(table))


def extract_main_text(pages: DataFrame, trees: Trees, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; a column of that name is replaced.

    Scripts, styles and markup are gone, character references decoded, white space
    inside a block is one space, and blocks stand in page order, one a line. A
    null or empty page has an empty text.
    """
    pages = pages.drop("text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema] + ["text string"])
    return pages.mapInArrow(_extractor(html_col, trees), schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train_content_trees(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
