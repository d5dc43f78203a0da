"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

A Spark ML model predicts whether each node contains main text. These predictions can be inconsistent, such as keeping
a paragraph but dropping its enclosing comment section. Decoding therefore selects the most likely labelling in which
every kept node has a kept parent and every kept element has a kept child. Pages are parsed, scored and decoded in the
task that reads them, and are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.dom import DomForest, features, parse_pages
from eventgate.llm.frames import (
    bounded_sample,
    map_batches,
    stored,
    utf8_bytes,
    with_arrow_columns,
)
from eventgate.llm.layouts import generate_synthetic_pages
from eventgate.session import new_scratch_path

MAX_TRAINING_PAGES = 2000
MAX_WEAKLY_LABELLED_PAGES = 300


def fit_extractor(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    n_trees: int = 20,
    max_depth: int = 8,
) -> GBTClassificationModel:
    """Train a node classifier on a sample of at most ``max_pages`` labelled pages.

    ``labelled`` has the columns ``html`` and ``main_text``, whose text blocks are separated by blank lines. Rows with
    a null in either column are dropped, and at least one row must remain. Spark ML can save and load the model.
    """
    sample_df = bounded_sample(
        labelled.select("html", "main_text").dropna(), F.col("html"), max_pages
    )
    pages = sample_df.select(utf8_bytes("html").alias("html"), "main_text")
    repartitioned_df = pages.repartition(
        min(labelled.sparkSession.sparkContext.defaultParallelism, max_pages // 500 + 1)
    )
    training_df = stored(
        map_batches(
            repartitioned_df, _label_nodes, "features array<float>, label double"
        )
    )
    if training_df.isEmpty():
        raise ValueError("There are no labelled pages to learn from.")
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=25,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    return classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def fit_default_extractor(
    pages: DataFrame, html: str = "html", max_pages: int = MAX_WEAKLY_LABELLED_PAGES
) -> GBTClassificationModel:
    """Train without manual labels, using synthetic pages and at most ``max_pages`` weakly labelled real pages.

    A sampled page is used only if its markup is unambiguous: exactly one ``<article>``, free of boilerplate and link
    lists.
    """
    sample_df = bounded_sample(
        pages.select(F.col(html).alias("html")), F.col("html"), max_pages
    )
    weakly_labelled_df = with_arrow_columns(
        sample_df, _infer_weak_labels, "main_text string", utf8_bytes("html")
    )
    return fit_extractor(
        stored(
            weakly_labelled_df.unionByName(generate_synthetic_pages(pages.sparkSession))
        )
    )


def extract_main_text(
    pages: DataFrame, model: GBTClassificationModel, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text blocks in document order, separated by two newlines.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles, controls and hidden
    elements are always excluded. Malformed or deeply nested markup is parsed on a best-effort basis. Null or empty
    pages, and pages without main content, produce an empty string. Rows are processed independently, including
    duplicates, and other columns pass through.
    """
    return with_arrow_columns(
        pages,
        partial(_extract_batch, _export_tree_arrays(pages.sparkSession, model)),
        "text string",
        utf8_bytes(html),
    )


def decode_tree(
    parents: list[int], is_text: list[bool], log_odds: list[float]
) -> list[bool]:
    """Return a mask of the consistent set of nodes that maximizes the total log-odds.

    Parents must precede their children, and each root must be its own parent.
    """
    scores = list(log_odds)
    positive_child_sums = [0.0] * len(parents)
    best_child_scores = [-math.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node]:
            scores[node] += positive_child_sums[node] or best_child_scores[node]
        if scores[node] > 0:
            positive_child_sums[parents[node]] += scores[node]
        if parents[node] != node and scores[node] > best_child_scores[parents[node]]:
            best_child_scores[parents[node]] = scores[node]
    keep_mask = []
    for node, parent in enumerate(parents):
        if parent == node:
            keep_mask.append(scores[node] > 0)
            continue
        keep_mask.append(
            keep_mask[parent]
            and (scores[node] > 0 or scores[node] == best_child_scores[parent])
        )
        if keep_mask[node]:
            best_child_scores[parent] = math.inf
    return keep_mask


def _export_tree_arrays(
    spark: SparkSession, model: GBTClassificationModel
) -> list[tuple[np.ndarray, ...]]:
    """Export each tree as arrays of feature indices, thresholds, children and log-odds. Leaves point to themselves."""
    model_path = new_scratch_path(spark)
    model.save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    trees = []
    for tree_id, weight in enumerate(model.treeWeights):
        rows = [
            (
                max(node.split.featureIndex, 0),
                sum(node.split.leftCategoriesOrThreshold),
                (
                    (node.leftChild, node.rightChild)
                    if node.leftChild >= 0
                    else (node.id, node.id)
                ),
                2 * weight * node.prediction,
            )
            for node in sorted(
                (node for node in nodes if node.treeID == tree_id),
                key=lambda node: node.id,
            )
        ]
        trees.append(tuple(np.array(column) for column in zip(*rows, strict=True)))
    return trees


def _predict_log_odds(
    trees: list[tuple[np.ndarray, ...]], feature_matrix: np.ndarray
) -> np.ndarray:
    rows = np.arange(len(feature_matrix))
    log_odds = np.zeros(len(feature_matrix))
    for feature_indices, thresholds, children, values in trees:
        nodes = np.zeros(len(rows), np.int64)
        while (
            (
                next_nodes := children.take(
                    2 * nodes
                    + (feature_matrix[rows, feature_indices[nodes]] > thresholds[nodes])
                )
            )
            != nodes
        ).any():
            nodes = next_nodes
        log_odds += values[nodes]
    return log_odds


def _extract_batch(trees: list[tuple[np.ndarray, ...]], pages: pa.Array) -> dict:
    forest = parse_pages(pages.to_pylist())
    log_odds = _predict_log_odds(trees, features(forest))
    keep_mask = decode_tree(
        forest.parents.tolist(), (forest.lengths() > 0).tolist(), log_odds.tolist()
    )
    return {
        "text": pa.array(
            _join_text_blocks(forest, np.array(keep_mask), len(pages)), pa.string()
        )
    }


def _join_text_blocks(
    forest: DomForest, keep_mask: np.ndarray, n_pages: int
) -> list[str]:
    blocks_per_page = [[] for _ in range(n_pages)]
    for node in np.flatnonzero(keep_mask & (forest.lengths() > 0)):
        blocks_per_page[forest.pages[node]].append(forest.texts[node])
    return ["\n\n".join(blocks) for blocks in blocks_per_page]


def _infer_weak_labels(pages: pa.Array) -> dict:
    forest = parse_pages(pages.to_pylist())
    is_article = forest.of_kind("article") & (forest.lengths() == 0)
    in_article = forest.inside(is_article)
    is_boilerplate = in_article & (
        forest.inside(forest.hints > 1) | (2 * forest.link_chars > forest.lengths())
    )
    n_articles, n_boilerplate_nodes = (
        np.bincount(forest.pages, mask) for mask in (is_article, is_boilerplate)
    )
    is_ambiguous = (n_articles != 1) | (n_boilerplate_nodes > 0)
    return {
        "main_text": pa.array(
            _join_text_blocks(forest, in_article, len(pages)),
            pa.string(),
            mask=is_ambiguous,
        )
    }


def _label_nodes(batch: pa.RecordBatch) -> dict:
    forest = parse_pages(batch["html"].to_pylist())
    main_texts = batch["main_text"].to_pylist()
    main_blocks = [
        {" ".join(block.split()) for block in text.split("\n\n")} - {""}
        for text in main_texts
    ]
    is_main = np.array(
        [
            text in main_blocks[page_index]
            for text, page_index in zip(forest.texts, forest.pages, strict=True)
        ]
    )
    feature_matrix = features(forest)
    vectors = pa.FixedSizeListArray.from_arrays(
        feature_matrix.ravel(), feature_matrix.shape[1]
    ).cast(pa.list_(pa.float32()))
    return {
        "features": vectors,
        "label": (forest.below(is_main) > 0).astype(np.float64),
    }
