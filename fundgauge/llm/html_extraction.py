"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The model scores every element and text node. A pass over each page's DOM then finds the best
selection in which nothing is kept inside a dropped element. Extraction is one scan with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fundgauge.llm.boosting import BoostedTrees, fit_trees
from fundgauge.llm.dom import parse_pages
from fundgauge.llm.dom_features import decode, node_features, normalise_logits_by_box
from fundgauge.llm.frames import map_texts
from fundgauge.llm.layouts import labelled_page

_HTML = "coalesce(string(html), '') AS text"


def generate_pages(spark: SparkSession, num_pages: int = 12_000) -> DataFrame:
    """Generate the ``html`` of labelled synthetic pages, each with a different layout."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"html": list(map(labelled_page, batch["id"].to_pylist()))}
            )

    return spark.range(num_pages).mapInArrow(generate_batches, "html string")


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 12_000, max_nodes: int = 450_000
) -> BoostedTrees:
    """Learn which nodes hold main text, from ``html`` that marks it with ``data-main-text``.

    At most ``max_pages`` pages and ``max_nodes`` of their nodes are used, both chosen by a hash.
    The attribute is never a feature. Without any page a ``ValueError`` is raised.
    """

    def featurise_batch(batch: pa.RecordBatch) -> dict:
        forest = parse_pages(batch["text"].to_pylist())
        roots = np.flatnonzero(forest.depth == 0)
        page_indices = np.cumsum(forest.depth == 0) - 1
        return {
            "page": batch["page"].take(page_indices),
            "node": np.arange(len(page_indices)) - roots[page_indices],
            "features": list(map(bytes, np.ascontiguousarray(node_features(forest).T))),
            "label": forest.subtree_sums(forest.labelled) > 0,
        }

    pages = (
        labelled_pages.selectExpr(_HTML, "xxhash64(html) AS page")
        .orderBy("page")
        .limit(max_pages)
    )
    pages = pages.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism
    )
    schema = "page long, node long, features binary, label boolean"
    nodes = map_texts(pages, lambda: featurise_batch, schema)
    hashed_nodes = nodes.selectExpr("xxhash64(page, node) AS lot", "features", "label")
    sample = hashed_nodes.orderBy("lot").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("There is no labelled page to learn from")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.uint8)
    feature_columns = np.ascontiguousarray(features.reshape(len(sample), -1).T)
    return fit_trees(feature_columns, sample["label"].to_numpy())


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return ``page_id, url, blocks``, with the main text blocks of each row's ``html`` in order.

    Character entities are decoded, and whitespace within a block is collapsed to a single space.
    Scripts, styles and hidden elements are excluded. If no ``model`` is given, one is trained on
    synthetic pages.

    A null or empty page has no blocks, and malformed markup is parsed on a best-effort basis. Page
    length and nesting depth are not limited. Rows are processed independently, including duplicates
    and rows with a null id or URL. Other columns are ignored, and empty input returns no rows.
    """
    spark = pages.sparkSession
    model_broadcast = spark.sparkContext.broadcast(
        tuple(model or fit_extractor(generate_pages(spark)))
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        forest = parse_pages(batch["text"].to_pylist())
        logits = BoostedTrees(*model_broadcast.value).logits(node_features(forest))
        keep_mask = decode(forest, normalise_logits_by_box(forest, logits))
        texts = [
            text if keep else "" for text, keep in zip(forest.texts, keep_mask.tolist())
        ]
        roots = np.flatnonzero(forest.depth == 0)
        blocks = [list(filter(None, texts[root : forest.end[root]])) for root in roots]
        return {"page_id": batch["page_id"], "url": batch["url"], "blocks": blocks}

    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), expr(_HTML)
    )
    return map_texts(
        input_df,
        lambda: extract_batch,
        "page_id long, url string, blocks array<string>",
    )
