"""Extract the main text of web pages with a conditional random field over their DOM trees.

Each node is labelled as content or boilerplate. Node features provide the unary potentials, and
parent-child potentials encourage neighbours to share a label. Belief propagation gives each text
block its probability of being content. Extraction runs within each partition, with no shuffle.

Every input row produces one result, regardless of its id. Null, empty or malformed HTML yields any
recoverable text, or an empty string. Other columns are ignored.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.llm import dom
from tallystar.llm.arrays import Batches, split_batches_by_bytes, lengths_to_offsets
from tallystar.llm.page_features import FEATURES, PageFeatures
from tallystar.llm.tables import bounded_sample, apply_text_udf, stored, text_or_empty
from tallystar.llm.tree_crf import Forest, TreeCrf

_BATCH_BYTES = 2**19
_EXAMPLES_SCHEMA = (
    "page long, steps_up long, depth long, role long, features array<long>, state long"
)

# Per role: the penalty for a content child under a boilerplate parent, and for the reverse.
_TRANSITION_COSTS = [(6, 6), (3, 3), (2, 1), (0, 1), (0, 1), (6, 0)]

UNTRAINED_MODEL = TreeCrf(
    np.array([weight for group in FEATURES.values() for weight in group.values()]),
    -np.array(
        [
            [[0, entry_cost], [exit_cost, 0]]
            for entry_cost, exit_cost in _TRANSITION_COSTS
        ],
        float,
    ),
)


def sample_pages(
    pages: DataFrame, max_pages: int = 400, max_page_bytes: int = 2**18
) -> DataFrame:
    """Sample up to ``max_pages`` pages for training, dropping any over ``max_page_bytes``."""
    sample = bounded_sample(pages, max_pages, "page_id")
    return stored(sample.where(F.octet_length("html") <= max_page_bytes))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and a weak ``main_text`` label for pages whose markup identifies the article."""
    marked_text = apply_text_udf(
        lambda html: "\n".join(PageFeatures(dom.parse(html)).marked_text()), "string"
    )
    texts = pages.select(F.col("html").alias("text"))
    labelled_pages = texts.select(
        F.col("text").alias("html"), marked_text.alias("main_text")
    )
    return labelled_pages.where(F.col("main_text") != "")


def fit(labelled_pages: DataFrame, initial_model: TreeCrf = UNTRAINED_MODEL) -> TreeCrf:
    """Train on a bounded sample (see :func:`sample_pages`) with ``html`` and ``main_text`` columns.

    Each page is also featurized without its semantic tags and names, so the model learns to rely on
    structure when a site lacks them. Returns ``initial_model`` if there are no pages.
    """

    def build_examples(batches: Batches) -> Iterator[pa.RecordBatch]:
        for page in chain.from_iterable(batch.to_pylist() for batch in batches):
            nodes = dom.parse(page["html"])
            variants = [PageFeatures(nodes), PageFeatures(nodes, read_names=False)]
            forest = _build_forest(variants)
            columns = {
                "page": np.full(2 * len(nodes), page["page"]),
                "steps_up": np.arange(2 * len(nodes)) - forest.parents,
                "depth": forest.depths,
                "role": forest.roles,
                "features": forest.features.tolist(),
                "state": 2 * _label_nodes(variants[0], page["main_text"].split("\n")),
            }
            yield pa.record_batch(columns)

    pages = labelled_pages.select(
        text_or_empty("html"), text_or_empty("main_text")
    ).distinct()
    pages = pages.withColumn("page", F.xxhash64("html", "main_text"))
    examples = (
        pages.mapInArrow(build_examples, _EXAMPLES_SCHEMA).toArrow().sort_by("page")
    )
    if not len(examples):
        return initial_model
    parent_offsets, depths, roles, labels = (
        examples[name].to_numpy() for name in ("steps_up", "depth", "role", "state")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return initial_model.fitted(
        Forest(np.arange(len(examples)) - parent_offsets, depths, roles, features),
        labels,
    )


def extract(
    pages: DataFrame, model: TreeCrf, keep_columns: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return ``keep_columns`` and the ``text`` extracted from ``html``, one content block per line."""

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
            texts = pa.array(
                extract_main_texts(batch["html"].to_pylist(), model), pa.string()
            )
            yield pa.record_batch(
                [*(batch[name] for name in keep_columns), texts],
                [*keep_columns, "text"],
            )

    schema = StructType(
        [*pages.select(*keep_columns).schema, *StructType.fromDDL("text string")]
    )
    non_html_columns = [name for name in keep_columns if name != "html"]
    return pages.select(*non_html_columns, text_or_empty("html")).mapInArrow(
        extract_batches, schema
    )


def extract_main_texts(htmls: Sequence[str], model: TreeCrf) -> list[str]:
    """Extract the main text of each page, running inference once for the whole batch."""
    pages = [PageFeatures(dom.parse(html)) for html in htmls]
    predictions = iter((model.marginals(_build_forest(pages)) > 0.5).tolist())
    return [
        "\n".join(
            node.text
            for node, is_content in zip(page.nodes, predictions)
            if is_content and node.text
        )
        for page in pages
    ]


def _build_forest(pages: Sequence[PageFeatures]) -> Forest:
    node_counts = [len(page.nodes) for page in pages]
    nodes = [node for page in pages for node in page.nodes]
    return Forest(
        np.array([node.parent for node in nodes])
        + np.repeat(lengths_to_offsets(node_counts)[:-1], node_counts),
        np.array([node.depth for node in nodes]),
        np.array([role for page in pages for role in page.roles]),
        np.array([features for page in pages for features in page.features]),
    )


def _label_nodes(page: PageFeatures, main_blocks: list[str]) -> list[int]:
    """Label main-text blocks and their ancestors up to the lowest common ancestor 1, the rest 0."""
    block_indices = [index for index, node in enumerate(page.nodes) if node.text]
    texts = [page.nodes[index].text for index in block_indices]
    is_main = [0] * len(page.nodes)
    for start, _, size in SequenceMatcher(
        None, texts, main_blocks
    ).get_matching_blocks():
        for index in block_indices[start : start + size]:
            is_main[index] = 1
    subtree_counts = page.totals(is_main)
    common_ancestor = max(
        index
        for index, count in enumerate(subtree_counts)
        if count == subtree_counts[0]
    )
    return [
        int(count > 0 and index >= common_ancestor)
        for index, count in enumerate(subtree_counts)
    ]
