"""Extract the main text of web pages by classifying their blocks (Kohlschütter, Fankhauser and Nejdl, 2010).

A decision tree classifies each block using its own and its neighbours' word counts and link
densities, plus the region inferred from the markup. The tree is trained with Spark ML and applied
as a column expression, so each page is processed within a single row.
"""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillmark.llm.documents import pack_rows
from tillmark.llm.html_blocks import ARTICLE, FURNITURE, MAIN, extract_text_blocks
from tillmark.llm.labelled_blocks import create_labelled_blocks
from tillmark.scratch import materialize


@dataclass(frozen=True)
class _Split:
    feature: int
    threshold: float
    at_most: "_Split | bool"
    above: "_Split | bool"


@dataclass(frozen=True)
class BlockClassifier:
    """A fitted decision tree that classifies blocks as main text or boilerplate."""

    root: _Split | bool

    @classmethod
    def fit(cls, labelled_blocks: DataFrame, max_depth: int = 8) -> "BlockClassifier":
        """Train on complete pages, given each block's ``page``, ``position``, ``is_content`` and feature columns."""
        block = struct(
            "position", "words", "link_density", "region", "is_heading", "is_content"
        )
        pages = labelled_blocks.groupBy("page").agg(
            sort_array(collect_list(block)).alias("blocks")
        )
        examples = (
            _with_features(pages)
            .select(inline("blocks"))
            .select("features", col("block.is_content").cast("double").alias("label"))
        )
        training_data = materialize(examples, "blocks").withColumn(
            "features", array_to_vector("features")
        )
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, impurity="entropy", seed=0
        )
        return cls(
            _convert_tree_node(estimator.fit(training_data)._java_obj.rootNode())
        )

    def accepts(self, features: Column) -> Column:
        """Predict whether a block with these features is main text."""

        def build_expression(node: _Split | bool) -> Column:
            if isinstance(node, bool):
                return lit(node)
            return when(
                features[node.feature] <= node.threshold, build_expression(node.at_most)
            ).otherwise(build_expression(node.above))

        return build_expression(self.root)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Replace ``html`` with ``text``: the page's complete content blocks, in order and separated by single spaces.

    Menus, page headers, footers, sidebars, notices, adverts, forms and reader comments are excluded.
    The text is empty if the page is null or has no main text. Each input row, including duplicates,
    produces one output row. An existing ``text`` is overwritten; other columns are preserved, including nulls.
    The default classifier is trained on :func:`~tillmark.llm.labelled_blocks.create_labelled_blocks`.
    """
    classifier = classifier or BlockClassifier.fit(
        create_labelled_blocks(pages.sparkSession)
    )
    page_features = _with_features(
        pack_rows(pages).withColumn("blocks", extract_text_blocks("row.html"))
    )
    content_blocks = F.filter(
        "blocks", lambda entry: classifier.accepts(entry["features"])
    )
    result = (
        col("row")
        .withField("text", array_join(content_blocks["block"]["text"], " "))
        .dropFields("html")
    )
    return page_features.select(result.alias("row")).select("row.*")


def _with_features(pages: DataFrame) -> DataFrame:
    """Replace each element of ``blocks`` with a struct of the ``block`` and its ``features``."""

    def score_region(block: Column) -> Column:
        region = block["region"]
        return (
            when(region == ARTICLE, 2)
            .when(region == MAIN, 1)
            .when(region == FURNITURE, -1)
            .otherwise(0)
        )

    def add_features(entry: Column, index: Column) -> Column:
        block = entry["block"]
        prev_block = get("blocks", index - 1)
        next_block = get("blocks", index + 1)
        features = [
            entry["top"] - score_region(block),
            score_region(block),
            least(
                block["link_density"],
                greatest(
                    prev_block["link_density"], next_block["link_density"], lit(0.0)
                ),
            ),
            block["is_heading"],
            *(
                source[field]
                for source in (block, prev_block, next_block)
                for field in ("words", "link_density")
            ),
        ]
        numeric_features = (
            coalesce(feature.cast("double"), lit(0.0)) for feature in features
        )
        return struct(block.alias("block"), array(*numeric_features).alias("features"))

    # Zip the page maximum with the blocks; inside the lambda it would be recomputed for every block.
    max_score = greatest(array_max(transform("blocks", score_region)), lit(0))
    entries = arrays_zip(
        col("blocks").alias("block"),
        array_repeat(max_score, size("blocks")).alias("top"),
    )
    return pages.withColumn("blocks", transform(entries, add_features))


def _convert_tree_node(node: JavaObject) -> _Split | bool:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    split = node.split()
    return _Split(
        split.featureIndex(),
        split.threshold(),
        _convert_tree_node(node.leftChild()),
        _convert_tree_node(node.rightChild()),
    )
