"""A small hand-labelled dataset of page layouts used to train the default block classifier."""

from pyspark.sql import DataFrame, SparkSession

# Synthetic pages, each a list of (region, is_content, blocks) sections. A block is encoded as its word
# count, optionally followed by a slash and its linked word count; an "h" prefix marks a heading.
_LAYOUTS = {
    "news article": [
        ("furniture", False, "1/1 1/1 2/2 1/1 12"),
        ("article", True, "h9 48 65/3 31 h4 80 7 52/2"),
        ("furniture", False, "h2 9/9 11/11 14"),
    ],
    "brief": [
        ("furniture", False, "1/1 1/1 25"),
        ("article", True, "h1 1"),
        ("furniture", False, "6"),
    ],
    "headline only": [
        ("furniture", False, "2/2 5"),
        ("article", True, "h6"),
        ("furniture", False, "30/2"),
    ],
    "poem": [
        ("plain", False, "h2 3"),
        ("article", True, "h2 5 6 1 4 2 3"),
        ("plain", False, "4/4 8"),
    ],
    "bare article": [("article", True, "h5 3 140 12/4 2")],
    "blog post with comments": [
        ("plain", False, "3/3 19"),
        ("article", True, "h7/7 90/6 14/6"),
        ("furniture", False, "18"),
        ("article", True, "3 41 4/4 22 1"),
        ("furniture", False, "1/1 1/1 h2 3/1 57 2/1 120 35"),
        ("plain", False, "44 28/3"),
    ],
    "article with a list of links": [
        ("main", False, "1/1 4/3"),
        ("article", True, "h6 35 9/5 60"),
        ("article", False, "7/7 8/8 5/5 6/6"),
        ("main", False, "h3 26"),
        ("furniture", False, "70 45"),
    ],
    "article with contents": [
        ("article", True, "h3 24"),
        ("article", False, "2/2 3/3 1/1 4/4"),
        ("article", True, "h2 75/9 6/6 8 2/2 30"),
        ("plain", False, "60"),
    ],
    "manual page": [
        ("plain", False, "2/2 22"),
        ("furniture", False, "h1 1/1 2/2"),
        ("main", True, "h3 28/2 4 2 h1 55 9 1"),
        ("main", False, "3/3 2/2 4/4"),
        ("plain", False, "35/2 5"),
    ],
    "recipe": [
        ("furniture", False, "40 2"),
        ("main", True, "h2 3 4 2 3 18 11/2 6"),
        ("plain", False, "7"),
    ],
    "unmarked story": [
        ("plain", False, "2 1/1 1/1 2/2 1/1"),
        ("plain", True, "h8 45 70/2 6 38 h3 52 21"),
        ("plain", False, "5/5 6/6 2 4/4 9/2"),
    ],
    "unmarked page with teasers": [
        ("plain", False, "6/5 4 1/1 1/1"),
        ("plain", True, "h4 25/1 110/4 12 33"),
        ("plain", False, "h7/7 11 h6/6 13 8/6 7"),
    ],
    "unmarked post": [
        ("plain", False, "h2 1/1 1/1 3 2/2"),
        ("plain", True, "h3 58 2 44/3 9 30"),
        ("plain", False, "1/1 2/2 2/2 4"),
    ],
    "unmarked report": [
        ("plain", False, "1/1 6 3/3 2/2"),
        ("plain", True, "h11 17 95 h2 36/5 1 48"),
        ("plain", False, "3/2 1 1/1 1/1 2"),
    ],
    "unmarked announcement": [
        ("plain", False, "4/4 2/2"),
        ("plain", True, "42"),
        ("plain", False, "2/2 1/1 10"),
    ],
    "table layout": [
        ("plain", False, "12/11 3 9/8"),
        ("plain", True, "85 3 19 64/7"),
        ("plain", False, "20/16 3/3 5 2/2"),
    ],
    "only furniture is marked": [
        ("furniture", False, "h3 1/1 1/1 16"),
        ("plain", True, "h5 14 8 40 3 27 5"),
        ("furniture", False, "24 50 10"),
    ],
    "fragment": [("plain", True, "2")],
    "note": [("plain", True, "h2 7 1 10/1 4")],
    "index": [("plain", False, "h1 2/2 1/1 3/3 h1 2/2 2/2")],
}


def create_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Return the built-in training examples, one row per block, in the schema ``BlockClassifier.fit`` expects."""
    rows = []
    for page, sections in _LAYOUTS.items():
        for region, is_content, blocks in sections:
            for block in blocks.split():
                word_count, _, linked_word_count = block.removeprefix("h").partition(
                    "/"
                )
                link_density = int(linked_word_count or 0) / int(word_count)
                rows.append(
                    (
                        page,
                        len(rows),
                        int(word_count),
                        link_density,
                        region,
                        block.startswith("h"),
                        is_content,
                    )
                )
    schema = "page string, position int, words int, link_density double, region string, is_heading boolean"
    return spark.createDataFrame(rows, f"{schema}, is_content boolean").coalesce(1)
