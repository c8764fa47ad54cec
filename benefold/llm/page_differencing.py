"""Main text extraction for web pages by diffing each page against a neighbouring page.

Pages with similar URLs usually share a template. Each page is aligned with the page at the closest
other path on its host, and their common lines are removed. Only line hashes are sorted and
shuffled, range-partitioned by path, so even a very large host is distributed across many tasks.

Diffing alone would keep an advert that varies between pages and remove a paragraph quoted by two
articles. Content marked up as boilerplate is therefore always removed, while content marked up as
article prose is removed only if most pages on the host share it with their neighbours.
"""

from collections import Counter
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from benefold.llm.alignment import longest_common_subsequence
from benefold.llm.batches import limit_batch_size
from benefold.llm.columns import text_or_empty, unpack_row, pack_row
from benefold.llm.html_lines import Element, Line, extract_text_lines
from benefold.llm.ordering import SortedRanges
from benefold.operators.skew import broadcast_if_small, lookup_join, salted_join
from benefold.sources.scratch import materialize

_URL_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"
)
_URL_KEYS = ["host", "path"]
_PAGE_KEYS = [*_URL_KEYS, "version"]
# Tags that group paragraphs within an article rather than delimit the article itself.
_GROUPING_TAGS = set(
    "blockquote dl figure li ol section table tbody thead tr ul".split()
)
# Weight for text in the headline's container, so that long comments do not outweigh it.
_HEADLINE_BONUS = 4
# Minimum count and fraction of a host's paths that must share a line for it to be site-wide.
_FIXED_PATHS, _FIXED_SHARE = 4, 0.75


def _hash_lines(html: bytes) -> list[int]:
    lines = extract_text_lines(html.decode(errors="replace"))
    return [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]


def find_template_lines(
    line_hashes: Sequence[int], neighbours: Sequence[Sequence[int]]
) -> list[int]:
    """Return the indices of the lines shared with the first non-duplicate neighbour.

    Duplicate pages are skipped because they would match every line.
    """
    alignments = (
        longest_common_subsequence(line_hashes, neighbour) for neighbour in neighbours
    )
    return next(
        (indices for indices in alignments if len(indices) < len(line_hashes)), []
    )


def _find_tagged_article(lines: Sequence[Line]) -> Element | None:
    """Return the article element with the headline, else the largest unless it is a likely teaser."""
    sizes = Counter()
    for line in lines:
        if line.block.article and line.block.tag == "h1":
            return line.block.article
        sizes[line.block.article] += len(line.text)
    non_article_size = sizes.pop(None, 0)
    largest = max(sizes, key=sizes.get, default=None)
    return (
        largest
        if sizes[largest] * (3 if len(sizes) == 1 else 1) >= non_article_size
        else None
    )


def _find_containers(lines: Sequence[Line]) -> dict[Element, Element]:
    """Map each block to the element that contains it and its neighbouring paragraphs."""
    containers = {}
    for block, n_lines in Counter(line.block for line in lines).items():
        element = (
            block
            if n_lines > 1 and block.tag in ("div", "td")
            else block.parent or block
        )
        while element.tag in _GROUPING_TAGS and not element.names:
            element = containers.get(element, element.parent)
        containers[block] = element
    return containers


def _are_matching_siblings(a: Element, b: Element) -> bool:
    """Return whether two elements share a tag, names and parent, and so belong to the same text.

    Table cells never match because they represent separate layout columns.
    """
    return a.tag != "td" and (a.tag, a.names, a.parent) == (b.tag, b.names, b.parent)


def _infer_article_lines(lines: Sequence[Line]) -> list[Line]:
    """Return the headline and the lines in the most text-heavy container or its matching siblings."""
    containers = _find_containers(lines)
    scores = Counter()
    h1_containers = {
        container for block, container in containers.items() if block.tag == "h1"
    }
    for line in lines:
        container = containers[line.block]
        weight = (line.block.tag != "h1") * (
            _HEADLINE_BONUS if container in h1_containers else 1
        )
        scores[container] += len(line.text) * weight
    main_container = max(scores, key=scores.get)
    in_article = {None: False, main_container: True}
    for line in lines:
        visited, element = [], line.block
        while element not in in_article:
            if _are_matching_siblings(element, main_container):
                in_article[element] = True
            else:
                visited.append(element)
                element = element.parent
        in_article |= dict.fromkeys(visited, in_article[element])
    return [line for line in lines if in_article[line.block] or line.block.tag == "h1"]


def extract_article_text(
    html: str, shared: Collection[int] = (), site_wide: Collection[int] = ()
) -> str:
    """Extract the article text from `html`, given its `shared` and `site_wide` line indices."""
    lines, shared, site_wide = extract_text_lines(html), set(shared), set(site_wide)

    def is_content_line(index: int, line: Line) -> bool:
        block = line.block
        is_prose = (
            block.article and block.tag not in ("div", "li", "td") and not block.names
        )
        is_link = line.is_link and block.tag != "h1"
        return not is_link and index not in (site_wide if is_prose else shared)

    content = [line for index, line in enumerate(lines) if is_content_line(index, line)]
    if article := _find_tagged_article(content):
        content = [line for line in content if line.block.article is article]
    elif content := [line for line in content if not line.block.article]:
        content = _infer_article_lines(
            [line for line in content if line.block.in_main] or content
        )
    return " ".join(line.text for line in content)


def _common_prefix_length(a: Column, b: Column) -> Column:
    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
    return array_position(char_matches, False) - 1


def _find_neighbour_pages(hashes_df: DataFrame) -> DataFrame:
    """Return the line hashes of the previous and next path for each host and path, closest first.

    In sorted order, the path on the host with the longest common prefix is one of those two.
    """
    paths_df = materialize(
        hashes_df.groupBy(_URL_KEYS).agg(F.min("outline").alias("outline")), "places"
    )
    pairs_df = SortedRanges(paths_df, struct(*_URL_KEYS)).with_next(
        paths_df, struct(*paths_df.columns)
    )

    def build_edge(path_col: str, hashes_col: str) -> Column:
        prefix_length = _common_prefix_length(col("path"), col("next.path")).alias(
            "nearness"
        )
        neighbour = struct(prefix_length, col(hashes_col).alias("outline"))
        return struct(col(path_col).alias("path"), neighbour.alias("neighbour"))

    nearest_first = sort_array(collect_list("neighbour"), asc=False)
    return (
        pairs_df.filter(
            (col("host") == col("next.host")) & (col("path") < col("next.path"))
        )
        .select(
            "host",
            inline(
                array(
                    build_edge("path", "next.outline"),
                    build_edge("next.path", "outline"),
                )
            ),
        )
        .groupBy(_URL_KEYS)
        .agg(nearest_first["outline"].alias("neighbours"))
    )


def _detect_templates(hashes_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each page's template line indices and the total number of shared lines.

    `shared` lists the lines in common with a neighbour, and `fixed` the site-wide subset.
    """

    @arrow_udf("array<int>")
    def find_template_lines_udf(
        line_hashes: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        indices = (
            find_template_lines(a.as_py(), b.as_py())
            for a, b in zip(line_hashes, neighbours)
        )
        return pa.array(indices, pa.list_(pa.int32()))

    def with_line_hash(index: Column) -> Column:
        return struct(index.alias("place"), col("outline")[index].alias("line"))

    shared_lines_df = materialize(
        salted_join(
            hashes_df,
            _find_neighbour_pages(hashes_df),
            _URL_KEYS,
            "inner",
            by=["version"],
        )
        .withColumn("places", find_template_lines_udf("outline", "neighbours"))
        .select(*_PAGE_KEYS, inline(transform("places", with_line_hash))),
        "shared-lines",
    )
    n_paths = count_distinct("path")
    min_paths = greatest(n_paths * _FIXED_SHARE, lit(_FIXED_PATHS)).alias("needed")
    site_wide_lines_df = materialize(
        shared_lines_df.groupBy("host", "line")
        .agg(n_paths.alias("n_paths"))
        .filter(col("n_paths") >= _FIXED_PATHS)
        .join(hashes_df.groupBy("host").agg(min_paths), "host")
        .filter(col("n_paths") >= col("needed")),
        "fixed-lines",
    )
    flagged_lines_df = lookup_join(
        shared_lines_df, site_wide_lines_df, ["host", "line"]
    )
    templates_df = flagged_lines_df.groupBy(_PAGE_KEYS).agg(
        collect_list("place").alias("shared"),
        collect_list(when(col("needed").isNotNull(), col("place"))).alias("fixed"),
    )
    return templates_df, shared_lines_df.count()


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add or replace `text` with the article in each page's `html`, joining blocks with a space.

    A page with no neighbour (a null `url`, or the only path on its host) is extracted from its
    markup alone. Pages with the same path are not compared with each other. Null or empty HTML
    yields an empty string, and long pages are not truncated. All rows, including duplicates, and
    all other columns are preserved. Empty input produces empty output.
    """

    @arrow_udf("array<bigint>")
    def hash_lines_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (_hash_lines(page.as_py()) for page in html), pa.list_(pa.int64())
        )

    @arrow_udf("string")
    def extract_text_udf(
        html: pa.Array, shared: pa.Array, site_wide: pa.Array
    ) -> pa.Array:
        texts = (
            extract_article_text(
                page.as_py().decode(errors="replace"),
                *(indices or () for indices in index_lists),
            )
            for page, *index_lists in zip(
                html, shared.to_pylist(), site_wide.to_pylist()
            )
        )
        return pa.array(texts, pa.string())

    limit_batch_size(pages_df.sparkSession)
    keyed_df = pages_df.select(
        pack_row(),
        lower(regexp_extract(text_or_empty("url"), _URL_PATTERN, 1)).alias("host"),
        regexp_extract(text_or_empty("url"), _URL_PATTERN, 2).alias("path"),
        xxhash64(text_or_empty("html")).alias("version"),
    )
    html = text_or_empty("row.html").cast("binary")
    hashes_df = keyed_df.filter(col("host") != "").select(
        *_PAGE_KEYS, hash_lines_udf(html).alias("outline")
    )
    hashes_df = materialize(hashes_df.distinct(), "outlines").filter(
        size("outline") > 0
    )
    joined_df = keyed_df.join(
        broadcast_if_small(*_detect_templates(hashes_df)), _PAGE_KEYS, "left"
    )
    return unpack_row(joined_df, text=extract_text_udf(html, "shared", "fixed"))
