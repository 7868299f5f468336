"""Main text of web pages, with each site's template removed.

A site repeats its menus, notices and link lists on many pages. Every page's
elements are hashed as whole subtrees and counted per host; subtrees that recur
beside many different articles are deleted from the host's pages. Markup that
names furniture (navigation, adverts, forms, comments) is left out as well, and
what remains of the article is joined block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from gridgap.llm import tables
from gridgap.llm.html_tree import PROSE, Element, PageTree
from gridgap.llm.url_rules import host_of
from gridgap.operators.conform import bounded_broadcast

# A subtree is a template when it stands beside at least this many different articles of its host.
MIN_ARTICLES = 5
# Template subtrees, and pages that hold some, are joined by broadcast up to this many; more join by shuffle.
BROADCAST_ROWS = 100_000
BLOCK_SEPARATOR = "\n\n"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _may_be_template(element: Element) -> bool:
    """Whether a subtree may be deleted for recurring.

    In an article, copied passages recur too, so there only elements that are
    mostly links may go; outside it, any element with text.
    """
    if not element.letters or element.tag in ("html", "body", "article", "main", "head"):
        return False
    if element.landmark:
        return element.tag not in PROSE and 2 * element.link_letters > element.letters
    return True


def parse_page(html: str | None) -> tuple[int, list[int], list[tuple[str, list[int]]]]:
    """A page's article, its possible template subtrees, and the blocks of its main text.

    The article is the hash of the longest text block, which tells articles
    apart. The blocks are those of the page's article, or of the whole page when
    it marks none; each comes with the possible templates it stands in.
    """
    tree = PageTree(html or "")
    longest = max((text for _, text in tree.blocks), key=len, default="")
    hashes = {id(e): _signed(e.hash) for e in tree.elements if _may_be_template(e)}
    has_landmark = any(e.landmark and not e.furniture for e in tree.elements)
    blocks = []
    for element, text in tree.blocks:
        if element.furniture or (has_landmark and not element.landmark):
            continue
        around, outer = [], element
        while outer is not None:
            if id(outer) in hashes:
                around.append(hashes[id(outer)])
            outer = outer.parent
        blocks.append((text, around))
    return _signed(xxhash.xxh64_intdigest(longest)), sorted(set(hashes.values())), blocks


def main_text(html: str | None) -> str:
    """Main text of a page whose site is not known."""
    return BLOCK_SEPARATOR.join(text for text, _ in parse_page(html)[2])


HASHES = ArrayType(LongType())
BLOCKS = ArrayType(StructType().add("text", StringType()).add("around", HASHES))


@pandas_udf(StructType().add("article", LongType()).add("subtrees", HASHES).add("blocks", BLOCKS))
def _parsed(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in pages:
        rows = [(article, subtrees, [{"text": t, "around": a} for t, a in blocks]) for article, subtrees, blocks in map(parse_page, batch)]
        yield pd.DataFrame(rows, columns=["article", "subtrees", "blocks"])


def site_templates(parsed: DataFrame) -> DataFrame:
    """Template subtrees of every host, one row each: (_host, _subtree)."""
    return (
        parsed.select("_host", "_page.article", F.explode("_page.subtrees").alias("_subtree"))
        .distinct()
        .groupBy("_host", "_subtree")
        .count()
        .where(F.col("count") >= MIN_ARTICLES)
        .drop("count")
    )


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add `text`, the main text of each page, '' where there is none.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. NULL html is an empty page;
    pages with a NULL url form a host of their own. A column `text` is replaced.
    `keep` names the columns to return beside it, all by default; pages are
    parsed once and written, so leaving out their html saves a copy of it.
    """
    kept = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    parsed = tables.written(
        pages.select(*kept, host_of(F.col(url_col)).alias("_host"), _parsed.asNondeterministic()(F.col(html_col)).alias("_page")).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "parsed-pages",
    )
    templates = tables.written(site_templates(parsed), "templates")
    around = F.array_distinct(F.flatten("_page.blocks.around"))
    found = (
        parsed.select("_row", "_host", F.explode(around).alias("_subtree"))
        .join(bounded_broadcast(templates, BROADCAST_ROWS), ["_host", "_subtree"])
        .groupBy("_row")
        .agg(F.collect_list("_subtree").alias("_templates"))
    )
    joined = parsed.join(bounded_broadcast(tables.written(found, "page-templates"), BROADCAST_ROWS), "_row", "left")
    known = F.coalesce("_templates", F.array().cast("array<long>"))
    blocks = F.filter("_page.blocks", lambda block: ~F.arrays_overlap(block["around"], known))
    text = F.array_join(F.transform(blocks, lambda block: block["text"]), BLOCK_SEPARATOR)
    return joined.select(*kept, text.alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = tables.pages(spark, base_dir).select("page_id", "url", "html")
    texts = extract_text(pages, keep=["page_id", "url"])
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
