"""Main text of web pages, told from what repeats around it by a style tree of each site.

The pages of a site are merged into one tree: every branch of containers records which child tags
and which texts it held on how many pages. A branch whose make-up and texts differ from page to page
carries content; one that repeats carries menus, adverts or notices. Both are measured by entropy,
between 0 and 1. The same is done with the pages of all sites together, which tells more where a site
has few pages. Branches of low importance are cut from each page, and so are those whose names say
what they are (navigation, forms, reader comments and the like), because comments vary as articles do.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.webpage import read_page
from fareline.storage import fresh_location

_STYLE, _TEXT = 0, 1
_PARSED = ("struct<seen: array<struct<branch: bigint, kind: int, value: bigint, children: int>>, "
           "blocks: array<struct<branch: bigint, text: string>>, largest: bigint>")
_BROADCAST_BRANCHES = 1_000_000          # 8 bytes each; beyond that Spark chooses the join


def _key(*parts: str) -> int:
    digest = blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _parse(pages: pa.Array) -> pa.Array:
    """What each page adds to the tree of its site, namely child tags and texts of its branches; its
    blocks, without those beside the main text by name; and the branch with most of their text."""
    rows = []
    for html in pages:
        blocks, styles = read_page(html.as_py())
        branches = {block.branch: _key(*block.branch) for block in blocks}
        seen = {(key, _STYLE, _key(*styles.get(branch, ())), len(styles.get(branch, ())))
                for branch, key in branches.items()}
        seen |= {(branches[block.branch], _TEXT, _key(block.text), 0) for block in blocks}
        kept = [(branches[block.branch], block.text) for block in blocks if not block.beside]
        sizes: dict[int, int] = {}
        for branch, text in kept:
            sizes[branch] = sizes.get(branch, 0) + len(text)
        rows.append({
            "seen": [dict(zip(("branch", "kind", "value", "children"), x)) for x in sorted(seen)],
            "blocks": [{"branch": branch, "text": text} for branch, text in kept],
            "largest": max(sizes, key=sizes.__getitem__) if sizes else None})
    seen = pa.struct([("branch", pa.int64()), ("kind", pa.int32()), ("value", pa.int64()),
                      ("children", pa.int32())])
    block = pa.struct([("branch", pa.int64()), ("text", pa.string())])
    return pa.array(rows, pa.struct([("seen", pa.list_(seen)), ("blocks", pa.list_(block)),
                                     ("largest", pa.int64())]))


def _importance(counts: DataFrame, tree: list[str], min_pages: int) -> DataFrame:
    """Importance of each branch of the trees that ``tree`` tells apart, if on enough pages.

    ``counts`` has on how many pages (n) a branch held a value. Child tags weigh the more, the more
    children there are, but never more than the texts.
    """
    def total(kind: int, what: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, what))

    n = F.col("n")
    sums = counts.groupBy(*tree, "branch").agg(
        total(_STYLE, n).alias("pages"), total(_STYLE, n * F.ln(n)).alias("styles_repeated"),
        total(_TEXT, n).alias("texts"), total(_TEXT, n * F.ln(n)).alias("texts_repeated"),
        F.sum("children").alias("children")).where(F.col("pages") >= min_pages)
    style = 1 - F.col("styles_repeated") / (F.col("pages") * F.ln("pages"))
    text = 1 - F.col("texts_repeated") / (F.col("texts") * F.ln("pages"))
    weight = F.least(F.lit(0.5), 1 - F.pow(F.lit(0.9), F.col("children") / F.col("pages")))
    return sums.select(*tree, "branch", (weight * style + (1 - weight) * text).alias("importance"))


def repeated_branches(pages: DataFrame, least: float = 0.45, min_pages: int = 5) -> DataFrame:
    """The branches of each site that carry no content: columns site and branch.

    ``pages`` has site and what each page has ``seen``. Pages of a site that show the same count once,
    so copies of an article do not make it look like a menu. A branch is judged by the lower of its
    importance on its site and on all sites, each only if at least ``min_pages`` (2 or more) pages have
    it.
    """
    counts = (pages.select("site", "seen").distinct().select("site", F.inline("seen"))
              .groupBy("site", "branch", "kind", "value")
              .agg(F.count("*").alias("n"), F.sum("children").alias("children")).checkpoint())
    everywhere = counts.groupBy("branch", "kind", "value").agg(
        F.sum("n").alias("n"), F.sum("children").alias("children"))
    low = F.col("importance") < least
    on_site = _importance(counts, ["site"], min_pages).where(low).select("site", "branch")
    common = _importance(everywhere, [], min_pages).where(low).select("branch")
    return on_site.union(counts.select("site", "branch").distinct()
                         .join(common, "branch", "left_semi").select("site", "branch")).distinct()


def extract_main_text(pages: DataFrame, least: float = 0.45, min_pages: int = 5) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) as page_id, url and its main ``text``.

    Blocks such as paragraphs, headings and list items are joined by one line break, in page order;
    white space inside a block becomes one space and character references are decoded. The text is
    empty for null or empty html and for pages without main text. Pages whose url is null or names
    no host count as one site.
    """
    site = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    # Pages are parsed once; their blocks are written, as the trees need all pages first.
    folder = fresh_location(pages.sparkSession, "page-blocks")
    pages.select("page_id", "url", site.alias("site"),
                 F.arrow_udf(_parse, _PARSED)("html").alias("parsed")).select(
        "page_id", "url", "site", "parsed.*").write.option("compression", "zstd").parquet(folder)
    pages = pages.sparkSession.read.parquet(folder)
    found = repeated_branches(pages, least, min_pages).checkpoint()
    repeated = found.groupBy("site").agg(F.collect_list("branch").alias("repeated"))
    if found.count() <= _BROADCAST_BRANCHES:
        repeated = F.broadcast(repeated)
    # The branch with the most text stays if all branches of a page repeat.
    kept = F.filter("blocks", lambda block: F.col("repeated").isNull()
                    | ~F.array_contains("repeated", block["branch"]))
    largest = F.filter("blocks", lambda block: block["branch"] == F.col("largest"))
    return pages.drop("seen").join(repeated, "site", "left").withColumn("kept", kept).select(
        "page_id", "url", F.array_join(F.when(F.size("kept") > 0, F.col("kept.text"))
                                       .otherwise(largest["text"]), "\n").alias("text"))
