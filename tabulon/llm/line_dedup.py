"""Removal of site boilerplate: lines that a site repeats on a notable share of its pages.

A menu, footer or notice is common on its own site and rare elsewhere, so its frequency is
measured against the site's page count, not against the whole corpus. Pages of a site with the
same text count once; otherwise a page that was crawled many times would look like boilerplate.
The site's first page (smallest id) that carries a boilerplate line keeps it, so that no text
disappears from the corpus altogether.

Everything is a built-in Spark expression. Lines travel as 64-bit hashes; the text itself is
never shuffled unless the table of boilerplate lines outgrows the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

#: Text that isn't copied from page to page hardly ever repeats a line on so many pages.
MAX_RATIO = 0.002
MIN_PAGES = 5


def _bare(line: Column) -> Column:
    """The line without white space around it, such as the carriage return of a Windows line end."""
    return F.trim(line, F.lit(" \t\v\f\r"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(pages: DataFrame, page_id: str = "doc_id", text: str = "text",
                      site: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, slots``: per site, maps from each boilerplate line's hash to the first page.

    A line is boilerplate when more than ``max_ratio`` of the site's distinct pages, and at
    least ``min_pages`` of them, contain it. A site has at most (lines per page / ``max_ratio``)
    such lines, however many pages it holds. Spark searches a map from end to end, so n lines are dealt
    by their hashes into about sqrt(n) maps, of which a lookup needs one.
    """
    pages = pages.select(F.col(site).alias("site"), F.col(page_id).alias("page_id"),
                         F.col(text).alias("text")).where(F.col("text").isNotNull())
    totals = (pages.groupBy("site", F.xxhash64("text").alias("page")).agg(F.lit(1).alias("one"))
              .groupBy("site").agg(F.count("*").alias("site_pages")))
    # The text is hashed before its lines get rows of their own; in one step it would be hashed for each line.
    hashed = pages.select(
        "site", "page_id", F.xxhash64("text").alias("page"),
        F.array_distinct(F.transform(
            F.filter(F.split("text", "\n"), lambda x: _bare(x) != ""), _line_hash)).alias("lines"))
    lines = hashed.select("site", "page_id", "page", F.explode("lines").alias("line"))
    counts = (lines.groupBy("site", "line", "page").agg(F.min("page_id").alias("first"))
              .groupBy("site", "line").agg(F.count("*").alias("n"), F.min("first").alias("first"))
              .where(F.col("n") >= min_pages))
    common = (counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
              .where(F.col("n") > max_ratio * F.col("site_pages")))
    per_site = common.groupBy("c.site").agg(F.collect_list(F.struct("line", "first")).alias("lines")).select(
        "site", "lines", F.ceil(F.sqrt(F.size("lines"))).cast("int").alias("n"))
    return per_site.select("site", F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda slot: F.map_from_entries(
        F.filter("lines", lambda x: F.pmod(x["line"], F.col("n")) == slot))).alias("slots"))


def drop_boilerplate(pages: DataFrame, page_id: str = "doc_id", text: str = "text",
                     site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``; all rows and columns stay.

    A null text stays null, a page of nothing but boilerplate becomes the empty text, blank
    lines are never boilerplate, and pages without a site form one site of their own. Repeated
    rows are treated alike, and an empty table gives an empty result.
    """
    found = stage(boilerplate_lines(pages, page_id, text, site, max_ratio, min_pages),
                  "boilerplate-lines")
    row = pages.select(F.struct("*").alias("row"))
    joined = row.join(found, F.col(f"row.`{site}`").eqNullSafe(F.col("site")), "left")

    def stays(line: Column) -> Column:
        slot = F.get("slots", F.pmod(_line_hash(line), F.size("slots")).cast("int"))
        first = F.try_element_at(slot, _line_hash(line))
        return first.isNull() | first.eqNullSafe(F.col(f"row.`{page_id}`"))

    old = F.col(f"row.`{text}`")
    cut = F.when(F.col("slots").isNull(), old).otherwise(
        F.array_join(F.filter(F.split(old, "\n"), stays), "\n"))
    return joined.select(*[cut.alias(c) if c == text else F.col(f"row.`{c}`") for c in pages.columns])
