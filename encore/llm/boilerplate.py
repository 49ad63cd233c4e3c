"""Removing lines that a site repeats on many of its pages, and long passages that documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ascii_words, free_name, saved, small

# White space within a line, other than a single space.
_SPACE = r"[\x00-\x09\x0B-\x1F\x{00A0}][\x00-\x09\x0B-\x20\x{00A0}]*|\x20[\x00-\x09\x0B-\x20\x{00A0}]+"
# Elements whose content isn't shown, comments, and tags that end a line. As in browsers, what is never closed hides the rest.
# These patterns take linear time on any page: none scans the same characters from more than one start.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|noscript)\b.*?(?:</\1\s*+>|\z)"
_LINE_ENDS = r"(?i)<(/?(p|div|li|ul|ol|h[1-6]|tr|table|nav|footer|header|article|section|title|pre|blockquote)|br|hr)\b[^<>]*+>"
_AROUND_BREAKS = r"(?<![\x20\t])[\x20\t]*+\n\s*+"

CONTEXT_LINES = 3


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL, without user name and port; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def visible_lines(html: Column) -> Column:
    """The text of a page, one line per block element."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, " "), r"[\r\n]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, _LINE_ENDS, "\n"), r"<[^<>]*+>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, _AROUND_BREAKS, "\n"), F.lit(" \n"))


def _line_keys(text: Column) -> Column:
    """A key per line. Lines count as equal if they differ in white space at most; lines without text have no key."""
    bare = F.split(F.regexp_replace(text, _SPACE, " "), "\n")
    return F.transform(bare, lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def _lines_without(text: Column, keys: Column) -> Column:
    """The lines of ``text`` whose keys are not among ``keys``."""
    passes = F.zip_with(F.split(text, "\n"), _line_keys(text), lambda line, key: F.when(~F.coalesce(F.array_contains(keys, key), F.lit(False)), line))
    return F.filter(passes, lambda line: line.isNotNull())


def _longest_lines(text: Column, n: int) -> Column:
    """Numbers for the ``n`` longest lines of a text, longest first."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(F.length(line).alias("length"), F.xxhash64(line).alias("line")))
    return F.slice(F.sort_array(lines, asc=False), 1, n)["line"]


def longest_line(text: Column) -> Column:
    """A number that near copies of a text share, but not texts with nothing but a few usual lines in common."""
    return F.get(_longest_lines(text, 1), F.lit(0))


def site_boilerplate(pages: DataFrame, host: str, text: str, max_ratio: float, min_pages: int, group: str | None = None) -> DataFrame:
    """(``host``, ``lines``): hashes of the lines that ``drop_boilerplate_lines`` takes for boilerplate of a host.

    Pages of one ``group`` count as one page. A host has fewer such lines than
    ``1 / max_ratio`` times its mean number of lines a page, so its array is
    short however many pages it has.
    """
    groups = [F.col(group).alias("group")] if group else []
    pages = pages.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.col(text).alias("text"), *groups)
    keys = F.array_distinct(_line_keys(F.col("text")))
    lines = pages.select(*pages.drop("text").columns, F.explode(keys).alias("line")).where("line IS NOT NULL")
    pages = pages.drop("text")
    if group:
        lines, pages = lines.distinct(), pages.distinct()
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = frequent.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: str,
    text: str,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    dropped: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """``pages`` with the lines removed from ``text`` that more than ``max_ratio`` of their host's pages contain.

    The ratio is the same for hosts of any size, but on fewer than ``min_pages`` pages no line counts as repeated.

    A page that would lose all its lines stays as it is: it is a copy of
    others as a whole, which is for near-duplicate removal to judge. Pages
    without a host or text stay as they are, and repeated rows count as pages
    of their own. ``dropped`` names a column for the number of lines removed.
    ``group`` names a column with each page's group of near copies, which then
    counts as one page, so that copies don't make their own text boilerplate.
    """
    common = saved(site_boilerplate(pages, host, text, max_ratio, min_pages, group))
    site, lines, kept = (free_name(pages, n) for n in ("_site", "_lines", "_kept"))
    marked = pages.join(small(common.toDF(site, lines), 10_000), F.col(host) == F.col(site), "left")
    marked = marked.withColumn(kept, F.when(F.col(lines).isNotNull(), _lines_without(F.col(text), F.col(lines))))
    has_text = F.exists(F.col(kept), lambda line: F.trim(line) != "")
    columns = {c: F.col(c) for c in pages.columns}
    columns[text] = F.when(has_text, F.array_join(kept, "\n")).otherwise(F.col(text))
    if dropped:
        columns[dropped] = F.when(has_text, F.size(F.split(text, "\n")) - F.size(kept)).otherwise(0).cast("long")
    return marked.select(*(c.alias(n) for n, c in columns.items()))


def drop_repeated_passages(documents: DataFrame, text: str, id_col: str, min_words: int = 51) -> DataFrame:
    """``documents`` in which each line of ``min_words`` words or more stands in one document and its near copies only.

    Of the documents that hold a passage, the one with the smallest id keeps
    it, and so do those that also share one of its ``CONTEXT_LINES`` longest
    other lines: they are near copies as a whole, which is for near-duplicate removal to
    judge. A document is left out if nothing but passages kept elsewhere is in it.
    ``documents`` is read twice, so it should come from a table.
    """
    split = F.split(text, "\n")
    # Counting words is slow, and n words take 2 n - 1 characters at least.
    long = lambda line: F.when(F.length(line) >= 2 * min_words - 1, ascii_words(line) >= min_words).otherwise(False)
    passages = F.transform(F.array_distinct(F.filter(split, long)), lambda line: F.struct(F.get(_line_keys(line), F.lit(0)).alias("key"), F.xxhash64(line).alias("line")))
    page = F.xxhash64(id_col, text)
    held = documents.select(page.alias("page"), F.col(id_col).alias("id"), _longest_lines(F.col(text), CONTEXT_LINES + 1).alias("longest"), F.explode(passages).alias("passage"))
    others = F.slice(F.array_remove("longest", F.col("passage.line")), 1, CONTEXT_LINES)
    # Texts without another line are copies of one another.
    held = saved(held.select("page", "id", F.col("passage.key").alias("line"), F.when(F.size(others) > 0, others).otherwise(F.array(F.lit(0).cast("long"))).alias("context")))
    keeper = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "page", "context"))
    spread = held.groupBy("line").agg(F.min("page").alias("low"), F.max("page").alias("high"), keeper.alias("keeper")).where("low < high")
    repeated = saved(spread.select("line", F.col("keeper.page").alias("keeper"), F.col("keeper.context").alias("kept_with")))
    surplus = held.join(small(repeated), "line").where((F.col("page") != F.col("keeper")) & ~F.arrays_overlap("context", "kept_with"))
    member, lines, kept = (free_name(documents, n) for n in ("_member", "_lines", "_kept"))
    surplus = saved(surplus.groupBy("page").agg(F.collect_set("line")).toDF(member, lines))
    marked = documents.join(small(surplus), page == F.col(member), "left")
    marked = marked.withColumn(kept, F.when(F.col(lines).isNotNull(), _lines_without(F.col(text), F.col(lines))))
    marked = marked.where(F.col(kept).isNull() | (F.size(kept) == F.size(split)) | F.exists(kept, lambda line: F.trim(line) != ""))
    columns = {c: F.col(c) for c in documents.columns} | {text: F.coalesce(F.array_join(kept, "\n"), F.col(text))}
    return marked.select(*(c.alias(n) for n, c in columns.items()))
