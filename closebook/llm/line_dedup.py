"""Remove boilerplate lines repeated across a site's pages, such as menus, banners and footers.

Line frequency is computed per site, so a small site's footer is removed even though it is rare in
the corpus, while a sentence quoted once on each of many sites is kept.
"""

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs
from closebook.llm.columns import (
    restore_input_columns,
    null_safe_key,
    let,
    to_working_frame,
)
from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

_LINES = r"split(text, '\n')"


def extract_host(url: str) -> str:
    """Build SQL for a URL's lowercase host, to pass as ``site``; null if the URL has no host."""
    return f"lower(try_parse_url({url}, 'HOST'))"


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of their site's pages.

    ``site`` is a SQL expression. A line must also appear on at least ``min_pages`` pages; otherwise
    every line of a small site would be boilerplate. Lines are trimmed before comparison and counted
    once per page. Adds ``n_lines`` (the original line count) and ``n_dropped``.

    Every row counts as a page, including duplicates, and no rows are dropped. Pages with a null
    site are grouped as one site. Blank lines are always kept, null text stays null with zero lines,
    and a page containing only boilerplate becomes empty. Text is never truncated.
    Empty input gives empty output. Output columns overwrite columns of the same name.
    """
    working_df = to_working_frame(pages, site=null_safe_key(site), text="string(text)")
    joined_df = lookup(
        working_df, _boilerplate_by_site(working_df, ratio, min_pages), ["site"], "left"
    )
    kept_lines_expr = let(
        lines=_LINES,
        keys=f"transform(lines, line -> {_line_key('line')})",
        found="array_intersect(coalesce(boilerplate, array()), keys)",
        result="filter(lines, (line, n) -> NOT array_contains(found, keys[n]))",
    )
    cleaned_df = joined_df.selectExpr(
        "*",
        f"{kept_lines_expr} AS kept",
        f"bigint(coalesce(array_size({_LINES}), 0)) AS n_lines",
    )
    return restore_input_columns(
        cleaned_df,
        pages,
        "n_lines",
        n_dropped="n_lines - coalesce(array_size(kept), 0)",
        text=r"array_join(kept, '\n')",
    )


def _boilerplate_by_site(
    working_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Aggregate each site's boilerplate line hashes into a ``boilerplate`` array.

    The array size is bounded by ``1 / ratio`` times the mean lines per page, regardless of site size.
    """
    blank_key = _line_key("''")
    # Add a blank line to every page as a sentinel, so that its count is the site's page count.
    line_keys = f"coalesce(transform({_LINES}, line -> {_line_key('line')}), array())"
    lines = working_df.selectExpr(
        "site", f"explode(array_union({line_keys}, array({blank_key}))) AS line"
    )
    line_counts = materialize(
        lines.groupBy("site", "line").count().filter(f"count >= {min_pages}")
    )
    page_counts = line_counts.filter(f"line = {blank_key}").selectExpr(
        "site", "count AS site_pages"
    )
    return (
        lookup(line_counts.filter(f"line != {blank_key}"), page_counts, ["site"])
        .filter(f"count / site_pages > {ratio}D")
        .groupBy("site")
        .agg(*exprs("collect_list(line) AS boilerplate"))
    )


def _line_key(line: str) -> str:
    return rf"xxhash64(btrim({line}, ' \t\r'))"
