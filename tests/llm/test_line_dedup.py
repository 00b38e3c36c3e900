from collections import Counter

from closebook.llm.line_dedup import drop_boilerplate, extract_host
from closebook.llm.queries import line_dedup
from closebook.llm.specs import TEXTS_WITHOUT_BOILERPLATE
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    documents,
    read_table,
    run_sql,
)
from tests.support import assert_same_rows, make_df, physical_plan


def reference_line_dedup(pages, ratio, min_pages=3):
    """Remove per-site boilerplate lines from ``pages``, given as (id, text, site) tuples."""
    pages_per_site = Counter(site for _, _, site in pages)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in pages
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    )
    for doc_id, text, site in pages:
        lines = [] if text is None else text.split("\n")
        frequencies = [pages_per_line[site, line.strip(" \t\r")] for line in lines]
        kept_lines = [
            line
            for line, n in zip(lines, frequencies)
            if n < min_pages or n / pages_per_site[site] <= ratio
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def result_tuples(rows):
    return [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]


def test_line_frequency_is_computed_per_host(spark):
    pages = [(n, f"https://Small.example/{n}", f"Menu\nsmall {n}") for n in range(3)]
    pages += [(10 + n, f"http://big.example:80/{n}", f"big {n}") for n in range(27)]
    pages += [
        (50 + n, "https://big.example/", f"Menu\nMenu\nbig {n}") for n in range(3)
    ]
    df = make_df(
        spark, "page_id int, url string, text string", [*pages, (99, "no url", "Menu")]
    )
    texts = dict(
        drop_boilerplate(df, extract_host("url"), 0.1)
        .select("page_id", "text")
        .collect()
    )
    assert (texts[0], texts[50], texts[99]) == ("small 0", "Menu\nMenu\nbig 0", "Menu")


def test_handles_edge_case_rows_and_skewed_site_without_broadcast(spark, tight_limits):
    rows = [
        document(n, f" Home \r\n\nstory {n % 40}\nFooter\nFooter\n") for n in range(90)
    ]
    rows += [document(100 + n, "Footer", source=None) for n in range(3)]
    rows += [
        document(200, "Footer", source=""),
        document(201, "Home\n" * 50_000),
        *EDGE_CASE_ROWS,
    ]
    result = collect_and_check_passthrough(
        drop_boilerplate(documents(spark, rows), ratio=0.05)
    )
    assert_same_rows(
        result_tuples(result),
        reference_line_dedup([(r[0], r[1], r[3]) for r in rows], 0.05),
    )
    assert (0, "\nstory 0\n", 6, 3) in result_tuples(result) and (
        100,
        "",
        1,
        1,
    ) in result_tuples(result)


def test_handles_empty_input(spark):
    assert drop_boilerplate(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_and_sql(spark, sample_dir):
    pages = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table(sample_dir, "documents")
    ]
    result = line_dedup(spark, sample_dir)
    rows = result.collect()
    assert_same_rows(result_tuples(rows), reference_line_dedup(pages, 0.01))
    assert sum(row.n_dropped for row in rows) > 100 and "Python" not in physical_plan(
        result
    )
    columns, expected = run_sql(TEXTS_WITHOUT_BOILERPLATE, sample_dir)
    assert result.columns == columns
    assert_same_rows(rows, expected)
