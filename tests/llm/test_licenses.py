import random
import re

from closebook.llm.license_templates import NAMES, NOTICES, Template
from closebook.llm.licenses import scan_licenses
from closebook.llm.queries import license_scan
from closebook.llm.specs import LICENSE_NAME_PLACES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    documents,
    lowered,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, physical_plan


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def scan(spark, texts, **options):
    rows = [document(n, text) for n, text in enumerate(texts)]
    return sorted(
        collect_and_check_passthrough(
            scan_licenses(documents(spark, rows), **options), "labels", "score"
        )
    )


def test_finds_all_license_name_occurrences_including_edge_cases(spark):
    rng = random.Random(1)
    fragments = "GNU general Public LICENSE apache cc BY mit MİT licenseé x".split()
    fragments.append("gnu general public")
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n_. ") for _ in range(count))
        for count in (*range(12), 300, 3000)
    ]
    rows = [
        *(document(n, text) for n, text in enumerate([*random_texts, "cc by cc by"])),
        *EDGE_CASE_ROWS,
    ]
    result = collect_and_check_passthrough(
        scan_licenses(documents(spark, rows)), "labels", "score"
    )
    assert len(result) == len(rows) and sum(len(row.matches) for row in result) > 40
    for row in result:
        words = tokenize(row.text)
        expected_matches = [
            (name.label, start)
            for name in NAMES
            for phrase in [tokenize(name.text)]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert row.n_words == len(words)
        assert [
            (match.label, match.start) for match in row.matches if match.is_name
        ] == expected_matches
        assert row.score == (0.5 if expected_matches else 0)


def test_finds_every_notice_at_end_of_long_text(spark):
    rows = scan(
        spark, [f"{generate_text(5000, 1)}\n# {notice.text}" for notice in NOTICES]
    )
    for notice, row in zip(NOTICES, rows):
        assert (notice.label, False, 5000, 1.0) in row.matches


def test_notice_matching_allows_rewording_but_requires_key_phrases(spark):
    # These notices are deliberately altered for the test.
    grant = "Permission to use, copy, modify, and distribute this little program for any purpose"
    reworded, refused, lgpl, scattered = scan(
        spark,
        [
            f"{grant} with or without fee is hereby granted",
            f"{grant} with or without fee is hereby refused",
            "under the terms of the GNU Lesser General Public License, version 3",
            f"all {generate_text(30, 1)} rights {generate_text(30, 2)} reserved",
        ],
    )
    assert [match.label for match in reworded.matches] == [
        "isc"
    ] and 0.7 < reworded.score < 1
    assert (refused.labels, lgpl.labels, scattered.labels) == ([], ["lgpl"], [])


def test_supports_custom_templates(spark):
    templates = [
        Template("house", "Propriété d'Acme {S.A.}", ("d'Acme",)),
        Template("x", "NDA"),
    ]
    (row,) = scan(spark, ["An NDA: propriété d'ACME S.A."], templates=templates)
    assert row.labels == ["house", "x"]


def test_handles_empty_input(spark):
    assert scan(spark, []) == []


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = license_scan(spark, sample_dir)
    rows = result.collect()
    columns, expected = run_sql(LICENSE_NAME_PLACES, sample_dir)
    assert_same_rows([[row[name] for name in columns] for row in rows], expected)
    assert {"", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {row.labels for row in rows}
    assert not re.search("Python|Exchange", physical_plan(result))
