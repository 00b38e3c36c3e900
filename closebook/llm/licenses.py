"""Detect licence names and notices using a positional inverted index of their rarest words.

Each occurrence of an indexed word votes for the templates that contain it and their implied start
positions. Only candidates with enough votes are verified against the template. The index grows only
with the templates and is inlined in the query, so the scan reads each text once and never shuffles.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from closebook.functions.sql import literal
from closebook.llm.columns import restore_input_columns, let, to_working_frame
from closebook.llm.license_templates import NAMES, NOTICES, Template

MIN_COVERAGE = 0.7
INDEXED_WORDS = 6
# A licence name alone may be just a mention, so it scores lower than a notice.
NAME_SCORE = 0.5

# Listed individually, the separators compile to a lookup table, which is much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_SCHEMA = """
    array<struct<label: string, is_name: boolean, length: int, slack: int, votes: int,
                 phrases: array<string>, terms: array<struct<word: string, idf: double>>>>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAMES, *NOTICES),
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full ``text`` and add licence ``matches``, their ``labels`` and the top ``score``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased; ``n_words``
    counts them. A match has a ``label``, ``is_name``, a zero-based ``start`` word index and a
    ``score``. A notice is scored by its IDF-weighted word coverage, and must reach ``min_coverage``
    and contain all of its key phrases. Every occurrence of a name is a match.

    Rows are processed independently, regardless of id. Null or empty text has no matches and
    scores 0. Empty input gives empty output. Output columns overwrite columns of the same name.
    """
    postings, entries = _build_index(templates)
    indexed_words_sql = ", ".join(map(literal, postings))
    lowercase_expr = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    scan_expr = let(
        words=f"regexp_extract_all({lowercase_expr}, {literal(_WORD)}, 0)",
        entries=_nested_literal(entries, _ENTRIES_SCHEMA),
        hits=f"filter(sequence(0, size(words)), i -> get(words, i) IN ({indexed_words_sql}))",
        votes=f"""
            sort_array(flatten(transform(hits, i ->
                transform({_nested_literal(postings, _POSTINGS_SCHEMA)}[words[i]], posting ->
                    named_struct('template', posting.template, 'start', i - posting.offset)))))
        """,
        places="""
            filter(votes, (vote, n) -> NOT vote <=> get(votes, n - 1)
                AND vote <=> get(votes, n + entries[vote.template].votes - 1))
        """,
        verified=f"""
            filter(transform(places, place -> struct(place, {_coverage('place')} AS coverage)),
                   found -> found.coverage >= {literal(min_coverage)})
        """,
        # Deduplicate nearby matches: an inserted word shifts later votes, so one notice can match twice.
        apart="""
            filter(verified, (found, n) -> n = 0
                OR found.place.template != verified[n - 1].place.template
                OR found.place.start - verified[n - 1].place.start
                   > entries[found.place.template].slack)
        """,
        result=f"""
            struct(bigint(size(words)) AS n_words,
                   transform(apart, found -> {_match_struct('found')}) AS matches)
        """,
    )
    working_df = to_working_frame(docs, text="text").selectExpr(
        "*", f"inline(array({scan_expr}))"
    )
    return restore_input_columns(
        working_df,
        docs,
        "n_words",
        "matches",
        labels="sort_array(array_distinct(matches.label))",
        score="coalesce(array_max(matches.score), 0D)",
    )


def _build_index(templates: Sequence[Template]) -> tuple[dict, list[dict]]:
    """Build postings for each template's rarest words, and the metadata used to verify matches."""
    tokenized_templates = [_tokenize(template.text) for template in templates]
    if not tokenized_templates or not all(tokenized_templates):
        raise ValueError("there must be templates, and each must have a word")
    doc_freq = Counter(word for words in tokenized_templates for word in set(words))
    idf = {
        word: math.log(1 + len(tokenized_templates) / count)
        for word, count in doc_freq.items()
    }
    postings, entries = defaultdict(list), []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        words_by_idf = sorted(
            set(words), key=lambda word: (-idf[word], -len(word), word)
        )
        for offset, word in enumerate(words):
            if word in words_by_idf[:INDEXED_WORDS]:
                postings[word].append({"template": template_id, "offset": offset})
        phrases = template.key_phrases or (template.text,)
        entries.append(
            {
                "label": template.label,
                "is_name": not template.key_phrases,
                "length": len(words),
                "slack": len(words) // 3 if template.key_phrases else 0,
                "votes": min(2, len(words)),
                "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
                "terms": [{"word": word, "idf": idf[word]} for word in words_by_idf],
            }
        )
    return postings, entries


def _coverage(candidate: str) -> str:
    """Build SQL for a candidate's IDF-weighted word coverage; 0 if a key phrase is missing."""
    sum_idf = "aggregate({}, 0D, (total, term) -> total + term.idf)".format
    matched_terms = "filter(entry.terms, term -> array_contains(passage, term.word))"
    return let(
        entry=f"entries[{candidate}.template]",
        begin=f"greatest({candidate}.start - entry.slack, 0)",
        passage=f"slice(words, begin + 1, {candidate}.start + entry.length + entry.slack - begin)",
        spaced="concat(' ', array_join(passage, ' '), ' ')",
        result=f"""
            if(forall(entry.phrases, phrase -> contains(spaced, phrase)),
               {sum_idf(matched_terms)} / {sum_idf('entry.terms')}, 0D)
        """,
    )


def _match_struct(match: str) -> str:
    return let(
        entry=f"entries[{match}.place.template]",
        result=f"""
            struct(entry.label AS label, entry.is_name AS is_name,
                   bigint(greatest({match}.place.start, 0)) AS start,
                   if(entry.is_name, {literal(NAME_SCORE)}, {match}.coverage) AS score)
        """,
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _nested_literal(value: dict | list, schema: str) -> str:
    """Build SQL for a nested value that the optimizer constant-folds into a literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(schema)})"
