"""Synthetic documents and reference implementations for testing the operators."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "score predicted size count id node root digest kept site slice words position positions "
    "features group _input0 _input9 _salt _place a.b Weight signatures labels n_tokens"
).split()

_FUNCTION_WORDS = "the of and to in a is that it for".split()
_LETTERS = "bcdfgklmnprstvaeiou"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(_LETTERS, k=rng.randint(4, 9))) for _ in range(count)]


_VOCABULARY = generate_words(3000)


def generate_text(num_words, seed):
    """Generate random sentences with ``num_words`` words in total."""
    rng = random.Random(seed)
    words = [
        rng.choice(_FUNCTION_WORDS if rng.random() < 0.3 else _VOCABULARY)
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def document(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text))


EDGE_CASE_ROWS = [
    document(900, None),
    document(901, ""),
    document(902, " \t\r\n\v\f"),
    document(903, "One"),
    document(904, "ÉCOLE école Kelvin x 😀 梦 ▁ \x00 nul", source=None),
    document(905, generate_text(60_000, 905)),
    document(906, "x" * 30_000),
    *[document(907, generate_text(40, 907))] * 2,
    document(908, generate_text(40, 908)),
    document(908, generate_text(40, 909)),
    document(None, generate_text(40, 910)),
    (None,) * 5,
]


def documents(spark, rows):
    """Build a documents DataFrame with each of ``CONFLICTING_COLUMNS`` set to ``mine``."""
    df = make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_and_check_passthrough(df, *output_cols):
    """Collect an operator's result and assert that the passthrough columns are unchanged."""
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_cols
    )
    return rows


def lowered(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def components(num_nodes, edges):
    """Return the lowest node in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]


def min_component_ids(ids, roots):
    """Return the minimum non-null ID in each node's component, or None if there is none."""
    min_id_by_root = {}
    for node_id, root in sorted(
        (id_, root) for id_, root in zip(ids, roots) if id_ is not None
    ):
        min_id_by_root.setdefault(root, node_id)
    return [min_id_by_root.get(root) for root in roots]


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
