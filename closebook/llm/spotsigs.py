"""SpotSigs fingerprints, built from the word chains that follow stopwords.

Articles and prepositions are frequent in prose and rare in menus and ads, so chains anchored at
them capture a page's content and skip its boilerplate. See Theobald, Siddharth and
Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections" (2008).
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebook.functions.sql import literal
from closebook.llm.columns import restore_input_columns, let, to_working_frame
from closebook.operators.joins import join_large
from closebook.sources.scratch import materialize

# Articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = """
    a an and are as at be by for from in is it of on that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et la le les par pour que qui sur un une
    con del el es las lo los para por se su una y
""".split()

_HEX_DIGITS = 12
_LIST_ENTRIES = 256


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: an anchor followed by ``chain`` non-anchor words, ``distance`` apart."""

    anchors: tuple[str, ...] = tuple(COMMON_WORDS)
    chain: int = 3
    distance: int = 1

    def signatures(self, text_col: str) -> str:
        """Build a SQL expression for the sorted, distinct signature hashes of the full text.

        Case and punctuation are ignored, and only the last of consecutive anchors is used. Text
        without anchors starts a chain at every word, text without non-anchor words is hashed as
        a single signature, and null or empty text has no signatures.
        """
        anchors = ", ".join(map(literal, self.anchors))
        chain = (
            f"get(words, get(content, j + {n * self.distance}))"
            for n in range(self.chain)
        )
        signature = _hash("get(words, content[j] - 1)", *chain)
        return let(
            lowered=f"lower(coalesce({text_col}, ''))",
            words=r"regexp_extract_all(lowered, '[\\p{LD}\\p{M}]+', 0)",
            content=f"filter(sequence(0, size(words)), i -> get(words, i) NOT IN ({anchors}))",
            places="sequence(0, size(content) - 1)",
            spots="filter(places, j -> get(content, j) > coalesce(get(content, j - 1), -1) + 1)",
            result=f"""
                CASE WHEN lowered = '' THEN array()
                     WHEN size(content) = 0 THEN array({_hash('lowered')})
                     ELSE sort_array(array_distinct(
                         transform(if(size(spots) > 0, spots, places), j -> {signature})))
                END
            """,
        )


def fingerprint(
    docs: DataFrame, text_col: str = "text", config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Add the ``signatures`` of a text column and their hex encoding as a single ``fingerprint``.

    Rows are processed independently of their ids, so identical texts have identical fingerprints.
    Null or empty text has an empty fingerprint.
    Empty input returns an empty result. Existing columns with the output names are replaced.
    """
    working_df = to_working_frame(docs, signatures=config.signatures(text_col))
    hex_hashes = f"transform(signatures, hash -> lpad(hex(hash), {_HEX_DIGITS}, '0'))"
    return restore_input_columns(
        working_df,
        docs,
        "signatures",
        fingerprint=f"lower(array_join({hex_hashes}, ''))",
    )


def length_partition(signatures: str, threshold: float) -> str:
    """Bucket sets by size so that any pair able to reach ``threshold`` is at most 1 bucket apart."""
    bucket_width = 1e-9 - math.log(threshold)
    return f"floor(ln(greatest(size({signatures}), 1)) / {literal(bucket_width)})"


def likeness(left: str, right: str, threshold: float) -> str:
    """Build SQL for the Jaccard similarity of two signature sets, or 0 if below ``threshold``.

    The intersection is computed only if the length partitions and sizes allow a match. Two empty
    sets have similarity 1.
    """
    bucket_gap = f"abs({length_partition(left, threshold)} - {length_partition(right, threshold)})"
    jaccard = let(
        shared=f"size(array_intersect({left}, {right}))",
        jaccard="shared / (shorter + longer - shared)",
        result=f"if(jaccard >= {literal(threshold)}, jaccard, 0D)",
    )
    return let(
        shorter=f"least(size({left}), size({right}))",
        longer=f"greatest(size({left}), size({right}))",
        result=f"""
            CASE WHEN longer = 0 THEN 1D
                 WHEN {bucket_gap} > 1 OR shorter / longer < {literal(threshold)} THEN 0D
                 ELSE {jaccard}
            END
        """,
    )


def match_fingerprints(
    fingerprinted: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct fingerprints with Jaccard similarity of at least ``threshold``.

    Returns each fingerprint's members ``(doc_id, class_id)`` and the pairs ``(class_id,
    other_class_id, likeness)``, smaller id first. The class id is a fingerprint digest, so duplicate
    texts, duplicate rows and null ids add members but no pairs. Empty fingerprints match no others.
    """
    members = fingerprinted.selectExpr(
        "doc_id", "md5(fingerprint) AS class_id", "signatures"
    )
    members = materialize(members)
    signature_sets = materialize(members.drop("doc_id").dropDuplicates(["class_id"]))
    index = materialize(_build_prefix_index(signature_sets, threshold))
    entries = index.selectExpr("*", "pmod(xxhash64(class_id), salts) AS salt")
    probes = index.selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    ).selectExpr(
        "signature",
        "salt",
        "explode(sequence(part - 1, part + 1)) AS part",
        "class_id AS other",
    )
    candidates = entries.join(probes, ["signature", "part", "salt"]).filter(
        "class_id < other"
    )
    pairs = materialize(
        candidates.selectExpr("class_id", "other AS other_class_id").distinct()
    )
    pairs = join_large(pairs, signature_sets, ["class_id"])
    pairs = join_large(
        pairs, signature_sets.toDF("other_class_id", "others"), ["other_class_id"]
    )
    scored_pairs = pairs.selectExpr(
        "class_id",
        "other_class_id",
        f"{likeness('signatures', 'others', threshold)} AS likeness",
    )
    return members.drop("signatures"), scored_pairs.filter("likeness > 0")


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filtered inverted index, keyed by signature and length partition.

    A match must share one of a set's rarest signatures, so only those are indexed, which excludes
    widely quoted passages. Posting lists that remain long are salted across ``salts`` tasks.
    """
    postings = signature_sets.selectExpr(
        "class_id",
        f"{length_partition('signatures', threshold)} AS part",
        f"ceil(size(signatures) * (1 - {literal(threshold)})) + 1 AS needed",
        "explode(signatures) AS signature",
    )
    shared_counts = materialize(
        postings.groupBy("signature").count().filter("count > 1")
    )
    rarity_rank = "row_number() OVER (PARTITION BY class_id ORDER BY count NULLS FIRST, signature)"
    return (
        join_large(postings, shared_counts, ["signature"], "left")
        .selectExpr("*", f"{rarity_rank} AS rarity")
        .filter("rarity <= needed AND count IS NOT NULL")
        .selectExpr(
            "signature", "part", "class_id", f"ceil(count / {_LIST_ENTRIES}) AS salts"
        )
    )


def _hash(*values: str) -> str:
    return f"shiftrightunsigned(xxhash64({', '.join(values)}), {64 - 4 * _HEX_DIGITS})"
