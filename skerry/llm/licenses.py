"""Recognising licences sentence by sentence (German et al. 2010), in built-in functions only.

A text becomes the sequence of the known licence sentences in it, and that sequence is matched
against the ordered rules of :mod:`.license_rules`. Licences that share most of their wording, such
as the BSD family, are thus told apart by which sentences are there, and in which order.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from skerry.llm.license_rules import (
    CATEGORIES,
    CLAUSES,
    KEYWORDS,
    NOTICE_PREFIX,
    NOTICES,
    RULE_PREFIX,
    RULES,
    LicenseRule,
)

# A full stop, unless it shortens "version", or a blank line. Licences wrap their lines.
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[ \t\r]*\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, licenses, category, sentence_ids, needs_review)`` for every row, unshuffled.

    ``licenses`` is sorted and names every licence found, once; ``category`` is that of the most
    restrictive, or ``none``. ``needs_review`` marks a text that speaks of a licence, or has known
    sentences besides a copyright line, and yet matches no rule. Case, punctuation, comment markers
    and line breaks do not matter.

    A null or empty text has no licence. Long texts are read whole, and repeated rows and null ids
    each keep their row.
    """
    sentences = split(lower(coalesce("text", lit(""))), _SENTENCE_END)
    speaks_of_one = exists("sentences", lambda sentence: sentence.contains("license"))
    has_clauses = size(array_remove("sentence_ids", "copyright")) > 0
    strictest = get(lit(CATEGORIES), array_max("rules.rank"))
    return (
        docs.select(
            "doc_id", F.filter(sentences, _has_license_keyword).alias("sentences")
        )
        .withColumn("sentences", transform("sentences", _normalise_sentence))
        .withColumn("sentence_ids", flatten(transform("sentences", _sentence_ids)))
        .withColumn("rules", _matched_rules(col("sentence_ids")))
        .select(
            "doc_id",
            array_sort(array_distinct("rules.license")).alias("licenses"),
            coalesce(strictest, lit("none")).alias("category"),
            "sentence_ids",
            ((size("rules") == 0) & (speaks_of_one | has_clauses)).alias(
                "needs_review"
            ),
        )
    )


def _has_license_keyword(sentence: Column) -> Column:
    return reduce(or_, map(sentence.contains, KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    spelled_out = regexp_replace(sentence, r"(?<=[0-9])\+", " or later")
    words = trim(regexp_replace(spelled_out, r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _sentence_ids(sentence: Column) -> Column:
    """Usually one id or none; several where sentences run together without a full stop."""
    known = rf"(?:\b{_any_of(CLAUSES.values())}|{NOTICE_PREFIX}{_any_of(NOTICES.values())})\b"
    patterns = CLAUSES | {
        name: NOTICE_PREFIX + pattern for name, pattern in NOTICES.items()
    }
    return _classify_matches(
        sentence, known, [(p, lit(name)) for name, p in patterns.items()]
    )


def _matched_rules(sentence_ids: Column) -> Column:
    """``(license, rank)`` for each run of sentences that a rule accepts."""

    def outcome(rule: LicenseRule) -> Column:
        rank = CATEGORIES.index(rule.category)
        return struct(lit(rule.license).alias("license"), lit(rank).alias("rank"))

    sequence = concat(array_join(sentence_ids, " "), lit(" "))
    known = rf"(?<!\S){RULE_PREFIX}{_any_of(map(_rule_pattern, RULES))}"
    cases = [(RULE_PREFIX + _rule_pattern(rule), outcome(rule)) for rule in RULES]
    return _classify_matches(sequence, known, cases)


def _classify_matches(
    text: Column, known: str, cases: list[tuple[str, Column]]
) -> Column:
    """For each match of ``known``, the value of the first case whose pattern is all of it."""

    def first_case(match: Column) -> Column:
        return coalesce(*(when(match.rlike(f"^(?:{p})$"), value) for p, value in cases))

    return transform(regexp_extract_all(text, lit(known), 0), first_case)


def _rule_pattern(rule: LicenseRule) -> str:
    steps = re.findall(r"([^ ?]+)(\??)", rule.sentences)
    return "".join(f"(?:{re.escape(name)} ){optional}" for name, optional in steps)


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"
