"""Rule-based licence detection (German, Manabe and Inoue, 2010), in one scan without a shuffle.

Each text is split into sentences. Sentences that contain a legal keyword are normalised and mapped
to known licence sentence IDs, or to ``unknown``. Rules are then applied to that sequence in order.
Each rule consumes the sentences it matches, so later rules cannot match them again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from latecast.llm.license_rules import (
    STANDARD_RULES,
    USAGE_CATEGORIES,
    LicenseRule,
    LicenseRuleSet,
)

# Split on terminal punctuation (except in "v. 2.0") or on a line with no letters or digits.
# A single newline is not a boundary, because notices are line-wrapped and embedded in comments.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_NOT_NEGATED_PATTERN = "(?<! not)(?<! never)(?<! no longer)(?<! not be)(?<!n t)"


def scan_licenses(
    documents: DataFrame,
    rule_set: LicenseRuleSet = STANDARD_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licences and return each document's ID, ``licenses``, ``usage`` and ``sentence_ids``.

    ``licenses`` lists distinct SPDX identifiers in order of appearance, and ``sentence_ids`` holds
    the supporting evidence. ``usage`` is the most restrictive of their ``USAGE_CATEGORIES``. If no
    licence matches, it is ``reserved`` when the text has a copyright or rights-reserved notice,
    ``unrecognised`` when it has known sentences that match no rule (e.g. a modified licence), and
    ``none`` otherwise. Negated notices are ignored.

    Null and empty texts have no licences. Long texts are not truncated. Every input row produces
    an output row, including duplicates and rows with a null ID. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    lowercase_text = lower(coalesce(col(text_column).cast("string"), lit("")))
    texts_df = documents.select(
        col(id_column).alias("id"), lowercase_text.alias("text")
    )

    def contains_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in rule_set.cues))

    legal_sentences = F.filter(split("text", _SENTENCE_END_PATTERN), contains_keyword)
    normalised_sentences = transform(legal_sentences, _normalise_sentence)
    ids_per_sentence = transform(
        normalised_sentences, lambda sentence: _match_sentence_ids(sentence, rule_set)
    )
    sentence_ids = when(
        contains_keyword(col("text")), flatten(ids_per_sentence)
    ).otherwise(array())
    sentence_ids_df = texts_df.select("id", sentence_ids.alias("sentence_ids"))

    encoded_ids = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    for rule in rule_set.rules:
        encoded_ids = regexp_replace(
            encoded_ids, _build_rule_pattern(rule), f"[{rule.license}]"
        )
    license_names = array_distinct(
        regexp_extract_all(encoded_ids, lit(r"\[([^\]]+)\]"))
    )
    licenses = when(size("sentence_ids") > 0, license_names).otherwise(array())
    return sentence_ids_df.withColumn("licenses", licenses).select(
        col("id").alias(id_column),
        "licenses",
        _classify_usage(rule_set).alias("usage"),
        "sentence_ids",
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned_text = regexp_replace(
        concat(lit(" "), sentence, lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return replace(cleaned_text, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column, rule_set: LicenseRuleSet) -> Column:
    """Return the IDs of the patterns that match a sentence, ordered by position.

    Several patterns can match, because clauses and unpunctuated lines are not split apart.
    """
    matches = [
        struct(
            regexp_instr(sentence, lit(f"{_NOT_NEGATED_PATTERN} (?:{pattern}) ")).alias(
                "at"
            ),
            lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in rule_set.sentences.items()
    ]
    matched_ids = sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "name"
    ]
    return split(regexp_replace(array_join(matched_ids, " "), "^$", "unknown"), " ")


def _build_rule_pattern(rule: LicenseRule) -> str:
    parsed_tokens = (token.partition("?") for token in rule.sentences.split())
    return "".join(
        f"(?:<(?:{alternatives})>){quantifier}"
        for alternatives, quantifier, _ in parsed_tokens
    )


def _classify_usage(rule_set: LicenseRuleSet) -> Column:
    known_ids = array_remove("sentence_ids", "unknown")
    has_rights_notice = arrays_overlap(known_ids, lit(["rights_reserved", "copyright"]))
    usage = (
        when(has_rights_notice, "reserved")
        .when(size(known_ids) > 0, "unrecognised")
        .otherwise("none")
    )
    for category in USAGE_CATEGORIES:
        license_names = [
            rule.license for rule in rule_set.rules if rule.usage == category
        ]
        if license_names:
            usage = when(
                arrays_overlap("licenses", lit(license_names)), category
            ).otherwise(usage)
    return usage
