"""Licence detection using a positional inverted index of each template's rarest words.

The inverse document frequency (IDF) of every template word is computed over the whole corpus. Each
template is indexed by the two highest-IDF words of one key phrase, with their positions, and only
those words are looked up. When both postings of a template imply the same start offset, its key
phrases are verified and its text is scored. Key phrases are mandatory, so no match is missed.

The index grows only with the templates and is a query plan literal, so the scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.llm.corpus import text_or_empty
from nichescout.llm.expressions import constant, let
from nichescout.llm.license_texts import TEMPLATES, Template

MIN_COVERAGE = 0.7

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_TYPE = "map<string, array<struct<template: int, position: int>>>"
_TEMPLATE_FEATURES_TYPE = (
    "array<struct<label: string, words: array<string>, shares: array<double>,"
    " phrases: array<string>, slack: int, strength: double>>"
)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and an array of licence `matches` for each `(doc_id, text)` row.

    A match has the `template` index and `label`, the zero-based `start` word offset, and a `score`:
    the template's strength times its coverage, the IDF-weighted fraction of words found in position.
    Coverage must be at least `min_coverage`. Case and ASCII punctuation are ignored.

    Null text is treated as empty and has no matches. Rows are scanned independently, so null and
    duplicate ids pass through unchanged. Other columns are ignored.
    """
    # The Kelvin sign is the only non-ASCII character that lowercases to an ASCII letter.
    text = F.lower(
        F.replace(text_or_empty(), F.lit("\N{KELVIN SIGN}"), F.lit("\ufffd"))
    )
    tokenized = documents.select(
        "doc_id", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    idf = _compute_idf(
        tokenized, {word for template in templates for word in _tokenize(template.text)}
    )
    template_features = constant(
        [_build_template_features(template, idf) for template in templates],
        _TEMPLATE_FEATURES_TYPE,
    )

    words = F.col("words")
    matches = F.transform(
        _find_candidates(words, templates, idf),
        lambda candidate: _verify_candidate(
            words, candidate, template_features[candidate["template"]], min_coverage
        ),
    )
    valid_matches = F.filter(matches, lambda match: match.isNotNull()).alias("matches")
    return tokenized.select(
        "doc_id", F.size(words).cast("long").alias("n_words"), valid_matches
    )


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute smoothed IDF per word. An empty-string sentinel counts documents in the same pass."""
    matched_words = F.array_intersect(
        "words", constant(sorted(vocabulary), "array<string>")
    )
    exploded = tokenized.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freq = defaultdict(int, exploded.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _find_candidates(
    words: Column, templates: Sequence[Template], idf: dict[str, float]
) -> Column:
    """Return the `(template, start)` candidates where both rare words imply the same start."""
    indexes = defaultdict(list), defaultdict(list)
    for template_id, template in enumerate(templates):
        for index, (word, position) in zip(
            indexes, _find_rarest_word_pair(template, idf)
        ):
            index[word].append({"template": template_id, "position": position})
    rare_words = sorted({*indexes[0], *indexes[1]})
    n_templates = len(templates)

    def lookup_candidates(hits: Column, index: dict) -> Column:
        """Return candidates encoded as longs, since Spark intersects numeric arrays by hashing."""

        def encode_candidates(pos: Column) -> Column:
            postings = F.try_element_at(constant(index, _POSTINGS_TYPE), words[pos])
            return F.transform(
                F.coalesce(postings, F.array()),
                lambda posting: (pos - posting["position"]).cast("long") * n_templates
                + posting["template"],
            )

        return F.flatten(F.transform(hits, encode_candidates))

    def decode_candidate(encoded: Column) -> Column:
        return F.struct(
            F.pmod(encoded, F.lit(n_templates)).cast("int").alias("template"),
            F.floor(encoded / n_templates).cast("int").alias("start"),
        )

    rare_word_positions = F.transform(
        words, lambda word, pos: F.when(word.isin(rare_words), pos)
    )
    encoded_candidates = let(
        F.filter(rare_word_positions, lambda pos: pos.isNotNull()),
        lambda hits: F.array_intersect(
            *(lookup_candidates(hits, index) for index in indexes)
        ),
    )
    return F.transform(F.sort_array(encoded_candidates), decode_candidate)


def _verify_candidate(
    words: Column, candidate: Column, template: Column, min_coverage: float
) -> Column:
    """Return the scored match for a candidate, or null if it fails verification."""
    start = candidate["start"]
    slack = template["slack"]

    def slice_with_slack(offset: Column, length: Column | int) -> Column:
        slice_start = F.greatest(offset - slack, F.lit(0))
        return F.slice(
            words,
            slice_start + 1,
            F.greatest(offset + length + slack - slice_start, F.lit(0)),
        )

    def has_phrases(passage: Column) -> Column:
        return F.forall(template["phrases"], lambda phrase: F.contains(passage, phrase))

    def score_word(word: Column, pos: Column) -> Column:
        return (
            F.array_contains(slice_with_slack(start + pos, 1), word).cast("int")
            * template["shares"][pos]
        )

    def build_match(coverage: Column) -> Column:
        match = F.struct(
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            (template["strength"] * coverage).alias("score"),
        )
        return F.when(coverage >= min_coverage, match)

    passage = F.concat_ws(
        " ", F.lit(""), slice_with_slack(start, F.size(template["words"])), F.lit("")
    )
    word_scores = F.transform(template["words"], score_word)
    coverage = F.round(
        F.aggregate(word_scores, F.lit(0.0), lambda acc, score: acc + score), 9
    )
    return F.when(let(passage, has_phrases), let(coverage, build_match))


def _find_rarest_word_pair(
    template: Template, idf: dict[str, float]
) -> list[tuple[str, int]]:
    """Return the rarest two `(word, position)` within one key phrase, repeating a lone word."""
    words, pairs = _tokenize(template.text), []
    for phrase in _tokenize_key_phrases(template):
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"A key phrase of {template.label} is not part of its text."
            )
        word_positions = [(word, pos) for pos, word in enumerate(phrase, starts[0])]
        pairs.append(sorted(word_positions, key=lambda entry: -idf[entry[0]])[:2])
    rarest = max(pairs, key=lambda pair: sum(idf[word] for word, _ in pair))
    return [rarest[0], rarest[-1]]


def _build_template_features(template: Template, idf: dict[str, float]) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "words": words,
        "shares": [idf[word] / total_idf for word in words],
        "phrases": [
            f" {' '.join(phrase)} " for phrase in _tokenize_key_phrases(template)
        ],
        "slack": template.slack,
        "strength": template.strength,
    }


def _tokenize_key_phrases(template: Template) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in template.key_phrases or [template.text]]


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())
