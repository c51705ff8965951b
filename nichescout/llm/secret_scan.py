"""Detect secrets using known patterns and a character-level randomness model.

Two character-level Markov chains are trained on labelled tokens, one on random strings and one on
ordinary words and identifiers. A long token is flagged if it is much more likely under the first.
Unlike an entropy threshold, this ignores `getElementsByTagName` while still detecting keys.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.llm.corpus import text_or_empty
from nichescout.llm.expressions import constant, let, find_match_spans

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = "[0-9a-f]{24,}"

# A character's state is its 1-based index here. State 0 is the token start or any other character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(_ALPHABET) + 1

# Words common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
    abstract access account action add address allow args array async attribute auth backup base
    binary block body buffer build bytes cache call change check child class client close code
    column command compile config connection content context copy count create current data date
    debug default delete descriptor display document download element empty enable entry error event
    exception execute exit export factory field file filter find flag format frame function get
    global group handler hash header http image import index info input item job json jump key
    layout length level library limit line link list load lock log loop manager map max message
    method mode module name network new next node none not null number object of offset open option
    output package parse path policy process property proxy public query queue range read request
    response result return row run script search service set show size socket source split start
    status stream string support switch symbol system table task test text thread time to type
    update url user util valid value version view warning widget window with worker wrapper write
    zero zip zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary), in bits, for each state transition."""

    log_ratios: list[float]

    def bits_per_character(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio: positive if likely random, null if empty."""
        total_bits = let(
            constant(self.log_ratios, "array<double>"),
            lambda ratios: F.aggregate(
                _encode_transitions(token), F.lit(0.0), lambda acc, i: acc + ratios[i]
            ),
        )
        return F.try_divide(total_bits, F.length(token))


def train_randomness_model(
    samples: DataFrame, smoothing: float = 20.0
) -> RandomnessModel:
    """Fit both Markov chains from transition counts in `(token, is_random)` rows, skipping nulls.

    Each state gets `smoothing` pseudocounts, distributed by its chain's overall frequencies.
    With no samples the chains are identical, and no token is classified as random.
    """
    valid_samples = samples.filter(
        F.col("is_random").isNotNull() & (F.length("token") > 0)
    )
    transitions = valid_samples.select(
        F.col("is_random").cast("int"), F.explode(_encode_transitions(F.col("token")))
    )
    counts = np.zeros((2, _N_STATES, _N_STATES))
    for is_random, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_random, *divmod(transition, _N_STATES)] = count
    unigram_counts = counts.sum(axis=1, keepdims=True) + 1
    counts += smoothing * unigram_counts / unigram_counts.sum(axis=2, keepdims=True)
    ordinary_log_probs, random_log_probs = np.log2(
        counts / counts.sum(axis=2, keepdims=True)
    )
    return RandomnessModel(
        (random_log_probs - ordinary_log_probs).round(2).ravel().tolist()
    )


def generate_labelled_tokens(
    documents: DataFrame, max_documents: int = 5000
) -> DataFrame:
    """Generate synthetic `(token, is_random)` samples for a corpus without hand-labelled tokens.

    Up to `max_documents` documents are sampled by id hash. Each contributes three consecutive words
    from its text and three from `_CODE_WORDS`. Ordinary tokens join these words in common identifier
    styles. Random tokens are their digests in common key encodings.
    """
    sample_key = F.xxhash64("doc_id").alias("draw")
    selected_keys = documents.select(sample_key).orderBy("draw").limit(max_documents)
    texts = documents.select(sample_key, "text").join(
        F.broadcast(selected_keys), "draw", "left_semi"
    )
    phrase = let(
        F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,40}"), 0),
        lambda words: F.slice(
            words, (F.pmod("draw", F.size(words) + 1) + 1).cast("int"), 3
        ),
    )
    sampled = texts.select("draw", phrase.alias("words")).orderBy("draw", "words")
    code_words = constant(_CODE_WORDS, "array<string>")
    word_indices = (
        F.pmod(F.hash("draw", F.lit(n)), F.lit(len(_CODE_WORDS))) for n in range(3)
    )
    word_lists = F.array(
        "words", F.array(*(code_words[index] for index in word_indices))
    )
    phrases = sampled.limit(max_documents).select(
        "draw", F.explode(word_lists).alias("words")
    )

    words = F.col("words")
    digits = F.pmod("draw", F.lit(10**8)).cast("string")
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    ordinary_tokens = [
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        F.concat_ws("_", F.get(words, 0), digits),
        F.concat_ws(
            "-", F.left(digits, F.lit(4)), F.right(digits, F.lit(2)), F.get(words, 1)
        ),
    ]
    digest = F.sha2(F.concat_ws(" ", digits, words), 256)
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(40))
    alphanumeric = F.regexp_replace(base64, "[+/]", "")
    random_tokens = [
        F.left(digest, F.lit(32)),
        F.upper(F.right(digest, F.lit(32))),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]
    labelled_tokens = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    return phrases.filter("size(words) > 0").select(F.inline(F.array(labelled_tokens)))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits: float = 1.0,
) -> DataFrame:
    """Scan `(doc_id, text)` rows for secrets, returning `doc_id` and `spans` of `(kind, start, end)`.

    Offsets are in code points with an exclusive end. Spans are sorted by start, then by kind:

    - `assign`: a password, secret, token or API key assignment, starting at the name;
    - `access`: a cloud access key id;
    - `hex`: 24 or more lower-case hexadecimal digits;
    - `random`: a token of at least `min_length` characters scoring at least `min_bits` per character.

    Spans of different kinds may overlap. Null text is treated as empty and has no spans. Rows are
    scanned independently, so null and duplicate ids are preserved. Other columns are ignored.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return model.bits_per_character(match["value"]) >= min_bits

    def to_sortable_spans(kind_index: int, matches: Column) -> Column:
        kind = F.lit(kind_index).alias("kind")
        return F.transform(
            matches,
            lambda m: F.struct(m["start"].alias("start"), kind, m["end"].alias("end")),
        )

    def to_output_span(span: Column) -> Column:
        kind = F.lit([*PATTERN_KINDS, RANDOM_KIND])[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    text = text_or_empty()
    matches_by_kind = (
        F.filter(find_match_spans(text, _ASSIGNMENT_PATTERN), has_long_value),
        find_match_spans(text, _ACCESS_KEY_PATTERN),
        find_match_spans(text, _HEX_STRING_PATTERN),
        F.filter(
            find_match_spans(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), looks_random
        ),
    )
    spans = F.sort_array(
        F.concat(*(to_sortable_spans(*entry) for entry in enumerate(matches_by_kind)))
    )
    return documents.select("doc_id", F.transform(spans, to_output_span).alias("spans"))


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) transition as a single integer."""

    def to_transitions(states: Column) -> Column:
        def encode_transition(state: Column, index: Column) -> Column:
            return F.coalesce(F.get(states, index - 1), F.lit(0)) * _N_STATES + state

        return F.transform(states, encode_transition)

    return let(
        F.transform(F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char)),
        to_transitions,
    )
