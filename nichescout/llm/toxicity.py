"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abuse often names its target, so a standard classifier learns to treat "gay" or "muslim" as a sign
of toxicity. Here each labelled sentence with an identity term is paired with counterfactuals that
substitute another term from the same category, and the squared logit difference is added to the
logistic loss.

The model is linear in words and word stems, with non-negative weights, so evidence anywhere in a
text counts in full and polite phrases cannot offset it. Longer texts have more chance matches,
which are corrected for only by a log-length penalty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.llm.arrays import (
    to_list_array,
    slice_by_bytes,
    map_partitions,
    release_memory,
    split_text_batches,
    unnest,
    use_small_batches,
)
from nichescout.llm.corpus import text_or_empty
from nichescout.operators.blocks import register_pickle_by_value
from nichescout.sources.scratch import materialize_with_metrics

THRESHOLD = 0.7

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "hispanic", "european"),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "russian",
        "german",
        "french",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (4, 6)
_PARAGRAPH_CHARACTERS = 500
_SENTENCE_PATTERN = r"[^.!?\n]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity classifier.

    Training uses at most `max_labelled` rows, half from each class, and `max_terms` terms.
    `counterfactual_weight` scales a sentence's squared logit difference relative to a document's
    logistic loss; 0 disables the penalty. Each step masks a `dropout` fraction of a toxic text's
    terms, so that a word is learnt even if it only co-occurs with more toxic ones.
    """

    max_labelled: int = 10_000
    max_terms: int = 4096
    counterfactual_weight: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    dropout: float = 0.4
    lasso: float = 3.0
    ridge: float = 50.0
    n_steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over words and stems (marked with a trailing `*`).

    The logit is `bias + sum(weight * log2(1 + term_count)) - allowance * log_length`.
    """

    weights: dict[str, float]
    allowance: float
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null text is treated as empty."""
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        def toxicity(texts: pa.Array) -> pa.Array:
            logits = self.bias - self.allowance * _log_lengths(texts)
            for batch_slice in slice_by_bytes(texts):
                _, row, term, value = _extract_features(texts[batch_slice], terms)
                np.add.at(logits, batch_slice.start + row, weights[term] * value)
            release_memory()
            return pa.array(_sigmoid(logits))

        register_pickle_by_value(toxicity)
        use_small_batches(SparkSession.active())
        return F.arrow_udf(toxicity, "double")(F.make_valid_utf8(text_or_empty(text)))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the `(doc_id, text)` rows with a `(doc_id, toxic)` label of 0 or 1.

    Rows with a null id or label are dropped. Texts are deduplicated and treated as toxic if any of
    their labels is toxic. If either class is missing, the result is a constant model that
    classifies every text as non-toxic. Other columns are ignored.
    """
    sample, class_counts = materialize_with_metrics(
        _sample_labelled_documents(documents, labels, config.max_labelled),
        {"toxic": F.count_if("toxic"), "clean": F.count_if(~F.col("toxic"))},
    )
    n_toxic = class_counts["toxic"]
    n_clean = class_counts["clean"]
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 0.0, float(-np.log(1 + n_clean)))

    vocabulary = (
        _select_discriminative_terms(sample, n_toxic, n_clean)
        .limit(config.max_terms)
        .toArrow()
    )
    terms = vocabulary["term"].combine_chunks()
    schema = "draw long, toxic boolean, log_length double, terms array<int>, values array<float>"
    hashed = sample.withColumn("draw", F.xxhash64("text"))
    examples = (
        map_partitions(hashed, _build_examples, schema, terms=terms)
        .toArrow()
        .sort_by("draw")
    )
    penalty_matrix = _build_counterfactual_matrix(
        sample, terms, config.identity_terms
    ).toArrow()
    *weights, length_penalty, bias = _fit(
        examples, penalty_matrix, vocabulary["evidence"].to_numpy(), config
    )
    term_weights = zip(terms.to_pylist(), weights)
    return ToxicityModel(
        {term: weight for term, weight in term_weights if weight}, length_penalty, bias
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, preserving all columns."""
    return documents.filter(model.score() < threshold)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    def sample_class(toxic: bool) -> DataFrame:
        ids = (
            labels.filter(F.col("toxic").cast("int") == int(toxic))
            .select("doc_id")
            .dropna()
        )
        sampled_ids = (
            ids.distinct().orderBy(F.xxhash64("doc_id")).limit(max_labelled // 2)
        )
        return sampled_ids.withColumn("toxic", F.lit(toxic))

    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return (
        texts.join(F.broadcast(sample_class(True).union(sample_class(False))), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _select_discriminative_terms(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return terms that are markedly more frequent in toxic texts, by descending evidence score."""
    batch_counts = map_partitions(
        sample, _count_terms_by_class, "term string, toxic long, clean long"
    )
    counts = batch_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    log_ratio = F.log(
        F.col("toxic") / n_toxic / ((F.col("clean") + 0.5) / (n_clean + 0.5))
    )
    evidence = log_ratio * F.log(F.col("toxic"))
    return (
        counts.filter((F.col("toxic") > 1) & (log_ratio > 1))
        .select("term", evidence.alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
    )


def _build_counterfactual_matrix(
    sample: DataFrame, terms: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Build the sparse (COO) matrix C such that `w' C w` sums the squared logit differences.

    Only terms derived from identity words have entries, regardless of the number of sentences.
    """
    peers = {
        word: sorted(set(category) - {word})
        for category in identity_terms
        for word in category
    }
    mention = rf"\b(?:{'|'.join(map(re.escape, peers))})\b" if peers else "(?!)"
    sentences = sample.select(
        F.explode(
            F.regexp_extract_all(F.lower("text"), F.lit(_SENTENCE_PATTERN), 0)
        ).alias("text")
    )
    entries = map_partitions(
        sentences.filter(F.col("text").rlike(mention)),
        _swap_terms,
        "term int, other int, product double",
        terms=terms,
        peers=peers,
        mention=mention,
    )
    return entries.groupBy("term", "other").agg(F.sum("product").alias("product"))


def _fit(
    examples: pa.Table,
    penalty_matrix: pa.Table,
    evidence: np.ndarray,
    config: TrainingConfig,
) -> list:
    """Fit the weights, length penalty and bias using projected Adam.

    Terms with more evidence are regularised less.
    """
    is_toxic, log_lengths = (
        examples[name].to_numpy() for name in ("toxic", "log_length")
    )
    term, row, _ = unnest(examples["terms"])
    values = pc.list_flatten(examples["values"]).to_numpy()
    can_drop = is_toxic[row]
    penalty_rows, penalty_cols, penalty_values = (
        column.to_numpy() for column in penalty_matrix.columns
    )
    n_terms = len(evidence)
    rng = np.random.default_rng(0)

    parameters, first_moment, second_moment = np.zeros((3, n_terms + 2))
    lr_scale = np.append(evidence / evidence.max(initial=1), [0.5, 1.0])
    for step in range(1, config.n_steps + 1):
        weights, (length_penalty, bias) = parameters[:n_terms], parameters[n_terms:]
        masked_values = values * ~(
            can_drop & (rng.random(len(values)) < config.dropout)
        )
        weighted_sums = np.bincount(row, weights[term] * masked_values, len(is_toxic))
        errors = (
            _sigmoid(bias - length_penalty * log_lengths + weighted_sums) - is_toxic
        )
        penalty_gradient = np.bincount(
            penalty_rows, penalty_values * weights[penalty_cols], n_terms
        )
        weight_gradient = (
            np.bincount(term, errors[row] * masked_values, n_terms)
            + 2 * config.counterfactual_weight * penalty_gradient
            + (config.lasso + config.ridge * weights / evidence) / evidence**2
        )
        gradient = np.append(
            weight_gradient, [length_penalty - errors @ log_lengths, errors.sum()]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        parameters -= 0.2 * (1 - step / config.n_steps) * lr_scale * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters.tolist()


def _count_terms_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        terms, row, term, _ = _extract_features(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row]
        yield {
            "term": terms,
            "toxic": np.bincount(term[is_toxic], minlength=len(terms)),
            "clean": np.bincount(term[~is_toxic], minlength=len(terms)),
        }


def _build_examples(
    batches: Iterable[pa.RecordBatch], terms: pa.Array
) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        _, row, term, value = _extract_features(batch["text"], terms)
        terms_per_row = np.bincount(row, minlength=len(batch))
        yield {
            "draw": batch["draw"],
            "toxic": batch["toxic"],
            "log_length": _log_lengths(batch["text"]),
            "terms": to_list_array(term.astype(np.int32), terms_per_row),
            "values": to_list_array(value.astype(np.float32), terms_per_row),
        }


def _swap_terms(
    batches: Iterable[pa.RecordBatch],
    terms: pa.Array,
    peers: dict[str, list[str]],
    mention: str,
) -> Iterator[dict]:
    """Swap identity terms for each alternative and accumulate outer products of feature deltas."""
    n_variants = max(map(len, peers.values()), default=0)
    for batch in split_text_batches(batches):
        sentences, products = batch["text"].to_pylist(), Counter()
        _, *original_features = _extract_features(batch["text"], terms)
        for i in range(n_variants):
            replacements = {
                word: options[i % len(options)]
                for word, options in peers.items()
                if options
            }
            counterfactuals = [
                re.sub(mention, lambda m: replacements.get(m[0], m[0]), text)
                for text in sentences
            ]
            _, *swapped_features = _extract_features(pa.array(counterfactuals), terms)
            deltas = [Counter() for _ in sentences]
            for sign, features in ((1, original_features), (-1, swapped_features)):
                for row, term, value in zip(*(column.tolist() for column in features)):
                    deltas[row][term] += sign * value
            for delta in deltas:
                nonzero = [(term, value) for term, value in delta.items() if value]
                products.update(
                    {(a, b): x * y / n_variants for a, x in nonzero for b, y in nonzero}
                )
        yield {
            "term": [term for term, _ in products],
            "other": [other for _, other in products],
            "product": list(products.values()),
        }


def _extract_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the non-zero features as row indices, term indices and values.

    The vocabulary is `terms` if given, otherwise every term found in `texts`.
    """
    chunk_lists = pc.ascii_split_whitespace(texts)
    chunks = chunk_lists.flatten().dictionary_encode()
    # Lower-case, strip punctuation and stem only once per distinct chunk.
    words_by_chunk = pc.split_pattern_regex(
        pc.utf8_lower(chunks.dictionary), r"[^\pL\pM\pN]+"
    )
    words = words_by_chunk.flatten()
    word_chunk_ids = pc.list_parent_indices(words_by_chunk).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    tokens = [words.filter(lengths > 0)]
    chunk_ids = [word_chunk_ids[lengths > 0]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        tokens.append(pc.utf8_rpad(stems, length + 1, "*"))
        chunk_ids.append(word_chunk_ids[lengths >= length])
    tokens = pa.concat_arrays(tokens)
    chunk_ids = np.concatenate(chunk_ids)

    terms = tokens.unique() if terms is None else terms
    term_ids = pc.index_in(tokens, terms).fill_null(-1).to_numpy()
    term_ids, chunk_ids = term_ids[term_ids >= 0], chunk_ids[term_ids >= 0]
    terms_per_chunk = np.bincount(chunk_ids, minlength=len(chunks.dictionary))
    matches = to_list_array(term_ids[np.argsort(chunk_ids)], terms_per_chunk).take(
        chunks.indices
    )
    rows = np.repeat(
        pc.list_parent_indices(chunk_lists).to_numpy(),
        matches.value_lengths().to_numpy(),
    )
    keys, counts = np.unique(
        rows * len(terms) + matches.flatten().to_numpy(), return_counts=True
    )
    return terms, *np.divmod(keys, max(1, len(terms))), np.log2(1 + counts)


def _log_lengths(texts: pa.Array) -> np.ndarray:
    return np.log1p(pc.utf8_length(texts).to_numpy() / _PARAGRAPH_CHARACTERS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
