"""Format-preserving pseudonymisation of PII using a keyed Feistel network.

The network is a permutation of a format's valid values. A value therefore maps to the same
pseudonym in every document without a lookup table or shuffle, pseudonyms never collide, and anyone
with the key can reverse the mapping. Card numbers keep a valid check digit, and dates remain valid
dates in the same format.

The design follows the standard format-preserving encryption (FPE) ciphers but is not one of them.
The query plan contains a digest of the key, so protect plans and event logs like the key itself.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescout.llm.expressions import let
from nichescout.llm.personal_formats import FORMATS, Format

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.nichescout.pseudonyms.secret"
# Public placeholder key: anyone can reverse the pseudonyms it produces.
DEMO_KEY = "for trials only"

_FEISTEL_ROUNDS = 10
# A match must not be part of a longer word or number, but a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def get_secret_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to the public demo key."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    return key or DEMO_KEY


def pseudonymise(
    documents: DataFrame,
    key: str,
    formats: Sequence[Format] = FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Pseudonymise `text` and add a `replaced` column listing each replaced value's kind, in order.

    With `undo`, the same key restores the original text, although a date may gain leading zeros or
    a full month name. Values that fail their format's validation are left unchanged. As with any
    random permutation, a value maps to itself with probability 1/N, where N is the number of values
    of its shape.

    In a run of up to seven four-digit groups, the first four consecutive groups that pass the Luhn
    check are treated as the card number. A group just before a card is therefore mistaken for its
    start 10% of the time, including with `undo`.

    Null text stays null, with no replacements. Rows are processed independently, so duplicate rows
    remain identical. An existing `replaced` column is overwritten, and other columns are preserved.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(f'(?:{fmt.pattern})' for fmt in formats)}){_RIGHT_BOUNDARY}"
    text = F.col("text").cast("string")

    def rewrite(pseudonyms: Column) -> Column:
        segments = F.zip_with(
            F.split(text, pattern),
            pseudonyms["text"],
            lambda prefix, x: F.concat_ws("", prefix, x),
        )
        return F.struct(
            F.when(F.size(pseudonyms) > 0, F.array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(pseudonyms["kind"], lambda kind: kind.isNotNull()).alias(
                "replaced"
            ),
        )

    # Every PII value contains a digit or "@", which is much cheaper to check than the full pattern.
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    pseudonyms = F.transform(
        matches.otherwise(F.array()),
        lambda value: _pseudonymise_value(value, formats, secret, undo),
    )
    df = documents.select(
        F.struct("*").alias("old"), let(pseudonyms, rewrite).alias("new")
    )
    column_names = [name for name in documents.columns if name.lower() != "replaced"]
    columns = (
        F.col("new" if name == "text" else "old")[name].alias(name)
        for name in column_names
    )
    return df.select(*columns, "new.replaced")


def _pseudonymise_value(
    value: Column, formats: Sequence[Format], secret: str, undo: bool
) -> Column:
    """Return a struct of the replacement `text` and its `kind` (null if the value is invalid)."""

    def apply_format(format_index: Column) -> Column:
        def select_by_format(exprs: list[Column]) -> Column:
            return F.coalesce(
                *(F.when(format_index == i, expr) for i, expr in enumerate(exprs))
            )

        def build_replacement(symbols: Column) -> Column:
            kind = F.lit([fmt.kind for fmt in formats])[format_index]
            pseudonym = let(
                _feistel(symbols, F.concat_ws("|", F.lit(secret), kind), undo),
                lambda values: select_by_format(
                    [fmt.write(value, values) for fmt in formats]
                ),
            )
            return F.struct(
                F.when(symbols.isNotNull(), pseudonym).otherwise(value).alias("text"),
                F.when(symbols.isNotNull(), kind).alias("kind"),
            )

        return let(
            select_by_format([fmt.read(value) for fmt in formats]), build_replacement
        )

    indices = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), i) for i, fmt in enumerate(formats)
    )
    return let(F.coalesce(*indices), apply_format)


def _feistel(symbols: Column, key: Column, undo: bool) -> Column:
    """Apply the Feistel network to the symbol values, using even and odd indices as the two halves.

    Each round shifts the symbols of one half, modulo their radix, by a keyed hash of the other
    half. The other half is unchanged in that round, so running the rounds in reverse can subtract
    the same shifts.
    """

    def apply_round(values: Column, round_index: Column) -> Column:
        def shift_half(seed: Column) -> Column:
            def shift_symbol(value: Column, i: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", seed, i), 256)
                offset = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
                shifted = F.pmod(
                    value - offset if undo else value + offset, symbols[i]["radix"]
                )
                return F.when(i % 2 == round_index % 2, shifted.cast("int")).otherwise(
                    value
                )

            return F.transform(values, shift_symbol)

        fixed_half = F.filter(values, lambda _, i: i % 2 != round_index % 2)
        radices = symbols["radix"].cast("string")
        return let(
            F.sha2(
                F.concat_ws("|", key, radices, round_index, fixed_half.cast("string")),
                256,
            ),
            shift_half,
        )

    rounds = F.lit(sorted(range(_FEISTEL_ROUNDS), reverse=undo))
    return F.aggregate(rounds, symbols["value"].cast("array<int>"), apply_round)
