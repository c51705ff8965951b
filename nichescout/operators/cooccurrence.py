"""Item co-occurrence counts, computed without exploding each basket into pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.operators.blocks import encode_lists, map_blocks

BLOCK_ROWS = 100_000


def count_cooccurrences(
    baskets: DataFrame,
    items: str,
    partners: str | None = None,
    weights: Sequence[str] = (),
) -> DataFrame:
    """Return the basket count `n` and summed `weights` for each co-occurring `item` and `partner`.

    `items` names a sorted, deduplicated array column. Each item is paired with itself and all later
    items, or with every element of `partners` if given. Each task pre-aggregates a block of baskets
    by multiplying its sparse incidence matrix by its transpose, so shuffle size scales with the
    number of distinct pairs rather than the number of baskets.
    """
    columns = {"items": items, **({"partners": partners} if partners else {})}
    projected = baskets.select(
        *(F.col(column).alias(alias) for alias, column in columns.items()),
        *(F.col(name).cast("double") for name in weights),
    )
    schema = ", ".join(
        ["item string, partner string, n bigint", *(f"{w} double" for w in weights)]
    )
    partial_sums = map_blocks(
        projected, _aggregate_pairs, schema, BLOCK_ROWS, weights=list(weights)
    )
    totals = (F.sum(name).alias(name) for name in ("n", *weights))
    return partial_sums.groupBy("item", "partner").agg(*totals)


def _aggregate_pairs(block: pa.Table, weights: list[str]) -> Iterator[dict]:
    items, item_codes, basket_ids = encode_lists(block["items"])
    if "partners" in block.column_names:
        partners, partner_codes, partner_basket_ids = encode_lists(block["partners"])
        partner_starts = np.searchsorted(partner_basket_ids, basket_ids)
    else:
        partners = items
        partner_codes = item_codes
        partner_basket_ids = basket_ids
        partner_starts = np.arange(len(item_codes))
    n_partners = (
        np.searchsorted(partner_basket_ids, basket_ids, side="right") - partner_starts
    )
    basket_weights = [block[name].to_numpy() for name in weights]

    matrix_rows = []
    grouped = np.split(
        np.argsort(item_codes, kind="stable"), np.cumsum(np.bincount(item_codes))
    )
    for item, occurrences in enumerate(grouped):
        lengths = n_partners[occurrences]
        offsets = partner_starts[occurrences] - (np.cumsum(lengths) - lengths)
        paired_codes = partner_codes[
            np.repeat(offsets, lengths) + np.arange(lengths.sum())
        ]
        # For items with few co-occurrences, avoid allocating a counter for every possible partner.
        is_sparse = len(paired_codes) * 8 < len(partners)
        bins, bin_ids = (
            np.unique_inverse(paired_codes)
            if is_sparse
            else (np.arange(len(partners)), paired_codes)
        )
        counts = np.bincount(bin_ids)
        nonzero = np.flatnonzero(counts)
        totals = (
            np.bincount(bin_ids, np.repeat(weight[basket_ids[occurrences]], lengths))[
                nonzero
            ]
            for weight in basket_weights
        )
        matrix_rows.append(
            (np.full(len(nonzero), item), bins[nonzero], counts[nonzero], *totals)
        )

    item_ids, partner_ids, counts, *totals = map(np.concatenate, zip(*matrix_rows))
    if len(counts):
        pairs = {
            "item": items.take(item_ids),
            "partner": partners.take(partner_ids),
            "n": counts,
        }
        yield pairs | dict(zip(weights, totals))
