"""Discover candidate apps from the catalogue listing pages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.functions.json_fields import Json
from nichescout.rules import NON_GAME_TERMS
from nichescout.schemas import RESPONSE_ORDER
from nichescout.sources.feeds import decode
from nichescout.sources.payloads import CATALOG_ENTRY_NAME, CATALOG_PAGE_FIELDS


def discover_apps(
    pages: DataFrame, blocklist: Sequence[str] = NON_GAME_TERMS
) -> DataFrame:
    """Return each app's latest name and listing count, ignoring listings with blocklisted names."""
    listings = drop_blocklisted_names(flatten_catalog_pages(pages), blocklist)
    return listings.groupBy("app_id").agg(
        F.max_by("name", F.struct(*RESPONSE_ORDER)).alias("name"),
        F.count_distinct("response_id").alias("n_listings"),
    )


def flatten_catalog_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page entry whose key is an app id in canonical decimal form."""
    entries = decode(pages, CATALOG_PAGE_FIELDS).select(
        *RESPONSE_ORDER, F.explode_outer("entries").alias("key", "entry")
    )
    app_id = F.col("key").try_cast("bigint")
    name = CATALOG_ENTRY_NAME(Json(F.col("entry")))
    return entries.filter(app_id.cast("string") == F.col("key")).select(
        *RESPONSE_ORDER, app_id.alias("app_id"), name.alias("name")
    )


def drop_blocklisted_names(
    listings: DataFrame, blocklist: Sequence[str] = NON_GAME_TERMS
) -> DataFrame:
    """Drop rows whose name contains a blocklisted term, ignoring case. Null names are kept.

    Terms match as substrings, so 'ost' also drops 'Ghost Town'.
    """
    if not blocklist:
        return listings
    pattern = "|".join(re.escape(term.lower()) for term in blocklist)
    return listings.filter(F.isnull("name") | ~F.lower("name").rlike(pattern))
