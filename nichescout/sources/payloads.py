"""Payload schemas for each feed: the fields to extract, with their JSON paths and types."""

from nichescout.functions.json_fields import (
    flag,
    is_nonempty_object,
    int32,
    int64,
    is_container,
    keys,
    object_map,
    number,
    nested_number,
    struct_array,
    text,
    string_array,
)

COMMON_RESPONSE_FIELDS = {"is_well_formed": is_container("$")}

# A catalogue page maps app ids to entries.
CATALOG_PAGE_FIELDS = {"entries": object_map("$")}
CATALOG_ENTRY_NAME = text("$.name")

# Fields of the store response entry keyed by the requested app id.
STORE_ENTRY_FIELDS = {
    "success": flag("$.success"),
    "app_type": text("$.data.type"),
    "app_id": int64("$.data.store_appid"),
    "name": text("$.data.name"),
    "is_free": flag("$.data.is_free", absent=False),
    "short_description": text("$.data.short_description"),
    "release_text": text("$.data.release_date.date"),
    "price_cents": nested_number("$.data.price_overview", "final", blank=0.0),
    "metacritic_score": int32("$.data.metacritic.score"),
    "categories": string_array("$.data.categories", "description"),
    "genres": string_array("$.data.genres", "description"),
}

OWNERSHIP_RESPONSE_FIELDS = {
    "has_content": is_nonempty_object("$"),
    "owners": text("$.owners"),
    "average_playtime": int32("$.average_forever"),
    "median_playtime": int32("$.median_forever"),
    "peak_ccu": int32("$.ccu"),
    "tags": keys("$.tags"),
}

REVIEW_RESPONSE_FIELDS = {
    "success": number("$.success"),
    "has_summary": is_nonempty_object("$.query_summary"),
    "total_reviews": int32("$.query_summary.total_reviews", absent=0),
    "positive_reviews": int32("$.query_summary.total_positive", absent=0),
    "negative_reviews": int32("$.query_summary.total_negative", absent=0),
    "review_score_desc": text("$.query_summary.review_score_desc"),
}
# Used to compare responses, where a missing total must stay null rather than default to 0.
REPORTED_REVIEW_TOTAL_FIELDS = {
    **REVIEW_RESPONSE_FIELDS,
    "total_reviews": int32("$.query_summary.total_reviews"),
}

PLAYER_RESPONSE_FIELDS = {
    "result": number("$.response.result"),
    "player_count": int32("$.response.player_count"),
}
# Fast path: nearly every poll response matches this pattern, so its count needs no JSON parsing.
PLAYER_RESPONSE_PATTERN = (
    r'^\{"response":\{"player_count":(0|[1-9]\d{0,8}),"result":1\}\}\z'
)

# Fields of the first hit in a name search response.
METADATA_HIT_FIELDS = {
    "is_hit": is_nonempty_object("$"),
    "igdb_id": int64("$.id"),
    "hit_name": text("$.name"),
    "engine": text("$.game_engines[0].name"),
    "genres": string_array("$.genres", "name"),
    "themes": string_array("$.themes", "name"),
    "game_modes": string_array("$.game_modes", "name"),
    "companies": struct_array(
        "$.involved_companies",
        name=text("$.company.name"),
        developer=flag("$.developer"),
        publisher=flag("$.publisher"),
    ),
}
