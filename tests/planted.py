"""Synthetic catalogue with known structure and edge cases, for queries with no reference SQL."""

import math
import random
from datetime import date

from tests.helpers import at, write_folder

N_GAMES, N_KINDS = 900, 6

# Tags that differ only in case, whitespace or Unicode normalization, plus some that look malformed.
EDGE_CASE_TAGS = ["RPG", "rpg", "RPG ", "café", "café", "", "#", 'a, "b"']
WEEKEND_BOOST = [0, 0, 0, 0, 0, 0.4, 0.3]


def write_synthetic_catalogue(folder):
    """Write games in six clusters that determine tags, description, genre, rating and owners."""
    rng = random.Random(11)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.06 else value

    games = []
    financials = []
    reviews = []
    tags = []
    metadata = []
    snapshots = []
    last_tags = {}
    for index in range(N_GAMES):
        app_id, cluster = index * 2**25 - 5, rng.randrange(N_KINDS)
        tag_pool = [f"Kind {cluster} tag {tag_index}" for tag_index in range(18)]
        new_tags = rng.sample(tag_pool, rng.randrange(10)) + rng.sample(
            EDGE_CASE_TAGS, rng.randrange(3)
        )
        is_sequel = rng.random() < 0.15
        last_tags[cluster] = (
            {*last_tags.get(cluster, ()), *new_tags[:1]} if is_sequel else set(new_tags)
        )
        tags += [(app_id, tag) for tag in sorted(last_tags[cluster])]

        owners = rng.choice([0, 20_000, *[100_000] * cluster**2])
        financials.append((app_id, maybe_corrupt(owners, -1), 2 * owners))
        rating = maybe_corrupt(55 + 5 * cluster + rng.gauss(0, 5), math.nan, math.inf)
        reviews.append(
            (app_id, maybe_corrupt(rng.randrange(5, 500), 0), None, None, rating)
        )
        genres = maybe_corrupt([f"Genre {cluster}"], [], [None], ["x", "x"])
        metadata.append(
            (app_id, maybe_corrupt(f"Studio {index // 3}", ""), None, None, genres)
        )
        if index < 150:
            log_baseline = rng.uniform(1, 9)
            trend = rng.gauss(0, 0.02)
            for day in range(28):
                ccu = math.exp(
                    log_baseline
                    + trend * day
                    + WEEKEND_BOOST[day % 7]
                    + rng.gauss(0, 0.2)
                )
                snapshots += [
                    (app_id, maybe_corrupt(round(ccu)), at(24 * day))
                ] * rng.randrange(1, 3)

        is_unknown_game = index % 40 == 0
        if not is_unknown_game:
            games.append(
                {
                    "app_id": app_id,
                    "release_date": maybe_corrupt(
                        date(rng.randrange(2016, 2026), 1, 1)
                    ),
                    "is_indie": maybe_corrupt(rng.random() < 0.5),
                    "price_usd": maybe_corrupt(
                        rng.uniform(1, 60), 0.0, -1.0, math.nan, math.inf
                    ),
                    "short_description": maybe_corrupt(
                        f"The <i>topic{cluster}</i> game", "", "灯台"
                    ),
                }
            )
    return write_folder(
        folder,
        games=games,
        game_financials=financials[20:],
        game_reviews=reviews[:-20],
        game_tags=tags,
        game_metadata=metadata[::2],
        ccu_snapshots=snapshots,
    )
