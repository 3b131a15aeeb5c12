"""A synthetic snapshot with known patterns for the models to detect, plus the edge case rows.

Each sender posts about a single sector. Each post contains a stock keyword, sector keywords, a post
type keyword and filler words. Volume is low on Thursdays and Fridays. One bot posts a price every
30 minutes.
"""

import random

from tests.builders import DAY, HOUR, MINUTE, at, stored, tagged
from tests.odd_rows import build_edge_case_tables

SECTORS = ("bank", "steel", "oil", "drug", "car")
STOCKS_PER_SECTOR = 6
SENDERS_PER_SECTOR = 30
POST_TYPE_KEYWORDS = {"twit": "thinking", "quote": "quoting", "reply": "answering"}
BOT_USERNAME = "ticker"

_THURSDAY_AND_FRIDAY = (3, 4)


def sector_of(name):
    """Return the sector of a synthetic tag, sender or word, or ``None`` if it has none."""
    sector = name.partition("_")[0]
    return sector if "_" in name and sector in SECTORS else None


def build_synthetic_tables():
    rng = random.Random(7)
    user_posts = [
        _make_random_post(rng, day)
        for day in range(-31, 25)
        for _ in range(10 if at(day * DAY).weekday() in _THURSDAY_AND_FRIDAY else 110)
    ]
    bot_posts = [
        stored(
            BOT_USERNAME,
            i * 30 * MINUTE,
            content=f"the index now stands at {9_000 + i}",
        )
        for i in range(150)
    ]
    senders = [BOT_USERNAME] * 5 + ["bank_fan1"] * 3 + [None] * 2
    return {
        "stored_posts": [
            *user_posts,
            *bot_posts,
            *build_edge_case_tables()["stored_posts"],
        ],
        "tagged_messages": [tagged(senderUsername=sender) for sender in senders],
    }


def _make_random_post(rng, day):
    sector = rng.choice(SECTORS)
    sender_index = rng.randrange(SENDERS_PER_SECTOR)
    # A sender posts about half of the sector's stocks until mid-March, then about all of them.
    num_stocks = STOCKS_PER_SECTOR // 2 if day < 12 else STOCKS_PER_SECTOR
    tag = f"{sector}_{(sender_index + rng.randrange(num_stocks)) % STOCKS_PER_SECTOR}"
    [post_type] = rng.choices(list(POST_TYPE_KEYWORDS), weights=(7, 2, 1))
    words = [
        f"{tag}_news",
        *(f"{sector}_talk{rng.randrange(8)}" for _ in range(4)),
        POST_TYPE_KEYWORDS[post_type],
        *(f"filler{rng.randrange(500)}" for _ in range(5)),
    ]
    send_time = day * DAY + rng.randrange(10 * HOUR)
    text = " ".join([*words, f"#{tag}"])
    return stored(
        f"{sector}_fan{sender_index}", send_time, tag, content=text, post_type=post_type
    )
