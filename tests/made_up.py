"""A small, fully synthetic test dataset: ratings with a known signal, and edge-case rows in every table."""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import write_dataset

# IDs that are used for both users and businesses, differ only in case or padding,
# or sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    "same",
    "Same",
    "same ",
    '"q"',
    "#1",
    "0:x",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "😀",
]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 7.0, 2.5, 10 / 3]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "GOOD\xa0bad\x1fgreat",
    "good\N{ZERO WIDTH SPACE}bad",
    "don't like, like",
    "love " * 3000,
]
PLACES = [("Reno", "NV")] * 4 + [
    ("Reno", "AZ"),
    ("reno ", "NV"),
    (None, "NV"),
    ("", None),
    ("Évry", ""),
]
ATTRIBUTES = [
    "HasTV",
    "hastv",
    "BikeParking",
    "GoodForKids",
    "RestaurantsTakeOut",
    "WiFi",
]
MALFORMED_CSV_LINES = ["", "a", "a,b,c,d", "a;b;4", "a,b,five", " a , b,+3\xa0", "a,b"]
MALFORMED_JSON_LINES = [
    "",
    "null",
    "[{}]",
    '{"user_id": "cut',
    "{} {}",
    "{}",
    '{"user_id": 1, "business_id": 1}',
]


def write(folder, seed=0):
    """Write the dataset under ``folder`` and return its path."""
    rng = random.Random(seed)
    user_bias = {
        user_id: rng.gauss(0, 0.8)
        for user_id in [*(f"u{n}" for n in range(200)), *EDGE_CASE_IDS]
    }
    business_bias = {
        business_id: rng.gauss(0, 0.8)
        for business_id in [*(f"b{n}" for n in range(100)), *EDGE_CASE_IDS]
    }

    def maybe_corrupt(value, *edge_cases):
        return value if rng.random() < 0.96 else rng.choice(edge_cases)

    def make_rating():
        user_id, business_id = (
            rng.choices(list(ids), [len(ids) / 4] + [1] * (len(ids) - 1))[0]
            for ids in bias_maps
        )
        stars = min(
            5,
            max(
                1,
                round(
                    3
                    + user_bias[user_id]
                    + business_bias[business_id]
                    + rng.gauss(0, 0.3)
                ),
            ),
        )
        return (
            maybe_corrupt(user_id, None),
            maybe_corrupt(business_id, None),
            maybe_corrupt(float(stars), *EDGE_CASE_RATINGS),
        )

    def make_rating_with_cold_starts():
        user_id, business_id, rating = make_rating()
        return (
            maybe_corrupt(user_id, "unseen"),
            maybe_corrupt(business_id, "unseen"),
            rating,
        )

    def make_timestamp():
        return maybe_corrupt(
            datetime(2024, 12, 31, 23, 59, 59)
            + timedelta(days=rng.randint(-40, 3), seconds=1),
            None,
        )

    def make_text():
        return maybe_corrupt(
            " ".join(rng.choices(["Great", "bad", "soup", "good,", "the"], k=4)),
            *EDGE_CASE_TEXTS,
        )

    def number_and_shuffle(rows):
        """Prepend increasing line numbers that start below zero and have wide gaps, then shuffle the rows."""
        rows = [((n - 5) ** 3 + n, *row) for n, row in enumerate(rows)]
        return rng.sample(rows, len(rows))

    def make_business(business_id):
        attributes = {
            key: maybe_corrupt(rng.choice(["True", "False"]), None, "true")
            for key in ATTRIBUTES
        }
        numeric_fields = [
            round(6 + 2 * business_bias.get(business_id, 0)) / 2,
            rng.randint(0, 500),
            int(rng.random() < 0.8),
        ]
        categories = rng.choice(
            ["Grill, Restaurants", " Restaurants ,Bars", "restaurants", None]
        )
        profile = [
            *(maybe_corrupt(value, None) for value in numeric_fields),
            *rng.choice(PLACES),
        ]
        return business_id, *profile, maybe_corrupt(attributes, None, {}), categories

    def make_user(user_id):
        return (
            user_id,
            maybe_corrupt(rng.randint(0, 90), None),
            maybe_corrupt(round(3 + user_bias.get(user_id, 0), 2), None),
        )

    def make_checkin():
        slots = {
            f"Fri-{hour}": maybe_corrupt(rng.randint(0, 9), None)
            for hour in range(rng.randint(0, 3))
        }
        return make_rating()[1], maybe_corrupt(slots, None)

    def make_csv_feed(feed_name, header, rows):
        data_lines = [
            ",".join("" if cell is None else str(cell) for cell in row) for row in rows
        ]
        return [
            (feed_name, line)
            for line in [
                header,
                *data_lines,
                header,
                header + " ",
                *MALFORMED_CSV_LINES,
            ]
        ]

    def make_json_feed(feed_name, fields, rows):
        return [
            (feed_name, line)
            for line in [
                *MALFORMED_JSON_LINES,
                *(json.dumps(dict(zip(fields.split(), row))) for row in rows),
            ]
        ]

    bias_maps = user_bias, business_bias
    ratings = (
        [make_rating() for _ in range(2000)]
        + [("u1", "b1", 3.0)] * 300
        + [("alone", "island", 4.0)]
    )
    ratings += [
        (user_id, "always five", 5.0) for user_id in ["u1", "u2", "u3", "only five"]
    ]
    held_out = [make_rating_with_cold_starts() for _ in range(500)] + [
        ("only five", "always five", 4.0),
        ("alone", "b0", 0.0),
    ] * 2
    candidates = [row[:2] for row in held_out]
    businesses = [
        make_business(business_id)
        for business_id in [*list(business_bias)[:-3], "b0", "b1", "unrated", None]
    ]
    users = [
        make_user(user_id)
        for user_id in [*list(user_bias)[:-3], "u0", "u1", "unrated", None]
    ]
    tips = [(*make_rating()[1::-1], make_text(), make_timestamp()) for _ in range(400)]
    checkins = [make_checkin() for _ in range(150)]
    updates = [
        (update_id, *make_rating_with_cold_starts(), make_timestamp())
        for update_id in range(400)
    ]
    incoming_businesses = [
        *map(make_business, list(business_bias)[10:]),
        ("b20", 1.0, 1, 1, "Ajo", "ZZ", None),
    ]
    return write_dataset(
        folder,
        ratings=ratings,
        validation_ratings=held_out,
        candidates=number_and_shuffle(candidates),
        businesses=number_and_shuffle(businesses),
        user_profiles=number_and_shuffle(users),
        tips=number_and_shuffle(tips + tips[:20]),
        checkins=checkins + checkins[:20],
        rating_updates=updates + updates[::7],
        csv_lines=number_and_shuffle(
            make_csv_feed("ratings", "u,b,r", ratings)
            + make_csv_feed("candidates", "u,b", candidates)
        ),
        json_lines=number_and_shuffle(
            make_json_feed(
                "businesses",
                "business_id stars review_count is_open city state attributes",
                incoming_businesses,
            )
            + make_json_feed("users", "user_id review_count average_stars", users)
            + make_json_feed("tips", "business_id user_id text", tips)
            + make_json_feed("checkins", "business_id time", checkins)
        ),
    )
