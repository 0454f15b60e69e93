"""Edge-case rows for every rule. All data, including the corrupt lines, is synthetic."""

import math
from datetime import UTC, datetime, timedelta
from itertools import count

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
_FIRST_ID = 10**9
_review_id_counter = count()


def make_business(
    business_id, categories, city="Montréal", review_count=9, **extra_fields
):
    """Build a business catalog row."""
    attributes = {"city": city, "review_count": review_count, "categories": categories}
    return {"business_id": business_id, **attributes, **extra_fields}


def make_review(
    user_id, business_id, stars, date=NEW_YEAR, review_id=None, **extra_fields
):
    """Build a review row, generating a unique ID if none is given."""
    review_id = review_id or f"odd-{next(_review_id_counter)}"
    ids = {"review_id": review_id, "user_id": user_id, "business_id": business_id}
    return {**ids, "stars": stars, "date": date, **extra_fields}


def make_change(id_offset, minute_offset, record, is_deleted=False):
    """Build a change feed row."""
    changed_at = NEW_YEAR + timedelta(days=400, minutes=minute_offset)
    return {
        "change_id": _FIRST_ID + id_offset,
        "changed_at": changed_at,
        "is_deleted": is_deleted,
        **record,
    }


BUSINESSES = [
    make_business(
        "plain", "Restaurants, Pizza Ovens, Fresh Pasta", name="Plain", stars=4.5
    ),
    make_business("twin", "Fresh Pasta,Pizza Ovens,Restaurants, Pizza Ovens"),
    make_business("spaces", "\u2003Restaurants,\tTakeaway,\u00a0Takeaway ,takeaway,"),
    make_business("dotted", "Rooftop Restaurants, a.b `c`, id, \U0001f355, \uff5e"),
    make_business("anchor-only", "Restaurants, Restaurants"),
    make_business("unrated", "Restaurants, Never Tried"),
    make_business("just-enough", "Restaurants, Drinks", review_count=6),
    make_business("one-short", "Restaurants, Drinks", review_count=5),
    make_business("uncounted", "Restaurants, Drinks", review_count=None),
    make_business("lower-case", "restaurants, Drinks"),
    make_business("no-categories", None),
    make_business("", "Restaurants, Drinks"),
    make_business("shared-id", "Restaurants, Late Night"),
    make_business("decomposed", "Restaurants, Drinks", city="Montre\u0301al"),
    make_business("nowhere", "Restaurants, Drinks", city=None),
    make_business("only-soup", "Restaurants, Soup", city="Hamlet"),
    make_business("soup-and-pie", "Restaurants, Soup, Pie", city="Hamlet"),
]

REVIEWS = [
    *(
        make_review("edges", "plain", stars)
        for stars in (1, 2.9, 3, 4.999, 5, 0.99, 5.01)
    ),
    *(
        make_review("edges", "twin", stars)
        for stars in (None, math.nan, math.inf, -1e300)
    ),
    *(
        make_review("", business_id, 4)
        for business_id in ("", "spaces", "dotted", "twin", "just-enough")
    ),
    *[make_review("copier", "spaces", 5, text="café \U0001f355")] * 7,
    *(make_review("undecided", "plain", stars) for stars in (5, 1) * 6),
    *(
        make_review("grump", business_id, 1)
        for business_id in ("plain", "twin", "spaces", "dotted", "")
    ),
    *(
        make_review("almost", business_id, 5)
        for business_id in ("plain", "twin", "spaces", "", "anchor-only")
    ),
    *(make_review("undated", "dotted", stars, date=None) for stars in (2, 3, 4, 5, 5)),
    *(make_review("shared-id", "just-enough", 4) for _ in range(5)),
    *(make_review("islander", "shared-id", 4) for _ in range(5)),
    *(
        make_review("villager", business_id, 5)
        for business_id in ("only-soup", "soup-and-pie") * 5
    ),
    *(
        make_review("stray", business_id, 3)
        for business_id in (None, "unlisted", "one-short", "nowhere")
    ),
    make_review(None, "plain", 4),
    make_review(
        "old-timer", "plain", 4, date=datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    ),
    *(
        make_review("prompt", "plain", 4, date=NEW_YEAR + delay)
        for delay in (
            -ONE_MICROSECOND,
            0 * ONE_MICROSECOND,
            999_999 * ONE_MICROSECOND,
            timedelta(30),
            timedelta(30) + ONE_MICROSECOND,
        )
    ),
    *[make_review("editor", "plain", 5, review_id="moved")] * 2,
    make_review("editor", "twin", 5, review_id="revived"),
    make_review("editor", "soon-empty", 5, review_id="removed"),
]

REVIEW_CHANGES = [
    *[make_change(1, 5, make_review("newcomer", "twin", 1, review_id="moved"))] * 2,
    make_change(2, 4, make_review("editor", "spaces", 3, review_id="moved")),
    make_change(3, 1, {"review_id": "revived"}, is_deleted=True),
    make_change(4, 1, make_review("almost", "dotted", 4, review_id="revived")),
    make_change(
        5,
        1,
        make_review("editor", "soon-empty", 5, review_id="removed"),
        is_deleted=True,
    ),
    make_change(6, 1, {"review_id": "never-seen"}, is_deleted=True),
    make_change(7, 1, make_review(None, None, None, date=None, review_id="blank")),
]

BUSINESS_CHANGES = [
    *[make_change(1, 5, make_business("plain", "Restaurants, Brand New"))] * 2,
    make_change(2, 4, {"business_id": "plain"}, is_deleted=True),
    make_change(3, 1, {"business_id": "unrated"}, is_deleted=True),
    make_change(4, 1, {"business_id": "twin"}),
    make_change(5, 1, {"business_id": "never-seen"}, is_deleted=True),
]

BUSINESS_LINES = [
    '{"business_id": "a", "review_count": 7, "stars": 2, "name": "z"}',
    '{"business_id": "a", "review_count": 7, "stars": 3}',
    '{"business_id": "b", "review_count": 7.5}',
]

REVIEW_LINES = [
    '{"review_id": "late", "stars": 1}',
    ' {"stars": 2, "review_id": "l\\u0061te", "date": "2024-02-29 23:59:59"}\t',
    '{"review_id": 12, "user_id": true, "business_id": [1], "date": "2023-02-29 00:00:00"}',
    '{"review_id": "quoted", "stars": "4"}',
    '{"review_id": "one"} {"review_id": "two"}',
    '{"inner": {"review_id": "nested"}}',
    None,
]


def _make_lines(texts):
    return [
        {"line_id": _FIRST_ID + n, "raw_line": text} for n, text in enumerate(texts)
    ]


def _make_requests(column, pairs):
    rows = [
        {
            "request_id": _FIRST_ID + n,
            "user_id": user_id,
            column: value,
            "requested_at": NEW_YEAR,
        }
        for n, (user_id, value) in enumerate(pairs)
    ]
    return [rows[0], *rows]


TABLES = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "business_changes": BUSINESS_CHANGES,
    "review_changes": REVIEW_CHANGES,
    "business_lines": _make_lines(BUSINESS_LINES),
    "review_lines": _make_lines(REVIEW_LINES),
    "recommendation_requests": _make_requests(
        "top_k",
        [
            ("grump", 2**31 - 1),
            ("grump", 2),
            ("", None),
            ("edges", 0),
            ("stray", -1),
            (None, 5),
        ],
    ),
    "score_requests": _make_requests(
        "business_id",
        [
            ("prompt", "plain"),
            ("grump", "unrated"),
            ("", ""),
            (None, "plain"),
            ("stray", None),
        ],
    ),
}
