"""Synthetic rows covering edge cases that the sample data does not exercise."""

from datetime import datetime
from math import inf, nan

LARGE_ID = 2**62 + 1
NOON = datetime(2009, 1, 10, 12, 0, 0, 999_999)
NOON_TS = 1_231_588_800

# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIME = datetime(2009, 3, 8, 0, 30)
DST_GAP_TS = 1_236_472_200

EDGE_CASE_ROWS = {
    "ratings": [
        (None, None, None, None),
        (None, None, None, None),
        (1, 1, nan, -5),
        (1, 1, nan, -5),
        (1, 1, None, -5),
        (1, 1, inf, -5),
        (1, 2, 0.49, 900_000_000),
        (-1, -7, 0.5, -86_400),
        (-33, -7, 5.0, 0),
        (-33, 2, 3.25, 4_102_444_799),
        (LARGE_ID, LARGE_ID, 4.125, 10**17),
        (LARGE_ID, LARGE_ID + 1, 4.125, 10**17 + 1),
        (LARGE_ID + 1, 5, 2.0, 4_102_444_800),
        (LARGE_ID + 2, LARGE_ID + 2, 1.0, 950_000_000),
        (77, 2, 1.0, 1_000_000_000),
        (77, 2, 4.0, 1_000_000_000),
        (77, 2, 5.0, 999_999_999),
        *[(78, 5, 3.5, 880_000_000)] * 3_000,
        *[
            (79, item_id, 0.5 + item_id % 10 / 2, 870_000_000)
            for item_id in range(1, 400)
        ],
    ],
    "movies": [
        (-7, None, " Drama||drama | SPY"),
        (LARGE_ID, " ", ""),
        (LARGE_ID + 9, "Éclair", None),
    ],
    "movie_tags": [
        (-1, -7, " ÉTÉ ", None),
        (-33, -7, "été", 1),
        (-33, -7, "été", 2),
        (-33, -7, "\tété", 2),
        (1, -7, "\U0001f3ac", 1),
        (1, -7, "～", 1),
        (1, -7, "   ", 1),
        (None, -7, "lost", 1),
    ],
    "new_user_ratings": [
        (LARGE_ID, LARGE_ID, 3.0),
        (-5, None, 4.0),
        (-6, -7, nan),
        (79, 1, 2.0),
    ],
    "rating_updates": [
        (77, 2, 4.5, 1_000_000_000, NOON),
        (78, 5, 3.5, 880_000_001, NOON),
        (-33, -7, 1.0, -1, NOON),
        (-33, 5, nan, NOON_TS, NOON),
        (79, 500, 2.0, NOON_TS - 86_400, NOON),
        (79, 501, 2.0, NOON_TS - 86_401, NOON),
        (80, 5, 1.0, NOON_TS - 1, NOON),
        (80, 5, 2.0, NOON_TS + 86_400, NOON),
        (80, 5, 3.0, NOON_TS + 86_400, NOON),
        (81, 5, 3.0, NOON_TS + 86_401, NOON),
        (LARGE_ID, 5, 4.0, DST_GAP_TS, DST_GAP_TIME),
        *[(82, 2, 4.0, NOON_TS, NOON)] * 300,
    ],
    "score_requests": [
        (-1, 80, 5, NOON),
        (-2, 81, 5, NOON),
        (-3, LARGE_ID, 5, DST_GAP_TIME),
        (-4, None, None, NOON),
        (-4, None, None, NOON),
        (-5, LARGE_ID, LARGE_ID, NOON),
        (-6, LARGE_ID + 2, LARGE_ID + 2, NOON),
        (-7, 79, -7, NOON),
        *[(LARGE_ID + n, 82, 2, NOON) for n in range(200)],
    ],
    "rating_lines": [
        (-1, "Extra.dat", "   "),
        (-2, "extra.dat", "1::2::3::4::"),
        (-3, "extra.dat", "1:::2::3::4"),
        (-4, "extra.dat", "1::2::3::4 "),
    ],
}
