"""Example dataset of four users over a few days, small enough to verify results by hand."""

from datetime import date

from tests.support.tables import feed_row, message_row

RUN_DATE = date(2024, 1, 3)
DAY = date(2024, 1, 2)
DAY_BEFORE = date(2024, 1, 1)

USERS = {
    1: {"gender": 0, "age": 20, "os": "iOS"},
    2: {"gender": 1, "age": 20, "os": "Android"},
    3: {"gender": 1, "age": 30, "os": "Android"},
    4: {"gender": 1, "age": 30, "os": "iOS"},
}

FEED = [
    feed_row(user, time, action, post_id=post, **USERS[user])
    for user, time, action, post in [
        (1, "2024-01-01 10:00", "view", 10),
        (1, "2024-01-01 10:01", "like", 10),
        (2, "2024-01-01 11:00", "view", 10),
        (1, "2024-01-02 00:00", "view", 10),
        (1, "2024-01-02 09:00", "view", 11),
        (1, "2024-01-02 09:01", "like", 11),
        (2, "2024-01-02 12:00", "view", 12),
        (4, "2024-01-02 23:59:59.999999", "view", 10),
        (2, "2024-01-03 00:00", "like", 12),
    ]
]

MESSAGES = [
    message_row(sender, receiver, time, **USERS[sender])
    for sender, receiver, time in [
        (4, 1, "2023-12-20 08:00"),
        (1, 2, "2024-01-01 08:00"),
        (1, 2, "2024-01-02 08:00"),
        (1, 2, "2024-01-02 08:00"),
        (1, 3, "2024-01-02 09:00"),
        (3, 1, "2024-01-02 10:00"),
    ]
]
