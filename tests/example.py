"""A synthetic dataset that is small enough to verify by hand.

Item 50 has no neighbour and no title, item 99 is missing from the log, and one title is not valid UTF-8.
"""

RATINGS = [
    (1, 10, 5),
    (1, 20, 3),
    (2, 10, 4),
    (2, 20, 2),
    (2, 30, 1),
    (3, 20, 4),
    (3, 40, 2),
    (4, 50, 3),
]
RATING_LINES = [f"{user},{item},{rating}" for user, item, rating in RATINGS]
LOG_LINES = [f"{user}\t{item}\t{rating}\t0" for user, item, rating in RATINGS]
HISTORY_LINES = ["10\t5", "99\t4"]
TITLE_LINES = [
    b"10|Alpha, The|x",
    b"20|Caf\xe9|x",
    b'30|"Gamma" Rays|x',
    b"40|Delta's Day|x",
]

ITEMS = [10, 20, 30, 40, 50]
MATRIX = [
    [2, 2, 1, 0, 0],
    [2, 3, 1, 1, 0],
    [1, 1, 1, 0, 0],
    [0, 1, 0, 1, 0],
    [0, 0, 0, 0, 1],
]
TOTALS = {10: 5, 20: 7, 30: 3, 40: 2, 50: 1}
COUNTS = [
    (row, column, n)
    for row, cells in zip(ITEMS, MATRIX)
    for column, n in zip(ITEMS, cells)
    if n
]
WEIGHTS = [(row, column, n / TOTALS[column]) for row, column, n in COUNTS]

TOP_TITLES = [
    (1, 30, 5 / 3, '"Gamma" Rays'),
    (2, 20, 10 / 7, "Caf�"),
    (3, 40, 0, "Delta's Day"),
    (4, 50, 0, ""),
]
SCORES = [
    *((1, 10, 20 / 7), (1, 20, 23 / 7), (1, 30, 10 / 7), (1, 40, 3 / 7)),
    *((2, 10, 263 / 105), (2, 20, 293 / 105), (2, 30, 149 / 105), (2, 40, 2 / 7)),
    *((3, 10, 8 / 7), (3, 20, 19 / 7), (3, 30, 4 / 7), (3, 40, 11 / 7)),
    (4, 50, 3),
]
