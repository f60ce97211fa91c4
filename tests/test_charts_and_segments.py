"""Weekly charts and customer segments against plain Python."""

import datetime as dt
import math
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from marquee.sources.tables import SCHEMAS
from marquee.streaming.charts import read_charts, update_charts

MONDAY = dt.datetime(2024, 12, 30)


def _charts(rows, copies, films, k):
    latest = {}
    for row in rows:
        if row[0] not in latest or row[6] > latest[row[0]][6]:
            latest[row[0]] = row
    counts = defaultdict(Counter)
    for _, rented, copy, *_ in latest.values():
        film, store = copies.get(copy, (None, None))
        if film in films:
            monday = rented.date() - dt.timedelta(days=rented.weekday())
            counts[store, monday][film] += 1
    return sorted(
        (store, week, rank, film, n)
        for (store, week), found in counts.items()
        for rank, (film, n) in enumerate(sorted(found.items(), key=lambda f: (-f[1], f[0]))[:k], 1)
    )


def test_charts_follow_late_moved_and_replayed_rentals(spark):
    """Made-up rentals land in any order; some move to another week or to an unknown copy."""
    draw = random.Random(5)
    copies = {c: (c % 7, c % 3) for c in range(30)}
    films = set(range(6))
    inventory = spark.createDataFrame(
        [(c, film, store) for c, (film, store) in copies.items()], "inventory_id long, film_id long, store_id long"
    )
    film = spark.createDataFrame([(f,) for f in films], "film_id long")
    rows = []
    for rental in range(150):
        for version in range(draw.choice([1, 1, 2, 3])):
            rented = MONDAY + dt.timedelta(hours=draw.randrange(24 * 20))
            rows.append((rental, rented, draw.randrange(32), None, None, 1, MONDAY + dt.timedelta(days=version)))
    # One rental alone in its week moves away, so that week's chart must go.
    far = MONDAY + dt.timedelta(days=300)
    rows.insert(0, (999, far, 1, 5, None, 1, MONDAY))
    first, rest = rows[:1], rows[1:] + rows[5:25]
    draw.shuffle(rest)
    rest.append((999, MONDAY, 1, 5, None, 1, MONDAY + dt.timedelta(days=1)))
    batches = [first + rest[:80], rest[80:200], rest[200:]]
    state = tempfile.mkdtemp(prefix="charts-")
    assert read_charts(spark, state).count() == 0
    landed = []
    for number, batch in enumerate(batches):
        landed += batch
        table = spark.createDataFrame(batch, SCHEMAS["rental"])
        for _ in range(2):  # the second run is a replay
            update_charts(table, number, state, inventory, film, 3)
        assert sorted(map(tuple, read_charts(spark, state).collect())) == _charts(landed, copies, films, 3)


def _check_segments(terms, found, segments):
    """The rules that any right grouping keeps, in plain Python."""
    words = defaultdict(set)
    for customer, lexeme in terms:
        words[customer].add(lexeme)
    assert found.keys() == words.keys()
    having = Counter(w for mine in words.values() for w in mine)
    vectors = {}
    for customer, mine in words.items():
        raw = {w: math.log(len(words) / having[w]) for w in mine if having[w] < len(words)}
        length = math.sqrt(sum(x * x for x in raw.values()))
        vectors[customer] = {w: x / length for w, x in raw.items()}
    segment_of = defaultdict(set)
    for customer, vector in vectors.items():
        segment_of[frozenset(vector)].add(found[customer])
    assert all(len(s) == 1 for s in segment_of.values())
    assert set(found.values()) == set(range(1, min(segments, len(segment_of)) + 1))
    centres = defaultdict(Counter)
    sizes = Counter(found.values())
    for customer, vector in vectors.items():
        for w, x in vector.items():
            centres[found[customer]][w] += x / sizes[found[customer]]

    def distance(vector, centre):
        return math.sqrt(sum((vector.get(w, 0) - centre.get(w, 0)) ** 2 for w in vector.keys() | centre.keys()))

    wrong = sum(
        distance(v, centres[found[c]]) - min(distance(v, centres[s]) for s in sizes) > 1e-6 for c, v in vectors.items()
    )
    assert wrong <= 0.01 * len(vectors)
