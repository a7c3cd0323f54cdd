"""Differences of date ranges against a loop over days."""

import datetime
import random

from branchmart.operators.intervals import uncovered_ranges

START = datetime.date(2025, 1, 1)


def day(n):
    return START + datetime.timedelta(n)


def test_random_ranges(spark):
    pick = random.Random(8)

    def ranges(count):
        return [(pick.choice(["a", "b", None]), start := pick.randint(0, 60), start + pick.randint(-2, 6)) for _ in range(count)]

    wanted, held = ranges(60), ranges(40)
    expected = []
    for key in ("a", "b", None):
        left = {n for k, lo, hi in wanted if k == key for n in range(lo, hi + 1)}
        left -= {n for k, lo, hi in held if k == key for n in range(lo, hi + 1)}
        firsts = sorted(n for n in left if n - 1 not in left)
        lasts = sorted(n for n in left if n + 1 not in left)
        expected += [(key, day(lo), day(hi)) for lo, hi in zip(firsts, lasts)]
    frames = [spark.createDataFrame([(k, day(lo), day(hi)) for k, lo, hi in rows], "key string, date_from date, date_to date")
              for rows in (wanted, held)]
    assert sorted(map(tuple, uncovered_ranges(*frames, ["key"]).collect()), key=str) == sorted(expected, key=str)
    assert uncovered_ranges(frames[0].limit(0), frames[1], ["key"]).count() == 0
