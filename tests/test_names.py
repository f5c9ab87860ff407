"""Near names against comparing every pair."""

import random
import re

from stockledger.operators.names import near_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finds_every_pair_that_all_comparisons_find(spark):
    # Made-up names: random short and long ones, and copies with typing errors.
    rng = random.Random(4)
    names = ["".join(rng.choice("aab é1𝒳") for _ in range(rng.randint(0, 12))) for _ in range(150)]
    for _ in range(150):
        name = list(rng.choice(["meadow kush softgels 30 x 10 mg", "fjörd drift dried flower 28 g", "umber wave", *names]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z", "7"])
        names.append("".join(name))
    left, right = names[::2] + [None], names[1::2] + [None, names[1]]
    for edits in (1, 2):
        found = near_names(*(spark.createDataFrame([(n,) for n in side], "name string") for side in (left, right)), edits)
        digits = lambda name: re.sub("[^0-9]", "", name)
        expected = {(a, b, distance(a, b)) for a in left for b in right if a is not None and b is not None and digits(a) == digits(b)}
        assert sorted(map(tuple, found.collect())) == sorted(pair for pair in expected if pair[2] <= edits)
