"""Recurring lines against a plain count over all documents.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

from tests.llm.test_operators import lines_dropped, prose


def dropped_by_counting(texts, least=10, share=0.7):
    """What the tree should drop, from the rules alone; texts differ and have no passages."""
    lines = [(i, n, line.split(" ")) for i, t in enumerate(texts) for n, line in enumerate(t.split("\n")) if len(line.split(" ")) >= 3]
    masked = {(i, n): tuple("<*>" if re.search("[0-9]", w) else w for w in words) for i, n, words in lines}
    leaf = {k: (len(m), m[:3]) for k, m in masked.items()}
    spots, holders, first = (collections.defaultdict(set) for _ in range(3))
    for (i, n), m in masked.items():
        for p, w in enumerate(m):
            spots[leaf[i, n], p, w].add(i)
    templates = {}
    for (i, n), m in masked.items():
        known = sorted((-len(spots[leaf[i, n], p, w]), p, w) for p, w in enumerate(m) if w != "<*>" and len(spots[leaf[i, n], p, w]) >= least)
        numbers = m.count("<*>")
        plain, need = len(m) - numbers, -int(-share * len(m) // 1)
        if plain >= 2 and numbers <= plain and "<*> <*>" not in " ".join(m):
            need = min(need, plain)
        templates[i, n] = [(leaf[i, n], frozenset(known[:c])) for c in range(need, len(known) + 1)]
        templates[i, n].append(texts[i].split("\n")[n])
        for t in templates[i, n]:
            holders[t].add(i)
            first[t].add((i, n))
    gone = [[] for _ in texts]
    for (i, n), found in templates.items():
        recurring = [t for t in found if len(holders[t]) >= least]
        if recurring and min(min(first[t]) for t in recurring) != (i, n):
            gone[i].append(n)
    return gone


def test_a_template_with_two_variable_fields(spark):
    days, months = [prose(i, 1) + "day" for i in range(7)], [prose(i, 1) + "ber" for i in range(50, 62)]
    texts = [
        f"{prose(i, 9)}\nThis notice was posted on {days[i % 7]} in {months[i % 12]} by the site admin team\nPage {i} of 400\n{i} {i * 7} {i + 3}"
        for i in range(400)
    ]
    assert lines_dropped(spark, texts) == [[]] + [[1, 2]] * 399


def test_dropped_lines_equal_a_plain_count(spark):
    chance = random.Random(4)
    words = [prose(i, 1) for i in range(6)]
    openings = ["all rights are", "see page 4 of", "back to the"]

    def line():
        start = chance.choice(openings)
        return " ".join([start, chance.choice(words), "on this site", *chance.choices(words, k=chance.choice([0, 1, 4])), chance.choice(["now", "7"])])

    texts = [f"{prose(i + 70, 9)}\n" + "\n".join(line() for _ in range(3)) for i in range(60)]
    found = lines_dropped(spark, texts)
    assert found == dropped_by_counting(texts) and 0 < sum(map(len, found)) < 180
