"""Misspelt course names against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from rollcall.operators.misspellings import name_corrections


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(names: list[str]) -> set[tuple]:
    count = Counter(name for name in names if name and len(name) >= 8)
    numbers = {name: re.findall(r"\b(\d+|[ivx]+)\b", name) for name in count}
    out = set()
    for name in count:
        near = [(-count[other], distance(name, other), other) for other in count
                if (-count[other], other) < (-count[name], name) and numbers[other] == numbers[name] and distance(name, other) <= 2]
        if near:
            times, edits, other = min(near)
            out.add((name, count[name], other, -times, edits))
    return out


def corrections(spark, names: list[str | None]) -> set[tuple]:
    rows = name_corrections(spark.createDataFrame(list(enumerate(names)), "id long, name string")).collect()
    assert len(rows) == len(set(rows))
    return {tuple(row) for row in rows}


def test_misspellings_are_corrected_but_numbers_and_short_names_stay(spark):
    names = ["Graph Theory", " graph  theory", "Grph Theory", "Graph Theroy", "Ethics of War I", "Ethics of War II", "Algebra 1", "Algebra 2",
             "Law", "Lab", "", None, "Ψηφιακή Λογική", "Ψηφιακη Λογική"]
    assert corrections(spark, names) == {("grph theory", 1, "graph theory", 2, 1), ("graph theroy", 1, "graph theory", 2, 2),
                                         ("ψηφιακη λογική", 1, "ψηφιακή λογική", 1, 1)}
    assert corrections(spark, [None]) == set()


def test_corrections_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(5)
    names = []
    for _ in range(60):  # few letters, so that many names are close and hold the same pairs again and again
        name = "".join(pick.choice("ab") for _ in range(pick.randint(7, 12)))
        names += [name] * pick.randint(1, 3)
        for _ in range(2):
            at = pick.randrange(len(name))
            name = name[:at] + pick.choice(["", "c", "ab"]) + name[at + 1:]
            names.append(name)
    names += ["aaaaaaaaa", "aaaaaaaaaaa", "cdcdcdcd", "cdcdcd 1", "cdcdcdc 1"]
    want = expected(names)
    assert corrections(spark, names) == want and len(want) > 20
