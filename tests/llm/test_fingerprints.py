"""Winnowed fingerprints against a plain version."""

from __future__ import annotations

import itertools
import re

import pytest

from mercato.llm import fingerprints

TEXTS = [None, "", " \n\t", "one", "a b c d", "a b c d e", "no two words here are the same but for one the end",
         "again and again and " * 20, "漢字かな交じり文です。" * 5, "x" * 200, "word " * 3000,
         " ".join(str(i * i % 97) for i in range(2500)), "emoji 😀😀 and\x0bgaps\x0chere, é̀ too " * 4]


def chosen_places(hashes: list[int], size: int = fingerprints.WINDOW_GRAMS) -> list[int]:
    found = []
    for start in range(max(len(hashes) - size, 0) + 1 if hashes else 0):
        window = hashes[start:start + size]
        place = max(i for i, x in enumerate(window) if x == min(window)) + start
        if place not in found[-1:]:
            found.append(place)
    return found


@pytest.fixture(scope="module")
def printed(spark):
    rows = spark.createDataFrame([(i, text, 7) for i, text in enumerate(TEXTS)], "doc_id long, text string, places_kept int")
    return fingerprints.with_fingerprint(rows, "text", "hashes", "steps")


def test_smallest_hash_of_each_window_is_kept_with_its_place(spark, printed):
    size = fingerprints.GRAM_UNITS
    units = [re.findall(fingerprints.UNIT, text or "") for text in TEXTS]
    runs = [(i, at, own[at:at + size]) for i, own in enumerate(units) if own for at in range(max(len(own) - size, 0) + 1)]
    columns = ", ".join(f"run[{k}]" for k in range(size))
    spark.createDataFrame([(i, at, run + [None] * (size - len(run))) for i, at, run in runs],
                          "doc_id long, at int, run array<string>").createOrReplaceTempView("runs_of_words")
    hashes: dict[int, list[int]] = {i: [] for i in range(len(TEXTS))}
    for row in spark.sql(f"SELECT doc_id, xxhash64({columns}) h FROM runs_of_words ORDER BY doc_id, at").collect():
        hashes[row["doc_id"]].append(row["h"])
    for row in printed.collect():
        own = hashes[row["doc_id"]]
        places = list(itertools.accumulate(row["steps"]))
        assert places == chosen_places(own), TEXTS[row["doc_id"]]
        assert row["hashes"] == [own[i] for i in places]


def test_shared_passages_share_a_hash(spark):
    passage = " ".join(f"w{i}" for i in range(fingerprints.GRAM_UNITS + fingerprints.WINDOW_GRAMS - 1))
    rows = spark.createDataFrame([(f"left side {passage} right", f"{'other words ' * 9}{passage}", "")], "a string, b string, c string")
    for name in "abc":
        rows = fingerprints.with_fingerprint(rows, name, f"{name}_hashes", f"{name}_steps")
    found = rows.select(fingerprints.likeness("a_hashes", "b_hashes"), fingerprints.likeness("a_hashes", "a_hashes"),
                        fingerprints.likeness("a_hashes", "c_hashes"), fingerprints.likeness("c_hashes", "c_hashes"),
                        fingerprints.as_text("c_hashes", "c_steps")).first()
    assert 0 < found[0] < 1 and list(found)[1:] == [1.0, 0.0, 1.0, ""]


def test_a_table_without_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.with_fingerprint(nothing, "text", "hashes", "steps").count() == 0
