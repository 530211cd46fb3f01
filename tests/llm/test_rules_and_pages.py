"""Quality verdicts, page text, long chains of copies and blocks of short texts, against plain versions."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from mercato.llm import boilerplate, jobs, near_copies, rules, text

DRAW = random.Random(11)


def prose(lang: str, count: int, common: float = 0.45) -> str:
    rare = ["lomira", "Tavene", "sodal", "perrin,", "calumo", "vestra."]
    return " ".join(DRAW.choice(rules.COMMON_WORDS[lang] if DRAW.random() < common else rare) for _ in range(count))


def other(letters: str) -> str:
    return " ".join("".join(DRAW.choices(letters, k=6)) for _ in range(70))


def divergence(p: dict, q: dict) -> float:
    bins = p.keys() | q.keys()
    return sum(x * math.log2(2 * x / (p.get(b, 0) + q.get(b, 0))) for one in (p, q) for b in bins if (x := one.get(b, 0)) > 0) / 2


@pytest.fixture(scope="module")
def judged(spark):
    jobs.prepare(spark)
    rows = [(prose(lang, 60 + 9 * i), lang) for lang in ("en", "de") for i in range(30)]
    rows += [(prose("en", 200, 0.0), "en"), (prose("en", 300, 0.02).upper(), "en"), ("the " * 100, "en"), (prose("en", 40), "en"),
             (other("абвгдежз"), "ru"), (other("абвгдежз"), "en"),
             (" ".join(chr(0x4E00 + DRAW.randint(0, 999)) * 3 for _ in range(60)), None), (None, "en"), ("", None),
             (other("abcçdeğı"), "tr")]
    docs = spark.createDataFrame([(i, *row, 5) for i, row in enumerate(rows)], "doc_id long, text string, lang string, common int")
    return rows, {row["doc_id"]: row for row in rules.judge(docs.repartition(3)).collect()}


def test_word_distance_equals_a_plain_version(judged):
    rows, found = judged
    total = {lang: Counter() for lang in ("de", "en")}
    size = Counter()
    words = [(body or "").split() for body, _ in rows]
    for i, (_, lang) in enumerate(rows):
        if lang in total and not found[i]["base_failed"]:
            total[lang].update(w for w in words[i] if w in rules.COMMON_WORDS[lang])
            size[lang] += len(words[i])
    for i, (_, lang) in enumerate(rows):
        if lang not in total or found[i]["base_failed"] or found[i]["word_distance"] is None:
            continue
        distances = []
        for name, counts in total.items():
            q = {w: n / size[name] for w, n in counts.items()}
            p = {w: n / len(words[i]) for w, n in Counter(words[i]).items() if w in q}
            q[""], p[""] = 1 - sum(q.values()), 1 - sum(p.values())
            chance = (len(q) - 1) / (8 * math.log(2) * len(words[i]))
            distances.append(math.sqrt(max(0.0, divergence(p, q) - chance)))
        assert found[i]["word_distance"] == pytest.approx(min(distances), abs=1e-9)


def test_prose_of_any_language_is_kept(judged):
    _, found = judged
    assert all(found[i]["kept"] for i in range(60))
    assert [found[i]["kept"] for i in range(60, 70)] == [False, False, False, False, True, True, True, False, False, True]
    assert found[64]["word_distance"] is None and found[62]["base_failed"] and found[67]["n_words"] == 0


def test_page_text_matches_a_plain_version(spark, tmp_path):
    pages = [(i, f"https://{'Big' if i % 5 else 'small'}.org/{i}",
              f"<html><script>var x = '<p>';</script><body><nav>Home &amp; more</nav><p>own {i} &lt;b&gt; caf&eacute; &#8364;</p>"
              f"<!-- gone --><div>&copy; all</div></body></html>", "x") for i in range(60)]
    pages += [(90, None, "<p>no site</p>", "x"), (91, "http://small.org", None, "x"), (92, "http://small.org", "", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row["page_id"]: row for row in jobs.page_text(spark, str(tmp_path)).collect()}
    assert len(found) == len(pages)
    for i in range(60):
        assert [line for line in found[i]["text"].split("\n") if line] == [html.unescape(f"own {i} &lt;b&gt; caf&eacute; &#8364;")]
        assert found[i]["n_removed"] == 2 and found[i]["site"] == ("big.org" if i % 5 else "small.org")
    assert re.sub(r"\s", "", found[90]["text"]) == "nosite" and found[91]["text"] is None


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.page_text(spark, str(tmp_path)).count() == 0


def test_long_chains_of_copies_take_few_steps(spark, monkeypatch):
    jobs.prepare(spark)
    written = []
    monkeypatch.setattr(near_copies, "stored", lambda rows, store=near_copies.stored: written.append(1) or store(rows))
    chain = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 4000), (7, 7)], "a long, b long")
    found = {row["doc_id"]: row["component"] for row in near_copies.components(chain).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 4000: 4000, 5000: 4000}
    assert len(written) < 20


def test_blocks_of_short_texts_have_few_rows():
    column = pa.array(["a"] * 10_000 + [None, "b" * 2_000_000, ""])
    blocks = list(text.text_blocks(column))
    assert max(map(len, blocks)) == 1000 and sum(map(len, blocks)) == len(column)
    assert b"".join(block.data.tobytes() for block in blocks) == b"a" * 10_000 + b"b" * 2_000_000
