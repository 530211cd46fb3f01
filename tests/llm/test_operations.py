"""Each operation against a plain version of it, on small rows with odd ones among them.

All texts are made up for these tests, the credentials in them too.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import string

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from mercato.llm import boilerplate, byte_pairs, credentials, jobs, language, mixing, near_copies, nearest, quality, repeats, rules

SCHEMA = "doc_id long, text string, lang string, source string, spans int, words int"
LETTERS = random.Random(3)
VOCABULARY = ["".join(LETTERS.choices("abcdefghij", k=LETTERS.randint(1, 7))) for _ in range(400)]


def sentence(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared = sentence(1, 40)
    near = sentence(2, 200).split()
    changed = [*near[:50], "changed", *near[51:]]
    return [None, "", "   \n\t", "one", "A b", f"{sentence(3, 30)} {shared}", f"{shared}\n{sentence(4, 30)}",
            "the  same\x0bthe same " * 30, " ".join(near), " ".join(changed), " ".join(near), "Ünï çode gap 漢字 " * 9,
            f"{sentence(5, 60)} {shared} {sentence(6, 3000)}", "!!! ### 123", sentence(7, 25) + " " + sentence(7, 25)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    jobs.prepare(spark)
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    jobs.prepare(spark)
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_a_plain_search(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = words(text)
        gone = set()
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    found = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 200


def test_lines_of_many_pages_are_removed(spark):
    rows = [(i, "a", f"menu \nown {i}\nmenu") for i in range(30)] + [(90 + i, None, "menu\nx") for i in range(3)]
    rows += [(100, "a", "menu"), (101, "a", None), (102, "a", "")]
    pages = spark.createDataFrame(rows, "page_id long, site string, text string")
    found = {r.page_id: (r.text, r.n_removed) for r in boilerplate.remove_boilerplate(pages).collect()}
    assert found[3] == ("own 3", 2)
    assert found[90] == ("menu\nx", 0)   # a small site
    assert found[100] == ("menu", 0)     # nothing would be left
    assert found[101] == (None, 0) and found[102] == ("", 0) and len(found) == len(rows)


def test_small_sites_lose_shared_lines_too(spark):
    rows = [(100 * size + i, f"s{size}", f"menu\nown {i}") for size in (2, 5, 20) for i in range(size)]
    pages = spark.createDataFrame(rows, "page_id long, site string, text string")
    for row in boilerplate.remove_boilerplate(pages).collect():
        own = f"own {row.page_id % 100}"
        assert (row.text, row.n_removed) == ((f"menu\n{own}", 0) if row.site == "s2" else (own, 1))


def test_lines_of_few_documents_in_a_hundred_are_removed(spark):
    rows = [(i, f"own {i}" + "\nnotice" * (i < 12) + "\nrare" * (i < 4), "en", "a", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_boilerplate_lines(spark, docs, "").collect()}
    assert found == {i: f"own {i}" + "\nrare" * (i < 4) for i in range(400)}


def test_sources_come_near_their_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 9)), ("big", "small", None)[min(i % 8, 2)]) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9999, None, "big")], "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    assert len(found) == 4001 and (found.taken <= 2 * found["size"]).all()
    assert found.drop_duplicates("source_size").target.sum() == pytest.approx(1.5 * found["size"].sum())
    for _, own in found.groupby("source_size"):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], abs=10)
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))


def test_rule_counts_match_a_plain_version(docs, texts):
    for row in rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        own = words(text)
        places = {}
        for at in range(len(own) - 2):
            places.setdefault(tuple(own[at:at + 3]), []).append(at)
        repeated = {at + k for starts in places.values() if len(starts) > 1 for at in starts for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_tokens_equal_those_of_another_encoder_and_decode_back(docs, texts):
    lines = jobs.vocabulary_lines()
    ranks = byte_pairs.read_ranks(lines)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, lines), lines).collect():
        assert row.token_ids == other.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    # Edits and appends give what encoding the new string from its start gives.
    vocabulary = byte_pairs.Vocabulary(ranks)
    prefixes = byte_pairs.PrefixEncoding(vocabulary, b"understandable")
    prefixes.replace(5, 10, b"neath")
    prefixes.append(b"s")
    assert prefixes.data == b"underneathables"[:10] + b"ables"
    assert prefixes.tokens() == byte_pairs.PrefixEncoding(vocabulary, prefixes.data).tokens()


def test_credentials_and_random_strings():
    key, token = "AKIA" + "ABCD1234" * 2, "f3a9c1d4e5b60718293a4b5c"
    found = credentials.find_secrets(f"é {key} password: '{token}' api-key=abcdefg secret=abc")
    assert [kind for kind, *_ in found if kind in credentials.BASE_KINDS] == ["access", "assign", "hex"]
    assert ("access", 2, 22) in found
    odd = "Zx8Qw3Lk9Vb2Nm7Rt5Yp1"
    assert [kind for kind, *_ in credentials.find_secrets(odd)] == ["random_base64"]
    assert credentials.find_secrets(odd, re.compile("^Zx8")) == []
    for text in ("", "x" * 500, "ordinary words only"):
        assert credentials.find_secrets(text) == []


@pytest.mark.parametrize("signs", [
    "0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits])
def test_random_strings_of_each_class_are_found(signs):
    """The strings are drawn at random for this test."""
    draw = random.Random(11)
    for length, missed in ((20, 0.05), (24, 0.03), (32, 0.01)):
        tokens = ["".join(draw.choices(signs, k=length)) for _ in range(1000)]
        found = sum(any(kind.startswith("random") for kind, *_ in credentials.find_secrets(f"see {token}.")) for token in tokens)
        assert found >= 1000 * (1 - missed)


def test_only_whole_harmless_forms_are_allowed():
    """The keys are made up for this test."""
    allowed = re.compile("|".join(f"(?:{pattern})" for pattern in credentials.ALLOWED))
    for sign in "+/-_":
        assert credentials.find_secrets(f"{sign}x8Qw3Lk9Vb2Nm7Rt5Yp1Zc6Hd4Jf0Gs", allowed)
    for text in ("/usr/lib/python3/dist-packages/numpy", "https://example.com/2023/05/how-to-build-things-fast",
                 "-" * 30 + "12", "figure_12_of_the_long_report", "550e8400-e29b-41d4-a716-446655440000"):
        assert credentials.find_secrets(text, allowed) == []


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-50, 50, (500, 8)).astype(float)
    rows[100:300] = rows[100]
    data = [(i, row.tolist()) for i, row in enumerate(rows)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = nearest.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).toPandas().sort_values(["query_id", "rank"])
    for query, own in found.groupby("query_id"):
        scores = rows @ rows[query]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != query][:5]
        assert own.vec_id.tolist() == order and own.score.tolist() == scores[order].tolist()
    assert found.query_id.nunique() == 10


def test_trees_of_small_pages_match_brute_force(monkeypatch):
    monkeypatch.setattr(nearest, "PAGE", 8)
    rng = np.random.default_rng(2)
    rows = (rng.integers(-50, 50, (20, 6))[rng.integers(0, 20, 3000)] * 9 + rng.integers(-5, 5, (3000, 6))).astype(float)
    rows[500:1500] = rows[500]
    ids = rng.permutation(3000)
    tree = nearest.Tree(ids, rows)
    for i in range(0, 3000, 37):
        scores = rows @ rows[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        assert tree.best(ids[i], rows[i], 5) == [(scores[j], -ids[j]) for j in order]


def test_vectors_with_odd_numbers_are_no_neighbours(spark, scratch):
    good = [(i, [float(i), 1.0]) for i in range(8)]
    odd = [(50, [float("nan"), 1.0]), (51, [float("inf"), 1.0]), (52, [float("-inf"), 1.0]), (53, [None, 1.0]), (100, [float("inf"), 1.0])]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.similar_vectors(spark, scratch).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, i, 65536) for i in range(1, 6)]


def groups_of_copies(texts: list[str | None]) -> dict[int, tuple[int, int, bool]]:
    """Set size, group and verdict of each text, from comparing all pairs."""
    sets = []
    for text in texts:
        own = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append(set(zip(own, own[1:])) if len(own) > 1 else {tuple(own)} - {()})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_near_copies_match_all_pairs(docs, texts):
    found = near_copies.group_near_copies(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_of_copies(texts)


def test_copies_just_around_the_limit_match_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 3000)  # many blocks for each bucket
    base, variants = sentence(8, 150).split(), []
    for seed in range(120):
        changes = random.Random(seed)
        own = list(base)
        for place in changes.sample(range(150), changes.randint(4, 8)):
            own[place] = f"w{changes.random()}"
        variants.append(" ".join(own))
    rows = [(i, text, None, None, 1, 2) for i, text in enumerate(variants)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    expected = groups_of_copies(variants)
    assert 2 < sum(kept for _, _, kept in expected.values()) < 118
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_held_out_language_and_quality(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    langs = jobs.document_languages(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (langs.lang_pred == langs.lang).mean() > 0.95
    scored = jobs.document_quality(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert scored.score[scored.quality == 1].mean() > 0.5 + scored.score[scored.quality == 0].mean()


def test_models_accept_odd_and_missing_rows(docs, nothing, texts):
    found = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (0, 1, 2, 13)) and found[5].lang_pred == "en"
    assert language.identify(docs, language.learn(nothing)).where("accepted").count() == 0
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) quality")
    for model in (quality.learn(docs, labels), quality.learn(docs, labels.where("false"))):
        assert quality.score(docs, model).where("score BETWEEN 0 AND 1").count() == len(texts)


def test_empty_tables(nothing):
    lines = jobs.vocabulary_lines()
    for found in (repeats.remove_repeats(nothing), mixing.mix(nothing), rules.judge(nothing), byte_pairs.encode(nothing, lines),
                  credentials.scan(nothing), near_copies.group_near_copies(nothing)):
        assert found.count() == 0
