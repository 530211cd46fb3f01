"""Quality rules: simple counts, and how far a text's make-up is from its language's.

For each document the shares of character classes form one histogram, and those of common
words another, with a bin for each word.  Their Jensen-Shannon distance to the mean histograms
of each language tells prose from tables, shouting, markup and lists.  A text passes if it is
near to any of the languages.  Short texts are judged by the counts alone, and texts in a
language without a word list by the counts and the character classes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.text import WORD

MIN_WORDS = 50
MAX_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.2
# Frequent words of each language, in lower case.
COMMON_WORDS = {
    "de": ("der", "die", "das", "und", "ist", "in", "zu", "den", "von", "mit", "ein", "eine", "nicht", "auf", "für", "des", "im", "dem"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "as", "with", "be", "by", "this"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no", "una", "es"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "pas", "avec"),
}
# Capitals, digits, signs of markup and other punctuation; what is left are small letters.
# Letters beyond Latin ones, from Greek on.
_OTHER_SCRIPT = r"[\u0370-\u1DFF\u2E80-\uA7FF\uAC00-\uD7FF]"
_CLASSES = (r"\p{Lu}", r"\p{N}", r"[#*$%&|<>=_{}\\^~+@]", r"[!?.,;:'\"()\[\]/-]")


def _packed_windows(prints: Column, bits: Column, size: int = 3) -> Column:
    """Every window of ``size`` words as one number, sorted, so that equal windows are neighbours.

    The number ends with the window's place, which takes ``bits`` bits; the rest is its hash.
    """
    last = F.size(prints) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def packed(i: Column) -> Column:
        whole = F.xxhash64(*[F.get(prints, i + k) for k in range(size)])
        high = F.call_function("shiftleft", F.call_function("shiftright", whole, bits), bits)
        return high.bitwiseOR(i.cast("long"))

    return F.sort_array(F.transform(places, packed))


def _histogram(counts: Sequence[Column], total: Column) -> list[Column]:
    """Shares of the counts, and last of what they leave."""
    shares = [F.coalesce(F.try_divide(count, total), F.lit(0.0)) for count in counts]
    return [*shares, F.greatest(F.lit(0.0), 1 - reduce(lambda a, b: a + b, shares))]


def _js_distance(shares: Sequence[Column], reference: Sequence[float]) -> Column:
    """Square root of the Jensen-Shannon divergence in bits: 0 for equal, 1 for disjoint histograms."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = [part(p, F.lit(float(q))) + part(F.lit(float(q)), p) for p, q in zip(shares, reference)]
    return F.sqrt(F.greatest(reduce(lambda a, b: a + b, terms) / 2, F.lit(0.0)))


def _word_distance(words: Column, total: Column, reference: Mapping[str, float]) -> Column:
    """The same distance for ``words`` (array of ``word`` and ``n``), with a bin for each word and one for all others.

    A text of few words is away from its language by chance alone.  What chance adds to the
    divergence on average, about an eighth of the bins for each word of the text, is taken off.
    A word that the text lacks adds half its share in the reference.  So only the text's own
    words are compared, and the rest is what the shares leave of 1.
    """
    shares = F.create_map(*[F.lit(x) for pair in reference.items() for x in pair])

    def gain(p: Column, q: Column) -> Column:
        """What a bin adds beyond half of ``q``, doubled."""
        with_q = F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) + with_q - q).otherwise(0.0)

    own = F.filter(words, lambda x: F.map_contains_key(shares, x["word"]))
    known = F.aggregate(own, F.lit(0).cast("long"), lambda n, x: n + x["n"]) / total
    found = F.aggregate(own, F.lit(0.0), lambda sum, x: sum + gain(x["n"] / total, F.element_at(shares, x["word"])))
    rest = gain(1 - known, F.lit(max(0.0, 1 - sum(reference.values()))))
    chance = len(reference) / (8 * math.log(2) * total)
    return F.sqrt(F.greatest((1 + found + rest) / 2 - chance, F.lit(0.0)))


def measure(docs: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """Counts of every document that the rules and the histograms are made of; NULL is an empty text."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    found = found.withColumns({
        "prints": F.transform("words", lambda word: F.xxhash64(word)),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != ""),
        "bits": F.length(F.bin(F.size("words")))})
    found = found.withColumn("sorted", _packed_windows(F.col("prints"), F.col("bits")))

    def same(a: Column, b: Column) -> Column:
        high = [F.call_function("shiftright", x, F.col("bits")) for x in (a, b)]
        return F.coalesce(high[0] == high[1], F.lit(False))

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    repeated = F.filter("sorted", lambda x, j: same(x, F.get("sorted", j - 1)) | same(x, F.get("sorted", j + 1)))
    places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
    covered = F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda done, p: F.struct((done["n"] + p + 3 - F.greatest(p, done["end"])).alias("n"),
                                                   (p + 3).alias("end")), lambda done: done["n"])
    listed = sorted({word for words in common_words.values() for word in words})
    common = F.filter("words", lambda word: word.isin(*listed))
    counts = F.transform(F.array_distinct("common"), lambda word: F.struct(
        word.alias("word"), (F.size("common") - F.size(F.array_remove("common", word))).cast("long").alias("n")))
    classes = {f"class_{i}": F.regexp_count("text", F.lit(pattern)) for i, pattern in enumerate(_CLASSES)}
    visible = reduce(lambda rest, gap: F.replace(rest, F.lit(gap), F.lit("")), " \t\n\x0b\x0c\r", F.col("text"))
    return found.withColumn("common", common).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(visible).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), counts.alias("common"),
        F.regexp_count("text", F.lit(_OTHER_SCRIPT)).alias("other_script"), *[x.alias(name) for name, x in classes.items()])


def judge(docs: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS, min_words: int = MIN_WORDS,
          max_distance: float = MAX_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """The counts of every document with ``base_failed``, ``distance``, ``word_distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in repeated
    windows of three.  The distances are the smallest ones to a language's reference, which is
    the sum over all documents of that ``lang``; they are NULL for failed texts.  There is no
    ``word_distance`` where ``lang`` is NULL or has no word list, nor for texts of mostly other than
    Latin letters.  If no document has a known language, every text that isn't failed is kept.
    """
    measured = measure(docs, common_words).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).checkpoint()
    names = [f"class_{i}" for i in range(len(_CLASSES))]
    known = measured.where(~F.col("base_failed") & F.col("lang").isin(*common_words))
    # At most one row for each key of common_words, and for each of its words.
    letters = known.groupBy("lang").agg(*[F.sum(x).alias(x) for x in (*names, "word_chars", "n_words")]).orderBy("lang").collect()
    used = known.select("lang", F.inline("common")).groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()

    distances, word_distances = [], []
    for row in letters:
        shares = [row[x] / max(row["word_chars"], 1) for x in names]
        distances.append(_js_distance(_histogram([F.col(x) for x in names], F.col("word_chars")), [*shares, 1 - sum(shares)]))
        words = {x["word"]: x["n"] / row["n_words"] for x in used if x["lang"] == row["lang"] and x["word"] in common_words[row["lang"]]}
        word_distances.append(_word_distance(F.col("common"), F.col("n_words"), words) if words else F.lit(0.0))

    def nearest(found: list[Column]) -> Column:
        return F.array_min(F.array(*found)) if found else F.lit(0.0)

    by_words = F.coalesce(F.col("lang").isin(*common_words), F.lit(False)) & (2 * F.col("other_script") < F.col("word_chars"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), nearest(distances)).alias("distance"),
        F.when(~F.col("base_failed") & by_words, nearest(word_distances)).alias("word_distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
        & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True)))
