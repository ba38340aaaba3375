"""Quality rules with thresholds that follow each language and source.

All of it is DataFrame functions.  Every document gets a few statistics; quantile
sketches of them are built per language and source, and merged per language.  The
fewer documents a source has, the more its limits lean on those of its language.
A document goes when a statistic lies far outside what is usual for its kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import stored

MIN_WORDS = 50
#: Highest percentage of words in repeated three-word windows.
MAX_REPEATED = 50
#: Documents from which on a language and source has thresholds entirely of its own.
OWN_SKETCH = 300
#: A threshold lies this many interquartile ranges beyond the quartile.
REACH = 3.0
#: Statistics under rule, the least range each counts with, and whether low values fail too.
RULES = {"symbol_share": (0.01, False), "duplicate_line_share": (0.2, False), "repeated_share": (0.1, False), "word_length": (1.0, True)}

_BREAKS = r"[\x20\x09-\x0D]+"
_PLACE = (1 << 24) - 1


def _packed_window(place: Column) -> Column:
    """The hash of three words with their place in its lowest bits."""
    words = [F.get("__words", place + k) for k in range(3)]
    return F.xxhash64(*words).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _is_same_window(a: Column, b: Column) -> Column:
    """Whether two packed windows have equal hashes and equal words."""
    i, j = (x.bitwiseAND(F.lit(_PLACE)).cast("int") for x in (a, b))
    same = F.shiftright(a, 24) == F.shiftright(b, 24)
    for k in range(3):
        same = same & (F.get("__words", i + k) == F.get("__words", j + k))
    return F.coalesce(same, F.lit(False))


def text_statistics(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without text, with counts of the whole text.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words in three-word
    windows found more than once) and n_lines (lines with a word).
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    kept = [F.col(c) for c in docs.columns if c != "text" and c not in counts]
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _BREAKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(*kept, text.alias("__text"), words.alias("__words"), lines.alias("__lines"))
    # One number per window, hash above place, so that equal windows sort side by side.
    places = F.when(F.size("__words") > 2, F.sequence(F.lit(0), F.size("__words") - 3)).otherwise(F.array().cast("array<int>"))
    step = step.withColumn("__windows", F.sort_array(F.transform(places, _packed_window)))
    again = F.filter("__windows", lambda x, k: _is_same_window(x, F.get("__windows", k + 1)) | _is_same_window(x, F.get("__windows", k - 1)))
    step = step.withColumn("__again", F.transform(again, lambda x: x.bitwiseAND(F.lit(_PLACE))))
    return step.select(
        *kept,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("__text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(F.transform("__again", lambda x: F.array(x, x + 1, x + 2))))).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
    )


def _limits(kinds: DataFrame) -> DataFrame:
    """low_ and high_ limits of each statistic for every language and source."""

    def ends(sketch: str, least: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        return low - reach, high + reach

    # The error of a quantile shrinks with the root of the number of documents.
    trust = F.least(F.lit(1.0), F.sqrt(F.col("documents") / OWN_SKETCH))
    named = {}
    for name, (least, both) in RULES.items():
        low, high = (trust * own + (1 - trust) * common for own, common in zip(ends(name, least), ends(f"all_{name}", least)))
        named[f"high_{name}"] = high
        if both:
            named[f"low_{name}"] = low
    return kinds.select("lang", "source", *[c.alias(n) for n, c in named.items()])


def apply_rules(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs` (with lang and source) without text, with statistics and verdicts.

    base_failed: fewer than 50 words, or over half of them in repeated windows.
    kept: not base_failed, and every statistic within the limits of the document's
    language and source; a null language or source is a kind of its own.  Null and
    empty texts have no words and fail.  Repeated rows count each time.  Columns
    of `docs` with the name of a statistic or verdict are replaced.
    """
    verdicts = ["base_failed", "kept"]
    names = [c for c in docs.columns if c not in verdicts]
    counted = text_statistics(docs.select(*names))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "text-statistics")

    words = F.greatest("n_words", F.lit(1))
    shares = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }
    sound = counted.where(~F.col("base_failed")).select("lang", "source", *[c.alias(n) for n, c in shares.items()])
    kinds = sound.groupBy("lang", "source").agg(F.count("*").alias("documents"), *[F.kll_sketch_agg_double(n).alias(n) for n in RULES])
    languages = kinds.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(f"all_{n}") for n in RULES])
    limits = _limits(kinds.alias("k").join(languages.alias("l"), F.col("k.lang").eqNullSafe(F.col("l.lang"))).select("k.*", *[f"l.all_{n}" for n in RULES]))

    inside = F.lit(True)
    for name, (_, both) in RULES.items():
        inside = inside & (shares[name] <= F.col(f"high_{name}"))
        if both:
            inside = inside & (shares[name] >= F.col(f"low_{name}"))
    same = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    judged = counted.alias("d").join(limits.alias("t"), same, "left")
    return judged.select("d.*", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
