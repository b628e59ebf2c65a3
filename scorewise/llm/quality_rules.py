"""Quality rules for texts, as a table of thresholds that becomes one projection.

Every rule bounds the ratio of two counts of a text. The counts are Spark expressions over the text, its
words and its lines, so that no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SPACES = " \t\n\x0b\f\r"
#: Words of a window; window_hashes() doubles the length three times.
WINDOW = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on by from at this are be or an "
    "der die das und ist von zu den mit ein eine auf für nicht sich im dem des "
    "le la les de des et est un une que dans pour du en au sur ne pas "
    "el los las y se por con una del no su para es como más lo"
).split()


class Rule(NamedTuple):
    """A text passes if least <= of / per <= most. It also passes if per is 0 or the text has fewer than from_words words."""

    name: str
    of: str
    per: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


#: Bounds under which prose of the languages above passes. The names in of and per are columns of text_counts().
RULES = (
    Rule("word length", "word_chars", "n_words", 3, 10),
    Rule("symbols per word", "n_symbols", "n_words", most=0.1),
    Rule("stop words", "n_stop_words", "n_words", least=0.02, from_words=50),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("lines that start with a bullet", "n_bullet_lines", "n_lines", most=0.9),
    Rule("lines that end with an ellipsis", "n_ellipsis_lines", "n_lines", most=0.3),
)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once, however often use refers to it and wherever a filter on the result is pushed."""
    return F.transform(F.array(value), use)[0]


def _neighbours_joined(size: int, hashes: Column) -> Column:
    return F.zip_with(hashes, F.slice(hashes, size + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def window_hashes(words: Column) -> Column:
    """A hash for each run of WINDOW neighbouring words, in order."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for size in (1, 2, 4):  # two neighbouring runs of size words make one of twice as many
        join = partial(_neighbours_joined, size)
        hashes = computed_once(hashes, lambda h: join(h))
    # What is longer than that runs over the end.
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in runs of WINDOW words which occur twice or more."""
    def covered(places: Column) -> Column:
        # Each run adds the words up to the next repeated one, and the last adds all of its own.
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(runs: Column) -> Column:
        same = lambda x, i: F.coalesce(x["w"] == F.get(runs, i - 1)["w"], F.lit(False)) | F.coalesce(x["w"] == F.get(runs, i + 1)["w"], F.lit(False))
        return computed_once(F.sort_array(F.transform(F.filter(runs, same), lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(computed_once(runs, repeated))

    return computed_once(window_hashes(words), count)


def text_counts(text: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """A struct of what the rules refer to, all long and 0 for a null or empty text.

    Words are runs of characters other than ASCII white space, and lines are cut at line feeds. n_words, word_chars
    (characters in words), n_symbols (any of #*$%&|<>), n_stop_words, n_lines (with a word), n_dup_lines (equal to
    an earlier one), n_bullet_lines, n_ellipsis_lines and n_repeat_words (words in windows of 8 words that occur twice or more
    in the text; windows are compared by 64-bit hashes).
    """
    stop = sorted({*stop_words, *(w.capitalize() for w in stop_words)})
    some = lambda column, test: F.size(F.filter(column, test))

    def counts(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": some(words, lambda w: w.isin(stop)),
            "n_bullet_lines": some(lines, lambda x: F.ltrim(x).substr(1, 1).isin("-", "*", "•", "·")),
            "n_ellipsis_lines": some(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in values.items()))

    def parts(text: Column) -> Column:
        trimmed = F.btrim(text, F.lit(SPACES))
        return F.struct(text.alias("text"),
                        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+")).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))

    return computed_once(computed_once(F.coalesce(text.cast("string"), F.lit("")), parts), counts)


def broken_rules(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a text with these counts breaks, in the order of the table."""
    def name(rule: Rule) -> Column:
        ratio = F.try_divide(counts[rule.of].cast("double"), counts[rule.per])
        broken = (counts["n_words"] >= rule.from_words) & ~ratio.between(rule.least, rule.most)
        return F.when(broken, F.lit(rule.name))
    return F.array_compact(F.array(*map(name, rules)))


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES,
                  stop_words: list[str] = STOP_WORDS, least_words: int = 20, most_repeated_percent: int = 30) -> DataFrame:
    """(id, the counts of text_counts(), base_failed, broken, kept) for each row of documents.

    base_failed marks texts of fewer than least_words words, null and empty ones among them, and those with more than
    most_repeated_percent % of their words in repeated windows. broken lists the rules that a text breaks and kept marks texts without
    any fault. stop_words must hold frequent words of all languages of the corpus, or prose of the others breaks a rule. Repeated rows come out as
    often as they come in, and other columns aren't used.
    """
    def verdict(counts: Column) -> Column:
        base = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated_percent * counts["n_words"])
        return F.struct(counts.alias("counts"), base.alias("base_failed"), broken_rules(counts, rules).alias("broken"))

    judged = documents.select(F.col(id_column), computed_once(text_counts(F.col(text_column), stop_words), verdict).alias("is"))
    return (judged.select(id_column, "is.counts.*", "is.base_failed", "is.broken")
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for all documents."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
