"""Quality filtering with thresholds that adapt to each language and source.

Word lengths, capitals and punctuation differ between languages and sources, so no fixed cutoff fits
all of them. Each signal is sketched per group instead, and a document fails if it lies far outside
its group's quartiles. Unlike a cut at a percentile, that removes nothing from a clean group.
Everything here runs on built-in functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.llm import quantile_sketch
from wattmark.llm.columns import (
    indices,
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from wattmark.operators.joins import join_lookup
from wattmark.scratch import staged

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class Signal(NamedTuple):
    """A ratio of two counts. Its spread is taken to be at least `least_spread` in any group."""

    name: str
    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.06),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.06),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("non_letters", "n_non_letters", "word_chars", 0.04),
)


def assess_quality(
    docs: DataFrame, spreads: float = 6, min_group: int = 30
) -> DataFrame:
    """Every row without its `text`, with the columns of `with_counts` and `with_verdict`.

    A null language or source is a group like any other, and repeated rows count each time.
    """
    counted = staged(with_counts(docs).drop("text"))
    sketches = staged(sketch_signals(counted))
    return with_verdict(counted, adaptive_limits(sketches, spreads, min_group))


def filter_by_quality(
    docs: DataFrame, spreads: float = 6, min_group: int = 30
) -> DataFrame:
    """The rows that `assess_quality` keeps, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    return assess_quality(rows, spreads, min_group).filter("kept").select("row.*")


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts behind the signals, which are all 0 for a null or empty text.

    `n_dup_lines` counts lines with a word that equal an earlier line. `n_repeat_words` counts words
    in three-word windows that occur twice or more. `base_failed` marks a text too short or too
    repetitive to be worth judging.
    """
    text = text_or_empty()

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = with_struct_fields(
        docs, let(words, lambda w: let(lines, lambda rows: counts(w, rows)))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting brings equal windows together, so a long text needs no quadratic search."""

    def window(at: Column) -> Column:
        joined = F.concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return F.struct(joined.alias("words"), at.alias("at"))

    def repeated(windows: Column) -> Column:
        def equals_next(i: Column) -> Column:
            return F.get(windows, i).words == F.get(windows, i + 1).words

        return F.filter(windows, lambda _, i: equals_next(i - 1) | equals_next(i))

    found = let(F.sort_array(F.transform(indices(F.size(words) - 2), window)), repeated)
    covered = F.flatten(F.transform(found, lambda w: F.sequence(w.at, w.at + 2)))
    return F.size(F.array_distinct(covered))


def sketch_signals(
    counted: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """A sketch per `lang`, `source` and `signal`, over the rows that pass the base rules.

    The sketches of several batches can be stored, and their union given to `adaptive_limits`.
    """
    values = counted.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode(_signal_value_map(signals)).alias("signal", "value")
    )
    return quantile_sketch.build_sketch(
        values, ["lang", "source", "signal"], F.col("value")
    )


def adaptive_limits(
    sketches: DataFrame,
    spreads: float = 6,
    min_group: int = 30,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """The `lowest` and `highest` acceptable value per `lang`, `source` and `signal`.

    They lie `spreads` spreads from the median. The spread is the distance to the nearer quartile,
    which junk on the other side cannot widen. A group with fewer than `min_group` documents takes
    the merged sketch of its language, or failing that of the whole corpus.
    """
    levels = (["signal", "lang", "source"], ["signal", "lang"], ["signal"])
    groups = sketches.select(*levels[0]).distinct()
    for depth, keys in enumerate(levels):
        measured = quantile_sketch.estimate_quantiles(sketches, keys, QUARTILES)
        trusted = measured.filter(
            F.col("n") >= (min_group if len(keys) > 1 else 0)
        ).select(
            F.struct(*keys).alias("group"), F.struct(*QUARTILES).alias(f"level_{depth}")
        )
        groups = join_lookup(
            groups.withColumn("group", F.struct(*keys)), trusted, ["group"]
        )

    def setting(name: str) -> Column:
        pairs = (F.lit(item) for s in signals for item in (s.name, getattr(s, name)))
        return F.create_map(*pairs)[F.col("signal")]

    best = F.coalesce(*(f"level_{depth}" for depth in range(len(levels))))
    spread = F.least(best.median - best.q1, best.q3 - best.median)
    reach = spreads * F.greatest(spread, setting("least_spread"))
    return groups.select(
        "lang",
        "source",
        "signal",
        F.when(setting("can_be_too_low"), best.median - reach)
        .otherwise(0)
        .alias("lowest"),
        (best.median + reach).alias("highest"),
    )


def with_verdict(
    counted: DataFrame, limits: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add `failed_signals`, the sorted names of those outside their limits, and `kept`.

    A value on a limit passes, and so does every value of a group without limits.
    """
    name = unique_column_name(counted, "limits")
    group = F.struct("lang", "source")
    rules = F.sort_array(F.collect_list(F.struct("signal", "lowest", "highest"))).alias(
        "rules"
    )
    per_group = staged(
        limits.groupBy(group.alias("group"))
        .agg(rules)
        .select(F.struct("*").alias(name))
    )

    def failed(values: Column) -> Column:
        return F.filter(
            F.coalesce(F.col(name).rules, F.array()),
            lambda rule: ~values[rule.signal].between(rule.lowest, rule.highest),
        ).signal

    return (
        counted.join(per_group, group == F.col(name).group, "left")
        .withColumn("failed_signals", let(_signal_value_map(signals), failed))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop(name)
    )


def _signal_value_map(signals: Sequence[Signal]) -> Column:
    return F.create_map(
        *(c for s in signals for c in (F.lit(s.name), F.try_divide(s.part, s.whole)))
    )
