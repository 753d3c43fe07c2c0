"""Rule-based quality filtering: drop non-prose lines, then documents that lose too much text.

Runs as a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.names import quoted
from gridtide.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    extract_matches,
    text,
    total,
    word_ngrams,
)
from gridtide.llm.tables import with_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REMOVED_LINE_COLUMNS = tuple(f"n_{rule}_lines" for rule in LINE_RULES)
RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    *REMOVED_LINE_COLUMNS,
    "lost_share",
    "clean_text",
)

# Web page navigation labels, matched against whole lines.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = "[|›•·>]"
_SENTENCE_END_PATTERN = r"[.!?…:][\"'”’»)\]]*+(?:\s|$)|[。！？।؟]"
_NOISE_PATTERN = "[!?#*$%&~^]{2,}"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Lengths are in code points."""

    # Base checks: a document fails with too few words, or too many of them in repeated n-grams.
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    # Navigation: three or more delimited entries averaging at most this many words.
    max_words_per_menu_entry: float = 3.0
    # Boilerplate: a notice phrase in a line up to this length. Longer lines merely mention it.
    max_notice_length: int = 200
    # Punctuation: no sentence terminator, or more than this many runs like "!!" or "$$$" per word.
    max_noise_per_word: float = 0.3
    # A document is rejected if more than this fraction of its text is removed.
    max_lost_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules and add the `RESULT_COLUMNS` to every row.

    Metrics are computed on the full text: ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, lines that contain a word and duplicate an earlier line; and
    ``n_repeat_words``, words covered by a repeated n-gram. ``base_failed`` flags texts that are
    too short or too repetitive.

    A line containing a word is removed if it fails any of `LINE_RULES`, and is counted under the
    first rule it fails. ``clean_text`` holds the remaining lines, and ``lost_share`` the fraction
    of text removed. A document is ``kept`` unless it fails the base checks or loses too much text.

    Null text is treated as empty: all counts are 0 and it is not kept. Each row is evaluated
    independently and in full, so duplicate rows get identical results, ids may be null, and empty
    input gives empty output. Existing columns with the same names are overwritten.
    """

    def build_result(metrics: Column, line_summary: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | too_repetitive
        return F.struct(
            *[metrics[name].cast("long") for name in METRIC_COLUMNS],
            base_failed,
            ~base_failed & (line_summary["lost_share"] <= rules.max_lost_share),
            *[
                line_summary[name]
                for name in (*REMOVED_LINE_COLUMNS, "lost_share", "clean_text")
            ],
        )

    def evaluate(content: Column) -> Column:
        inputs = F.struct(
            _compute_metrics(content, rules.repeat_window).alias("measures"),
            _clean_lines(content, rules).alias("lines"),
        )
        return let(inputs, lambda args: build_result(args["measures"], args["lines"]))

    return with_fields(docs, let(text(), evaluate), RESULT_COLUMNS)


def keep_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `apply_quality_rules`, with their original columns and cleaned text."""
    packed = docs.select(
        "text", F.struct(*map(quoted, docs.drop("text").columns)).alias("rest")
    )
    filtered = apply_quality_rules(packed, rules).filter("kept")
    return filtered.selectExpr("clean_text AS text", "rest.*").select(
        *map(quoted, docs.columns)
    )


def _compute_metrics(content: Column, repeat_window: int) -> Column:
    lines_with_words = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_matches(content, WORD_PATTERN),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            count_matches(content, _SYMBOL_PATTERN).alias("n_symbols"),
            let(lines_with_words, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_ngram_words(words, repeat_window).alias("n_repeat_words"),
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                *[F.get(sorted_entries, index + offset)["window"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(width))

        return total(F.transform(starts, count_until_next))

    def count_repeated_words(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, index: F.struct(ngram.alias("window"), index.alias("start")),
        )
        n_covered = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    return let(word_ngrams(words, width), count_repeated_words)


def _clean_lines(content: Column, rules: QualityRules) -> Column:
    def summarize(lines: Column) -> Column:
        def count_removed(rule: str) -> Column:
            return F.size(
                F.filter(lines["broken"], lambda failed_rule: failed_rule == rule)
            ).cast("long")

        def build_summary(clean_text: Column) -> Column:
            retained_ratio = F.coalesce(
                F.try_divide(F.length(clean_text), F.length(content)), F.lit(1.0)
            )
            return F.struct(
                *[
                    count_removed(rule).alias(name)
                    for rule, name in zip(LINE_RULES, REMOVED_LINE_COLUMNS)
                ],
                (1 - retained_ratio).alias("lost_share"),
                clean_text.alias("clean_text"),
            )

        valid_lines = F.filter(lines, lambda line: line["broken"].isNull())
        return let(F.array_join(valid_lines["text"], "\n"), build_summary)

    evaluated_lines = F.transform(
        F.split(content, "\n"),
        lambda line: F.struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("broken")
        ),
    )
    return let(evaluated_lines, summarize)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of `LINE_RULES` that the line fails, or null for a valid or blank line."""
    n_words = count_matches(line, WORD_PATTERN)
    is_short = F.length(line) <= rules.max_notice_length
    is_menu_label = is_short & line.rlike(
        rf"(?i)^\P{{L}}*+(?:{'|'.join(MENU_LABELS)})\P{{L}}*+$"
    )
    is_menu = let(
        count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda n: (n >= 2) & (n_words - n <= rules.max_words_per_menu_entry * (n + 1)),
    )
    is_boilerplate = is_short & line.rlike(f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    is_noisy = let(
        count_matches(line, _NOISE_PATTERN),
        lambda n: (n > 0) & (n > rules.max_noise_per_word * n_words),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )
