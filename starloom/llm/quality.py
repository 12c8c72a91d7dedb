"""Rule-based quality filtering that compiles a table of thresholds into a single column expression.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. They use only built-in SQL functions and
require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.runtime import let, sanitized_text, with_struct_fields


class QualityRule(NamedTuple):
    """A rule that fails a document if the metric named by ``count`` is below ``at_least`` or above ``at_most``.

    If ``per`` is set, the thresholds are percentages of that metric, so a text where both metrics are zero passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=20),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=250, at_most=1200),
    QualityRule("symbols", "n_symbols", "n_words", at_most=20),
    QualityRule("few_stop_words", "n_stop_words_granted", "n_words", at_least=4),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=90),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=30),
)

# The most common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

# In Java regexes, the whitespace class matches only ASCII whitespace.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_OTHER_WHITESPACE = "\t\x0b\x0c\r"
_PUNCTUATION = ".,;:!?\"'()"
_BULLETS = ("•", "‣", "◦", "-", "*")
_REPEAT_WINDOW_SIZE = 5


def with_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_counts`` metrics, the names of the ``failed_rules``, and ``kept`` (true if no rule failed).

    Each row is evaluated only on its full text, so ids, duplicate rows and empty tables need no special handling. A
    null text is treated as empty: all its counts are 0 and it fails ``too_short``. A count equal to a threshold passes.
    Existing columns with the same names as the added ones are overwritten.
    """
    return with_struct_fields(documents, evaluate_quality_rules(rules, stop_words))


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``with_quality`` flags as ``kept``, with their columns unchanged."""
    return documents.where(evaluate_quality_rules(rules, stop_words)["kept"])


def evaluate_quality_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Compile ``rules`` into a struct column containing the counts, ``failed_rules`` and ``kept``."""

    def apply_rules(counts: Column) -> Column:
        failures = F.array(
            *[F.when(_fails_rule(rule, counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = F.array_compact(failures)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return let(text_counts(sanitized_text(), stop_words), apply_rules)


def text_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of the counts that rules can reference. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_stop_words_granted``: the stop word count plus one, so that very short texts can pass without any;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``n_lines``: non-blank lines, including ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines``
      and ``n_ellipsis_lines``.
    """

    def is_stop_word(word: Column) -> Column:
        return F.lower(F.btrim(word, F.lit(_PUNCTUATION))).isin(sorted(stop_words))

    def has_bullet(line: Column) -> Column:
        return F.substring(line, 1, 1).isin(*_BULLETS)

    def ends_with_ellipsis(line: Column) -> Column:
        return line.endswith("...") | line.endswith("…")

    def build_counts(
        full_text: Column, words: Column, lines: Column, trimmed_lines: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(full_text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words_granted": F.least(
                F.size(F.filter(words, is_stop_word)) + 1, F.size(words)
            ),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(trimmed_lines, has_bullet)),
            "n_ellipsis_lines": F.size(F.filter(trimmed_lines, ends_with_ellipsis)),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_and_count(full_text: Column) -> Column:
        def count_with_lines(lines: Column) -> Column:
            all_words = F.regexp_extract_all(full_text, F.lit(_WORD_PATTERN), 0)
            return let(
                all_words,
                lambda words: build_counts(
                    full_text, words, lines["whole"], lines["trimmed"]
                ),
            )

        return let(_non_blank_lines(full_text), count_with_lines)

    return let(text, split_and_count)


def _non_blank_lines(text: Column) -> Column:
    """Return each non-blank line as a struct of its original (``whole``) and ``trimmed`` forms.

    Whitespace is first replaced with spaces, because trimming spaces is much cheaper than trimming a character set.
    """

    def to_line_struct(line: Column) -> Column:
        normalized = line
        for char in _OTHER_WHITESPACE:
            normalized = F.replace(normalized, F.lit(char), F.lit(" "))
        return F.struct(line.alias("whole"), F.trim(normalized).alias("trimmed"))

    return F.filter(
        F.transform(F.split(text, "\n"), to_line_struct),
        lambda line: line["trimmed"] != "",
    )


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    value, denominator = (
        (100 * counts[rule.count], counts[rule.per])
        if rule.per
        else (counts[rule.count], F.lit(1))
    )
    too_low = (
        F.lit(False) if rule.at_least is None else value < denominator * rule.at_least
    )
    too_high = (
        F.lit(False) if rule.at_most is None else value > denominator * rule.at_most
    )
    return too_low | too_high


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting the n-gram hashes makes duplicates adjacent. Most texts have none, so a cheaper distinct check runs first.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_REPEAT_WINDOW_SIZE)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda ngram_hash, start: F.struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
        count = let(
            let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), count
        ).otherwise(0)

    ngram_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)), _window_hashes
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW_SIZE, let(ngram_hashes, count_repeated_words)
    ).otherwise(0)


def _window_hashes(word_hashes: Column) -> Column:
    """Hash each n-gram by XORing its word hashes, each shifted by its position in the n-gram.

    Longer n-grams are built from shorter ones, so each word is hashed once. The collision probability is 1 in 2 ** 60.
    """

    def combine_hashes(
        prefix_hashes: Column, width: int, suffix_hashes: Column
    ) -> Column:
        aligned = F.slice(suffix_hashes, width + 1, F.size(word_hashes))
        return F.zip_with(
            prefix_hashes,
            aligned,
            lambda prefix, suffix: prefix.bitwiseXOR(F.shiftleft(suffix, width)),
        )

    def hash_ngrams(width: int) -> Column:
        if width == 1:
            return word_hashes
        if width % 2:
            return combine_hashes(hash_ngrams(width - 1), width - 1, word_hashes)
        return let(
            hash_ngrams(width // 2),
            lambda half_hashes: combine_hashes(half_hashes, width // 2, half_hashes),
        )

    return F.slice(
        hash_ngrams(_REPEAT_WINDOW_SIZE),
        1,
        F.size(word_hashes) - _REPEAT_WINDOW_SIZE + 1,
    )
