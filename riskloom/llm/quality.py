"""Quality filtering: fixed base rules followed by a decision list learned from labelled text statistics.

Only built-in Spark expressions are used, and computing the statistics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = (
    "symbols_per_word",
    "mean_word_length",
    "dup_line_share",
    "repeat_word_share",
    "non_letter_share",
    "words_per_line",
    "n_words",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\x20\x09-\x0D]"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced multiple times."""
    return F.transform(F.array(value), func)[0]


def _find_duplicate_keys(
    keys: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the keys that match another key under ``is_equal``, by sorting and comparing adjacent keys."""

    def filter_adjacent_duplicates(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda key, i: is_equal(key, F.get(sorted_keys, i - 1))
            | is_equal(key, F.get(sorted_keys, i + 1)),
        )

    return _evaluate_once(F.sort_array(keys), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Integers sort much faster than strings, so each trigram is first encoded as a hash with its position
    in the low 32 bits. Only trigrams with matching hashes are then compared as strings.
    """

    def hash_trigram(word: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, words[pos + 1], words[pos + 2]), 32) + pos

    def lookup_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), hash_trigram
    )
    candidates = _find_duplicate_keys(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    duplicates = _find_duplicate_keys(
        F.transform(candidates, lookup_trigram), lambda a, b: a.words == b.words
    )
    covered_positions = F.transform(
        duplicates, lambda trigram: F.array(trigram.at, trigram.at + 1, trigram.at + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the counts below and the ratios in ``FEATURES`` for each row.

    * ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total length in code points
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    * ``n_non_letters``: non-letter characters within words

    All statistics are 0 for null, empty or blank text, and long texts are not truncated. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count("text", F.lit(_NON_LETTER_PATTERN)),
    }
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "non_letter_share": ("n_non_letters", "word_chars"),
        "words_per_line": ("n_words", "n_lines"),
    }
    counts = tokenized.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    return counts.withColumns(
        {
            name: F.zeroifnull(F.try_divide(*operands))
            for name, operands in ratios.items()
        }
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn additional rules for detecting low-quality text from the labelled rows that pass the base rules.

    ``labels`` has columns ``doc_id`` and ``quality``, where 0 means low quality. Null ids and labels are
    ignored, and the minimum is used if an id has multiple labels. With no labels, no rules are learned.
    """
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = statistics.filter(~_fails_base_rules()).join(min_labels, "doc_id")
    return learn_decision_list(labelled, FEATURES, F.col("quality") == 0)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``rule`` (the first matching learned rule) and ``kept``."""
    flagged = statistics.withColumns(
        {"base_failed": _fails_base_rules(), "rule": rules.first_match()}
    )
    return flagged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
