"""Filter documents with interpretable quality rules learned from labelled examples.

Statistics and rules are row-level Spark expressions, so applying them needs no shuffle and no
Python worker. Only training collects rows to the driver, and it uses a bounded sample.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm.decision_list import DecisionList, learn_decision_list
from waybill.llm.documents import (
    resolve_majority_labels,
    bounded_sample,
    replace_invalid_utf8,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_TRIGRAM_FIELDS = ["first", "second", "third"]


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents similar to those with `quality` 0 in `labels`.

    Training uses at most `max_training_rows` labelled documents, sampled by id hash, minus those
    that already fail the base rules. Null labels and tied label votes are ignored. No rules are
    learned unless the sample contains both classes.
    """
    valid_labels = resolve_majority_labels(labels, "quality").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        valid_labels, max_training_rows, valid_labels.count()
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    training_df = (
        with_statistics(labelled_df)
        .filter(~_fails_base_rules(col("statistics")))
        .select("doc_id", "label", "statistics")
        .orderBy(xxhash64("doc_id"), "statistics")
        .limit(max_training_rows)
        .select("label", "statistics.*")
    )
    values = np.array(training_df.collect(), float).reshape(
        -1, len(training_df.columns)
    )
    statistics = dict(zip(training_df.columns, values.T, strict=True))
    return learn_decision_list(statistics, positive=statistics.pop("label") == 0)


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `statistics`, `base_failed`, `rule` (the first learned rule that matches) and `kept`.

    The base rules reject texts with fewer than 50 words, including null and empty texts, and
    texts with more than half of their words in repeated trigrams. Each row is evaluated
    independently, regardless of its id. Empty input returns an empty result.
    """
    statistics = col("statistics")
    return (
        with_statistics(documents)
        .withColumn("base_failed", _fails_base_rules(statistics))
        .withColumn("rule", when(~col("base_failed"), rules.first_match(statistics)))
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a `statistics` struct of `BASE_COUNTS` and ratios, all 0 for texts with no words.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in
    trigrams that occur more than once.
    """
    # Rename the input columns by position to avoid collisions with intermediate columns.
    input_cols = documents.drop("statistics").columns
    temp_cols = [f"_{position}" for position in range(len(input_cols))]
    text = replace_invalid_utf8(temp_cols[input_cols.index("text")])
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized_df = _with_columns_evaluated_once(
        documents.drop("statistics").toDF(*temp_cols),
        {"words": regexp_extract_all(text, lit(_WORD_PATTERN), 0), "lines": lines},
    )
    tokenized_df = _with_columns_evaluated_once(
        tokenized_df,
        {"letters": array_join("words", ""), "grams": _sorted_trigrams(col("words"))},
    )
    counts_df = _with_columns_evaluated_once(
        tokenized_df,
        {
            "n_words": size("words"),
            "n_distinct": size(array_distinct("words")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": _count_repeated_words(col("grams")),
            "word_chars": length("letters"),
            "n_symbols": _count_characters(_SYMBOL_PATTERN),
            "n_capitals": _count_characters(r"\p{Lu}"),
            "n_digits": _count_characters("[0-9]"),
            "n_not_letters": _count_characters(r"\P{L}"),
        },
    )
    ratios = {
        "chars_per_word": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "distinct_word_share": ("n_distinct", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "not_letter_share": ("n_not_letters", "word_chars"),
    }
    statistics = [col(name).cast("long").alias(name) for name in BASE_COUNTS] + [
        (col(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in ratios.items()
    ]
    return counts_df.select(*temp_cols, struct(*statistics)).toDF(
        *input_cols, "statistics"
    )


def _fails_base_rules(statistics: Column) -> Column:
    is_repetitive = (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * statistics["n_words"]
    )
    return (statistics["n_words"] < MIN_WORDS) | is_repetitive


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a single-row generator so the optimizer cannot inline them.

    With a plain projection, the expressions would be inlined into a downstream filter and every
    lambda inside it, so a text would be split and sorted again for each of its words.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def _count_characters(pattern: str) -> Column:
    return regexp_count("letters", lit(pattern))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions (`place`), sorted so duplicates are adjacent."""
    n_grams = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, 1 + shift, n_grams).alias(name)
        for shift, name in enumerate(_TRIGRAM_FIELDS)
    ]
    positions = F.slice(sequence(lit(0), n_grams), 1, n_grams).alias("place")
    return sort_array(arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_neighbour(trigram: Column, index: Column) -> Column:
        def matches(other: Column) -> Column:
            first, second, third = (
                trigram[field] == other[field] for field in _TRIGRAM_FIELDS
            )
            return third & second & first

        return matches(get(trigrams, index - 1)) | matches(get(trigrams, index + 1))

    repeat_starts = F.filter(trigrams, equals_neighbour)["place"]
    word_positions = transform(
        repeat_starts, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_positions)))
