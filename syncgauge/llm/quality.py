"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Very short or highly repetitive texts fail the base rules. The rest feed quantile sketches per
language and source, and a text is rejected when one of its `QUALITY_SIGNALS` lies far outside the
quartiles of its group. Unlike a percentile cutoff, this drops nothing from a uniformly clean source.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge.llm.corpus import read_documents, save_stage, unique_column_name
from syncgauge.llm.sketches import build_sketches, merge_sketches, sketch_quantiles
from syncgauge.operators.lookups import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Tukey's fence for far outliers, in interquartile ranges.
DEFAULT_IQR_MULTIPLIER = 3.0

# With fewer texts, a source falls back to its language's quartiles, and a language to the corpus's.
DEFAULT_MIN_TEXTS = 200

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two text counts.

    Its threshold is at least `margin` away from the quartile, because a signal that is zero in most
    texts has an interquartile range of zero.
    """

    name: str
    part: str
    whole: str
    margin: float
    two_sided: bool = False

    def of(self, counts: Column) -> Column:
        return counts[self.part] / F.greatest(counts[self.whole], F.lit(1))


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", margin=2.0, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", margin=0.04),
    QualitySignal("non_letters", "n_non_letters", "word_chars", margin=0.2),
    QualitySignal("capitals", "n_capitals", "word_chars", margin=0.2),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.5),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", margin=0.4),
)


def compute_text_counts(text_col: str = "text") -> Column:
    """Return a struct of the counts used by the quality rules, all zero for a null or empty text.

    Words are split on ASCII whitespace and measured in code points. `n_dup_lines` counts the
    non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered by a
    trigram that occurs more than once in the text.
    """
    content = F.coalesce(text_col, F.lit(""))
    non_blank_lines = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(content, F.lit(pattern))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(content, F.lit(_WORD_PATTERN), 0)
    return _evaluate_once(
        F.struct(all_words.alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of its source."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def build_signal_sketches(df: DataFrame, counts_col: str = "counts") -> DataFrame:
    """Build a sketch per `lang`, `source` and `signal` from the texts that pass the base rules."""
    signal_structs = [
        F.struct(
            F.lit(signal.name).alias("signal"),
            signal.of(F.col(counts_col)).alias("value"),
        )
        for signal in QUALITY_SIGNALS
    ]
    passing = df.filter(~fails_base_rules(F.col(counts_col)))
    signal_values = passing.select(*_GROUP_COLUMNS, F.inline(F.array(*signal_structs)))
    return build_sketches(signal_values, [*_GROUP_COLUMNS, "signal"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    min_texts: int = DEFAULT_MIN_TEXTS,
) -> DataFrame:
    """Compute the `min_<signal>` and `max_<signal>` thresholds per `lang` and `source`.

    `sketches` may be a union of the sketches from multiple loads.
    """
    sketches = save_stage(sketches)

    def compute_quartiles(output_col: str, group_cols: list[str]) -> DataFrame:
        keys = [*group_cols, "signal"]
        quantiles = sketch_quantiles(
            merge_sketches(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        has_enough_texts = F.col("weight") >= (min_texts if group_cols else 0)
        return quantiles.select(
            *keys, F.when(has_enough_texts, F.struct("q1", "q3")).alias(output_col)
        )

    lang_quartiles = compute_quartiles("of_language", ["lang"]).toDF(
        "language", "reading", "of_language"
    )
    join_condition = F.col("lang").eqNullSafe(F.col("language")) & (
        F.col("signal") == F.col("reading")
    )
    quartiles_by_level = (
        compute_quartiles("of_source", _GROUP_COLUMNS)
        .join(save_stage(lang_quartiles), join_condition)
        .join(F.broadcast(compute_quartiles("of_corpus", [])), "signal")
    )

    quartiles = F.coalesce("of_source", "of_language", "of_corpus")
    threshold_aggs = []
    for signal in QUALITY_SIGNALS:
        tolerance = F.greatest(
            (quartiles["q3"] - quartiles["q1"]) * iqr_multiplier, F.lit(signal.margin)
        )
        lower_bound = quartiles["q1"] - tolerance if signal.two_sided else F.lit(0.0)
        for prefix, bound in (
            ("min", lower_bound),
            ("max", quartiles["q3"] + tolerance),
        ):
            signal_bound = F.when(F.col("signal") == signal.name, bound)
            threshold_aggs.append(F.max(signal_bound).alias(f"{prefix}_{signal.name}"))
    return quartiles_by_level.groupBy(*_GROUP_COLUMNS).agg(*threshold_aggs)


def add_quality_verdict(
    df: DataFrame,
    counts_col: str = "counts",
    verdict_col: str = "verdict",
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    min_texts: int = DEFAULT_MIN_TEXTS,
) -> DataFrame:
    """Add a struct of `base_failed`, `outliers` (signal names) and `kept` to every row.

    `df` must have `lang`, `source` and the struct from `compute_text_counts`. A null language or
    source forms its own group, duplicate rows count each time, and thresholds are inclusive. An
    existing `verdict_col` column is replaced. Null and empty texts fail the base rules, long texts
    are not truncated, and empty input returns no rows.
    """
    df = save_stage(df)
    thresholds = compute_adaptive_thresholds(
        build_signal_sketches(df, counts_col), iqr_multiplier, min_texts
    )
    thresholds_col = unique_column_name(df, f"{verdict_col}_fences")
    lookup = broadcast_if_small(save_stage(thresholds)).select(
        F.struct("*").alias(thresholds_col)
    )
    group_thresholds = F.col(thresholds_col)
    counts = F.col(counts_col)

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = (
            group_thresholds[f"min_{signal.name}"],
            group_thresholds[f"max_{signal.name}"],
        )
        return F.when(~signal.of(counts).between(*bounds), signal.name)

    outliers = F.array_compact(F.array(*map(flag_outlier, QUALITY_SIGNALS)))
    base_failed = fails_base_rules(counts)
    verdict = F.struct(
        base_failed.alias("base_failed"),
        outliers.alias("outliers"),
        (~base_failed & (F.size(outliers) == 0)).alias("kept"),
    )
    join_condition = [
        F.col(column).eqNullSafe(group_thresholds[column]) for column in _GROUP_COLUMNS
    ]
    return (
        df.join(lookup, join_condition, "left")
        .withColumn(verdict_col, verdict)
        .drop(thresholds_col)
    )


def drop_low_quality(
    documents: DataFrame,
    iqr_multiplier: float = DEFAULT_IQR_MULTIPLIER,
    min_texts: int = DEFAULT_MIN_TEXTS,
) -> DataFrame:
    """Return the rows that `add_quality_verdict` marks as kept, with all columns unchanged."""
    counts_col = unique_column_name(documents, "counts")
    verdict_col = unique_column_name(documents, "verdict")
    with_counts = documents.withColumn(counts_col, compute_text_counts())
    with_verdicts = add_quality_verdict(
        with_counts, counts_col, verdict_col, iqr_multiplier, min_texts
    )
    return with_verdicts.filter(F.col(verdict_col)["kept"]).drop(
        counts_col, verdict_col
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting a text's n-grams makes duplicates adjacent, in O(n log n) time and without a shuffle.
    """
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - (_WINDOW_WORDS - 1)),
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS)).alias("words"),
            start.alias("at"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def word_positions(idx: Column) -> Column:
            start = sorted_ngrams[idx]["at"]
            return F.sequence(start, start + (_WINDOW_WORDS - 1))

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_ngrams) - 1),
            lambda idx: sorted_ngrams[idx]["words"] == sorted_ngrams[idx - 1]["words"],
        )
        positions = F.transform(
            duplicate_indices,
            lambda idx: F.concat(word_positions(idx - 1), word_positions(idx)),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    n_repeated = _evaluate_once(F.sort_array(ngrams), count_covered_words)
    return F.when(F.size(words) > _WINDOW_WORDS, n_repeated).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row for `func`. Inlined in a lambda, it would run per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and the signals it is an outlier on."""
    with_counts = read_documents(spark, data_dir).select(
        "doc_id", *_GROUP_COLUMNS, compute_text_counts().alias("counts")
    )
    output_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return add_quality_verdict(with_counts).select(
        "doc_id",
        *(f"counts.{name}" for name in output_fields),
        "verdict.base_failed",
        "verdict.kept",
        F.concat_ws(",", "verdict.outliers").alias("outliers"),
    )
