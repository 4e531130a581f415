"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

:func:`measure` counts, :func:`calibrate` chooses cutoffs on a labelled holdout, and :func:`judge` applies them.
All three are built-in expressions. The counting happens inside each row, so no word is ever shuffled.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log,
    map_from_entries,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.dropping import anti_join_keys
from touchline.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Each rule rejects a document in which one count is too large a share of another.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
}
# Cutoffs are whole thousandths.
QUANTIZATION_LEVELS = 1000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _evaluate_once(value: Column, use) -> Column:
    """``use(value)``, computing the value once however often the optimizer would copy it."""
    return transform(array(value), lambda bound: use(bound))[0]


def _window_hashes(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return transform(
        firsts,
        lambda word, at: xxhash64(
            word, *(words[at + n] for n in range(1, WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """The words covered by windows that occur more than once. Only a text that has any is sorted."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return (window["hash"] == get(ranked, at - 1)["hash"]) | (
                window["hash"] == get(ranked, at + 1)["hash"]
            )

        return sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    ranked = sort_array(
        transform(
            windows, lambda window, at: struct(window.alias("hash"), at.alias("start"))
        )
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(
        _evaluate_once(_evaluate_once(ranked, repeated_starts), covered)
    )


def compute_quality_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row: ``doc_id``, ``stratum``, ``text_hash``, the :data:`COUNTS` of the whole text, and ``base_failed``.

    Words are what lies between ASCII white space, and lines count only if they hold a word. The base rule fails
    a text of under ten words, or with more than a fifth of its words in five-word windows that it repeats.
    Windows are compared by 64-bit hash.

    A null or empty text has all counts zero, and fails. A long text costs ``n log n``. Repeated rows and null ids
    stay as they are, a null stratum is a stratum like any other, and other columns are ignored.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            _evaluate_once(_window_hashes(words), _count_repeated_words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values, strict=True)
            )
        )

    counted = documents.select(
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64("text").alias("text_hash"),
        inline(
            zip_with(
                array(regexp_extract_all(text, lit(_WORD_PATTERN), 0)),
                array(lines),
                counts,
            )
        ),
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def _quantize_ratio(part: str, whole: str) -> Column:
    """A share, rounded up to thousandths."""
    return coalesce(
        ceil(try_divide(QUANTIZATION_LEVELS * col(part), col(whole))), lit(0)
    )


def allowed_rejections(trials: Column, risk: float, error: Column) -> Column:
    """The largest ``k`` with ``P(Binomial(trials, risk) <= k) <= error``, or -1, for an error of at most a half.

    Seeing no more than ``k`` rejections puts the exact (Clopper-Pearson) upper bound at or below ``risk``.
    """

    def state(log_mass: Column, below: Column, allowed: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"),
            below.alias("below"),
            allowed.cast("long").alias("allowed"),
        )

    def step(so_far: Column, k: Column) -> Column:
        tail = so_far["below"] + exp(so_far["log_mass"])
        next_mass = so_far["log_mass"] + log(
            (trials - k) / (k + 1) * (risk / (1 - risk))
        )
        return state(
            next_mass, tail, when(tail <= error, k).otherwise(so_far["allowed"])
        )

    start = state(trials * math.log1p(-risk), lit(0.0), lit(-1))
    return aggregate(sequence(lit(0), floor(trials * risk)), start, step)["allowed"]


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, tuple[str, str]] = RULES,
) -> DataFrame:
    """A ``cutoff`` per ``stratum`` and ``rule``, with the holdout's ``n_good``, ``good_rejected`` and ``bad_rejected``.

    With probability ``confidence``, in all strata at once, the rules together reject at most ``risk`` of the good
    documents that pass the base rule. The risk is split evenly over the rules, and the chance of error over all
    rules and strata (Bonferroni). The cutoffs of one rule are nested, so testing them from loose to tight needs no
    further correction. Of those that pass, the middle one of those with the fewest labelled mistakes is taken:
    risk is spent only where it catches bad documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good, of a random sample. Null labels are ignored, and a document
    with several is good if one says so. A stratum with too few good labels to prove anything gets no cutoffs.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    verdicts = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    holdout = measured.filter(~col("base_failed")).join(
        verdicts.agg(expr("max(quality = 1) AS is_good")), "doc_id"
    )
    levels = [
        struct(lit(name).alias("rule"), _quantize_ratio(*share).alias("level"))
        for name, share in rules.items()
    ]
    histogram = materialize(
        holdout.select("stratum", "is_good", inline(array(*levels)))
        .groupBy("stratum", "rule", "level")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    tests = max(1, histogram.select("stratum", "rule").distinct().count())

    # Every cutoff from one observed level to just below the next rejects the same labelled documents.
    loose_to_tight = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    option = struct(
        col("level").alias("tightest"),
        coalesce(
            lag("level").over(loose_to_tight) - 1,
            greatest("level", lit(QUANTIZATION_LEVELS)),
        ).alias("loosest"),
        (F.sum("good").over(loose_to_tight) - col("good")).alias("good_rejected"),
        (F.sum("bad").over(loose_to_tight) - col("bad")).alias("bad_rejected"),
    )
    allowed = allowed_rejections(
        col("n_good"), risk / len(rules), lit((1 - confidence) / tests)
    )
    best = max_by(
        expr(
            "struct((tightest + loosest) div 2 AS cutoff, good_rejected, bad_rejected)"
        ),
        struct(col("bad_rejected") - col("good_rejected"), "tightest"),
    )
    return (
        histogram.withColumn("option", option)
        .groupBy("stratum", "rule")
        .agg(F.sum("good").alias("n_good"), collect_list("option").alias("options"))
        .withColumn("allowed", allowed)
        .select("stratum", "rule", "n_good", "allowed", inline("options"))
        .filter(col("good_rejected") <= col("allowed"))
        .groupBy("stratum", "rule", "n_good")
        .agg(best.alias("best"))
        .select("stratum", "rule", "n_good", "best.*")
    )


def apply_quality_rules(
    measured: DataFrame,
    cutoffs: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. A share equal to its cutoff passes, and so does one that has no cutoff."""
    by_stratum = cutoffs.groupBy(col("stratum").alias("calibrated")).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    failed = [
        when(_quantize_ratio(*share) > col("cutoffs")[name], name)
        for name, share in rules.items()
    ]
    return (
        measured.join(
            materialize(by_stratum),
            col("stratum").eqNullSafe(col("calibrated")),
            "left",
        )
        .select(*measured.columns, array_compact(array(*failed)).alias("failed_rules"))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def assess_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05
) -> DataFrame:
    """Measure every row once, calibrate on the labelled ones and judge them all. No labels leave the base rule."""
    measured = materialize(compute_quality_metrics(documents, stratum))
    return apply_quality_rules(measured, calibrate_cutoffs(measured, labels, risk))


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05
) -> DataFrame:
    """The rows of ``documents`` that :func:`assess` keeps, with all their columns. Rows of one id are judged apart."""
    verdicts = assess_quality(documents, labels, stratum, risk)
    rejected = materialize(
        verdicts.filter(~col("kept"))
        .select("doc_id", "stratum", "text_hash")
        .distinct()
    )
    same_row = [
        documents["doc_id"].eqNullSafe(rejected["doc_id"]),
        documents[stratum].eqNullSafe(rejected["stratum"]),
        xxhash64(documents["text"]) == rejected["text_hash"],
    ]
    return anti_join_keys(documents, rejected, same_row)
