"""Quality filters with a statistical bound on the false rejection rate, implemented entirely in Spark SQL.

``measure_quality`` computes the signals, ``certify_cutoffs`` calibrates cutoffs on a labelled holdout set, and
``apply_cutoffs`` flags each document as kept or rejected.

The guarantee: with probability ``confidence``, simultaneously across all strata, the combined rules reject at most a
fraction ``max_false_rejection`` of the good documents that pass the base rule. This assumes the labelled documents are
an independent sample of their stratum.

The bound uses Wald's tolerance limits (1943). If each of R cutoffs has at most j of the n good holdout documents above
it, the probability that together they reject more than a fraction p is at most the exact binomial tail
``P(Binomial(n, p) < R (j + 1))``. This accounts for the search over rules and cutoffs, and a Bonferroni correction
accounts for the number of strata. Looser cutoffs also satisfy the bound, so the most accurate certified cutoffs can be
selected without further correction.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    get,
    inline,
    lead,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumbline.functions.values import evaluate_once
from plumbline.llm.distributions import binomial_cdf
from plumbline.llm.frames import (
    ROW,
    pack_rows,
    quoted_column,
    join_group_metadata,
    unpack_rows,
    text_or_empty,
)
from plumbline.operators.frames import join_null_safe
from plumbline.operators.ordering import cumulative_window
from plumbline.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Each rule is a SQL expression over the count columns that gives a ratio between 0 and 1. Higher is worse.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}

# Cutoffs are multiples of 1 / GRID_STEPS, which bounds the histogram rows per stratum regardless of the label count.
GRID_STEPS = 1_000

_START_BITS = 31


def measure_quality(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text, and ``base_failed`` (under 50 words, or over half repeated).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>`` and ``n_capitals`` the uppercase letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier one. ``n_repeat_words`` counts the words covered by any word trigram that occurs
    more than once. Null or empty text gets 0 for every count and fails. Each row is processed independently, in
    O(n log n) time for n words.
    """
    text = col("text")
    tokenized = pack_rows(docs, text=text_or_empty(text_col)).withColumns(
        {
            "words": array_remove(split(text, r"[\x20\x09-\x0D]"), ""),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        }
    )
    with_counts = tokenized.select(
        ROW,
        size("words").alias("n_words"),
        length(concat_ws("", "words")).alias("word_chars"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        evaluate_once(col("words"), _count_repeated_words).alias("n_repeat_words"),
        size("lines").alias("n_lines"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    ).withColumns({name: col(name).cast("long") for name in COUNT_COLUMNS})
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return unpack_rows(
        with_counts.withColumn("base_failed", base_failed),
        *COUNT_COLUMNS,
        "base_failed",
    )


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Return one row per labelled ``stratum``, with ``cutoffs`` mapping each rule to its maximum passing ratio.

    ``n_rows`` and ``n_good`` are the holdout counts, and ``p_value`` is the binomial tail that certifies the stratum. A
    rule gets no cutoff unless it rejects more bad documents than good ones. A stratum with too few good labels for the
    guarantee gets no cutoffs and a null ``p_value``. Label 1 means good and 0 bad; other labels and null ids are
    ignored, and a document with both labels is good. Duplicate rows count once. Null is treated as a regular stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "max_false_rejection and confidence must lie strictly between 0 and 1"
        )
    raw_labels = labels.select(
        quoted_column(id_col).alias("id"),
        quoted_column(label_col).cast("int").alias("label"),
    )
    deduped_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("good"))
    )
    holdout = (
        metrics.filter(~col("base_failed"))
        .select(
            quoted_column(id_col).alias("id"),
            _stratum(stratum_col),
            map_entries(_rule_ratios(rules)).alias("shares"),
        )
        .distinct()
        .join(deduped_labels, "id")
    )
    histogram = materialize(
        holdout.select("stratum", "good", inline("shares").alias("rule", "share"))
        .groupBy("stratum", "rule", _grid_step(col("share")).alias("step"))
        .agg(F.sum("good").alias("good"), count_if(col("good") == 0).alias("bad"))
    )
    strata = (
        histogram.filter(col("rule") == next(iter(rules)))
        .groupBy("stratum")
        .agg(expr("sum(good + bad) AS n_rows"), expr("sum(good) AS n_good"))
    )
    alpha = (1 - confidence) / max(strata.count(), 1)
    certified = (
        binomial_cdf(strata, "stratum", col("n_good"), max_false_rejection)
        .filter((col("cdf") <= alpha) & ((col("k") + 1) % len(rules) == 0))
        .groupBy("stratum")
        .agg(
            expr(f"max(k) DIV {len(rules)} AS allowance"), F.max("cdf").alias("p_value")
        )
    )
    cutoffs = _select_best_cutoffs(join_null_safe(histogram, certified, ["stratum"]))
    report = join_null_safe(
        join_null_safe(strata, certified, ["stratum"], "left"),
        cutoffs,
        ["stratum"],
        "left",
    )
    return report.select(
        "stratum",
        "n_rows",
        "n_good",
        "p_value",
        expr("coalesce(cutoffs, map()) AS cutoffs"),
    )


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    *,
    rules: Mapping[str, str] = RULES,
    stratum_col: str = "lang",
) -> DataFrame:
    """Add the ``kept`` and ``failed_rules`` columns. A ratio equal to its cutoff passes.

    Only the base rule applies to documents in a stratum without cutoffs. Duplicate rows get the same result.
    """
    rows = pack_rows(
        metrics,
        stratum=_stratum(stratum_col),
        shares=_rule_ratios(rules),
        base_failed=col("base_failed"),
    )
    violations = map_filter(
        "shares",
        lambda rule, ratio: _grid_step(ratio) / GRID_STEPS > col("cutoffs")[rule],
    )
    flagged = (
        join_group_metadata(rows, cutoffs, "stratum")
        .withColumn("failed_rules", map_keys(violations))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )
    return unpack_rows(flagged, "kept", "failed_rules")


def _select_best_cutoffs(histogram: DataFrame) -> DataFrame:
    """Select the cutoff per stratum and rule that maximizes true minus false rejections within the ``allowance``.

    The cutoff is the midpoint between the lowest rejected grid step and the next observed step below it.
    """
    descending_order = [desc("step")]
    running_window = cumulative_window(["stratum", "rule"], descending_order)
    next_lower_step = lead("step").over(
        Window.partitionBy("stratum", "rule").orderBy(*descending_order)
    )
    candidates = histogram.withColumns(
        {
            "false_rejections": F.sum("good").over(running_window),
            "gain": F.sum(col("bad") - col("good")).over(running_window),
            "cutoff": floor((col("step") + next_lower_step) / 2) / GRID_STEPS,
        }
    )
    return (
        candidates.filter("false_rejections <= allowance AND gain > 0")
        .groupBy("stratum", "rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
        .groupBy("stratum")
        .agg(
            map_from_entries(sort_array(collect_list(struct("rule", "cutoff")))).alias(
                "cutoffs"
            )
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Only trigrams with matching hashes are compared as text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    # Pack each trigram's hash and start index into one integer key, which sorts much faster than the trigram text.
    starts = sequence(lit(0), size(words) - 3)
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_trigram(start)), _START_BITS) + start,
    )
    candidates = _filter_duplicate_key_entries(
        packed_keys, lambda key: shiftright(key, _START_BITS)
    )
    duplicates = _filter_duplicate_key_entries(
        transform(candidates, decode_key), lambda entry: entry["text"]
    )
    word_indices = flatten(
        transform(
            duplicates, lambda entry: sequence(entry["start"], entry["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(word_indices))).otherwise(0)


def _filter_duplicate_key_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose ``key`` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, index - 1)), key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return evaluate_once(sort_array(entries), keep_duplicates)


def _stratum(stratum_col: str) -> Column:
    return quoted_column(stratum_col).cast("string").alias("stratum")


def _rule_ratios(rules: Mapping[str, str]) -> Column:
    ratios = [
        coalesce(expr(rule_sql).cast("double"), lit(0.0)) for rule_sql in rules.values()
    ]
    return map_from_arrays(lit(list(rules)), array(*ratios))


def _grid_step(ratio: Column) -> Column:
    return ceil(ratio * GRID_STEPS)
