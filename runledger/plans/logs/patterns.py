"""Log template mining to find high-volume messages and detect new failure types."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import element, once, or_default
from runledger.functions.log_lines import ERROR_LINE_PATTERN, split_lines
from runledger.operators.joins import skew_aware_join
from runledger.plans.logs.lines import parse_lines
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed, materialized, new_folder, overwrite_table

WILDCARD = "<*>"
# Tokens that are clearly variables: they contain a digit or a slash, or are quoted.
_VARIABLE_TOKEN_PATTERN = (
    r"""(?<!\S)(?:[^\s0-9/]*+[0-9/]\S*|["'«]\S*["'»][,.;:]?(?!\S))"""
)
# Longer messages may end in a data payload, detected when messages with the same prefix have varying suffixes.
_LONG_TEMPLATE_WORDS = 64
# The exception class alone does not identify a failure type, so an error prefix needs at least this many literal words.
_ERROR_PREFIX_WORDS = 3

# Per-template statistics and the aggregate functions that combine them when templates are merged.
_TEMPLATE_AGGREGATES = {
    "line_count": F.sum,
    "failure_count": F.sum,
    "first_seen_at": F.min,
    "last_seen_at": F.max,
    "first_failure_at": F.min,
}


def frequent_log_messages(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Return the messages, with numbers masked, that account for at least `min_percent` of all header lines.

    Counts are exact. With map-side aggregation, even a high-volume message shuffles only one row per task.
    """
    lines = parse_lines(
        read_table(spark, data_dir, "task_logs").select("content")
    ).filter(F.col("level").isNotNull())
    counts = lines.groupBy(
        F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    ).agg(F.count("*").alias("line_estimate"))
    return counts.filter(
        F.col("line_estimate") * 100
        >= counts.agg(F.sum("line_estimate")).scalar() * min_percent
    )


def log_template_mining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_variants: int = 4,
    new_within_days: int = 7,
) -> DataFrame:
    """Mine templates from all log messages and error lines, and count the failures for each template.

    A log's failure is its last error line, timestamped with the file's modification time. `is_new_failure` is true
    if a template's first failure is within `new_within_days` of the latest log. Also writes the `failed_logs` table,
    which maps each log containing an error to its failure template.
    """
    logs = read_table(spark, data_dir, "task_logs")
    templates, rule_sets = learn_templates(_extract_masked_messages(logs), min_variants)

    last_error = element(
        F.filter(split_lines("content"), lambda line: line.rlike(ERROR_LINE_PATTERN)),
        -1,
    )
    failures = _extract_masked_messages(
        logs.withColumn("content", once(last_error)).dropna(subset=["content"])
    )
    failed_logs = reduce(generalised, rule_sets, failures).select(
        "path", _template_id(), "template"
    )
    overwrite_table(
        failed_logs, f"{output_dir or new_folder(spark, 'log-templates')}/failed_logs"
    )

    cutoff = templates.agg(F.max("last_seen_at")).scalar() - F.lit(
        timedelta(days=new_within_days)
    )
    is_new_failure = or_default(F.col("first_failure_at") >= cutoff, False)
    return templates.select(_template_id(), "*", is_new_failure.alias("is_new_failure"))


def learn_templates(
    messages: DataFrame, min_variants: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Iteratively generalise and merge message templates until no more variable words or suffixes are found.

    Returns the templates and each iteration's masking rules. Applying the rules in order with `generalised` maps a
    message to its final template.
    """
    rule_sets = []
    while True:
        merged = messages.groupBy("template").agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _TEMPLATE_AGGREGATES.items()
            )
        )
        templates = materialized(merged, "templates")
        rules = checkpointed(_find_variable_words(templates, min_variants))
        if rules.isEmpty():
            rules = checkpointed(_find_variable_suffixes(templates, min_variants))
        if rules.isEmpty():
            return templates, rule_sets
        rule_sets.append(rules)
        messages = generalised(templates, rules)


def generalised(messages: DataFrame, lesson: DataFrame) -> DataFrame:
    """Mask the variables in each `template` using `lesson`, the rules from one iteration of `learn_templates`."""

    def mask_variable(word: Column, index: Column) -> Column:
        return F.when(F.array_contains("variables", index), WILDCARD).otherwise(word)

    messages_with_rules = skew_aware_join(
        messages.select("*", _template_id()), lesson, ["template_id"]
    )
    words = F.split("template", " ")
    template = F.array_join(
        F.transform(
            F.slice(words, 1, F.coalesce("n_words", F.size(words))), mask_variable
        ),
        " ",
    )
    return messages_with_rules.withColumn("template", template).select(
        *messages.columns
    )


def _template_id() -> Column:
    return F.sha1("template").alias("template_id")


def _extract_masked_messages(logs: DataFrame) -> DataFrame:
    """Return one row per header or error line, with an initial `template` that masks the obvious variable tokens."""
    error_positions = F.transform(
        split_lines("content"),
        lambda line, index: F.when(line.rlike(ERROR_LINE_PATTERN), index + 1),
    )
    lines = parse_lines(logs.withColumn("failure_pos", F.array_max(error_positions)))
    error_name = F.when(
        F.col("level").isNull(), F.regexp_extract("message", ERROR_LINE_PATTERN, 0)
    ).otherwise("")
    messages = lines.withColumn("name", error_name).filter(
        F.col("level").isNotNull() | (F.col("name") != "")
    )
    masked = F.regexp_replace(
        F.substr("message", F.length("name") + 1), _VARIABLE_TOKEN_PATTERN, WILDCARD
    )
    is_failure = F.col("line_pos").eqNullSafe(F.col("failure_pos"))
    return messages.select(
        "path",
        F.concat("name", masked).alias("template"),
        F.lit(1).alias("line_count"),
        is_failure.cast("int").alias("failure_count"),
        F.col("modified_at").alias("first_seen_at"),
        F.col("modified_at").alias("last_seen_at"),
        F.when(is_failure, F.col("modified_at")).alias("first_failure_at"),
    )


def _find_variable_words(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the word positions to replace with wildcards for each `template_id`.

    A position is variable if at least `min_variants` templates differ only there, or an otherwise identical template
    already has a wildcard there. Templates are grouped by a hash of their remaining words to avoid pairwise
    comparison. The first word identifies the message type and is never masked.
    """
    words = F.split("template", " ")
    word_hashes = F.transform(words, lambda word, index: F.xxhash64(index, word))
    template_hash = F.aggregate(
        word_hashes,
        F.lit(0).cast("long"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    tokens = (
        templates.select("template", _template_id(), once(template_hash).alias("whole"))
        .select("template_id", "whole", F.posexplode(words).alias("index", "word"))
        .filter(F.col("index") > 0)
        .withColumn("others", F.col("whole").bitwiseXOR(F.xxhash64("index", "word")))
    )
    is_wildcard = F.col("word") == WILDCARD
    is_variable = (F.count("*") >= min_variants) | (
        F.bool_or(is_wildcard) & (F.count("*") > 1)
    )
    variable_positions = (
        tokens.groupBy("others", "index")
        .agg(is_variable.alias("varies"))
        .filter("varies")
    )
    variable_tokens = skew_aware_join(
        tokens.filter(~is_wildcard),
        variable_positions,
        ["others", "index"],
        "left_semi",
    )
    rules = variable_tokens.groupBy("template_id").agg(
        F.collect_set("index").alias("variables")
    )
    return rules.withColumn("n_words", F.lit(None).cast("int"))


def _find_variable_suffixes(templates: DataFrame, min_variants: int) -> DataFrame:
    """For each long template, return the start of the suffix to collapse to one wildcard and the resulting `n_words`.

    A suffix is variable if long templates with the same prefix continue with at least `min_variants` distinct words.
    The longest qualifying prefix is used, so different message types that merely share a prefix are not merged.
    """
    prefix_window = (
        Window.partitionBy("template_id")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    words = F.split("template", " ")
    is_literal = ~F.col("word").isin("", WILDCARD)
    min_prefix_words = F.when(
        F.col("template").rlike(ERROR_LINE_PATTERN), _ERROR_PREFIX_WORDS
    ).otherwise(1)
    tokens = (
        templates.filter(F.size(F.array_remove(words, "")) > _LONG_TEMPLATE_WORDS)
        .select(
            "template",
            _template_id(),
            min_prefix_words.alias("min_head"),
            (F.size(words) - 1).alias("last"),
        )
        .select(
            "template_id",
            "min_head",
            "last",
            F.posexplode(words).alias("index", "word"),
        )
        .withColumn("head", F.bit_xor(F.xxhash64("index", "word")).over(prefix_window))
        .withColumn("head_words", F.count_if(is_literal).over(prefix_window))
        .filter(
            (F.col("head_words") >= F.col("min_head"))
            & (F.col("index") < F.col("last"))
        )
    )
    prefixes = tokens.groupBy("head", "index").agg(
        (F.count_distinct("word") >= min_variants).alias("varies")
    )
    candidates = skew_aware_join(
        tokens, prefixes.filter("varies"), ["head", "index"], "left_semi"
    )
    suffix_start = F.max("index")
    return candidates.groupBy("template_id").agg(
        F.array(suffix_start).alias("variables"), (suffix_start + 1).alias("n_words")
    )
