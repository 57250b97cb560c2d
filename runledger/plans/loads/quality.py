"""Data quality checks on the source extract and reconciliation of the nightly loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.times import DAY, HOUR, as_date
from runledger.plans.loads.jobs import with_day
from runledger.sources.tables import read_table
from runledger.workspace import new_folder, overwrite_table


def _quarantine_conditions() -> dict[str, Column]:
    """Return the quarantine conditions, keyed by reason. The conditions never evaluate to null."""
    return {
        "no_time": F.col("ts").isNull(),
        "no_account": F.col("account_id").isNull(),
        "no_type": F.col("fact_type").isNull() | (F.trim("fact_type") == ""),
        "no_amount": F.col("amount").isNull(),
        "future": F.col("ts").isNotNull() & (F.col("ts") > F.col("updated_at")),
    }


def validate_facts(facts: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate facts, split them into the `clean` and `quarantine` tables, and return both.

    `clean` is partitioned by day, and quarantined rows list their `reasons`. In both tables, `copies` is the number
    of times the row occurred in the extract.
    """
    reasons = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in _quarantine_conditions().items()
            )
        )
    )
    is_invalid = F.greatest(*_quarantine_conditions().values())
    deduplicated = with_day(
        facts.groupBy(*facts.columns).agg(F.count("*").alias("copies"))
    )
    return (
        overwrite_table(
            deduplicated.filter(~is_invalid), f"{output_dir}/clean", partition_by="ds"
        ),
        overwrite_table(
            deduplicated.filter(is_invalid).withColumn("reasons", reasons),
            f"{output_dir}/quarantine",
        ),
    )


def daily_quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantine tables, then count duplicate, invalid, late and clean rows per day."""
    facts = read_table(spark, data_dir, "daily_facts")
    clean, quarantine = validate_facts(
        facts, output_dir or new_folder(spark, "quality")
    )
    conditions = _quarantine_conditions()
    return (
        clean.unionByName(quarantine, allowMissingColumns=True)
        .groupBy("ds")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *(
                F.count_if(conditions[name]).alias(name)
                for name in ("no_account", "no_type", "no_amount")
            ),
            F.count_if(conditions["future"]).alias("future_rows"),
            F.count_if(F.col("updated_at") - F.col("ts") > F.lit(DAY)).alias(
                "late_rows"
            ),
            F.count_if(F.col("reasons").isNull()).alias("clean_rows"),
        )
    )


def day_load_reconcile(
    spark: SparkSession, data_dir: str, load_delay_hours: int = 1
) -> DataFrame:
    """Reconcile each nightly load against the current source, returning `missing`, `extra` and `stale` facts.

    Writes are pre-aggregated to one row per fact and load day, so each fact's window partition has at most one row
    per calendar day, regardless of how often the fact was updated.
    """
    facts = with_day(read_table(spark, data_dir, "daily_facts"))
    load_day = as_date(F.col("updated_at") - F.lit(load_delay_hours * HOUR))
    latest_per_load = facts.groupBy("fact_id", load_day.alias("load_day")).agg(
        F.max(F.struct("write_seq", "ds")).alias("write")
    )
    load_window = Window.partitionBy("fact_id").orderBy("load_day")
    effective_versions = latest_per_load.select(
        "fact_id",
        "load_day",
        F.max("write").over(load_window).alias("winner"),
        F.lead("load_day").over(load_window).alias("next_load_day"),
    )
    ds = F.col("winner.ds")
    write_seq = F.col("winner.write_seq")
    is_current = F.col("next_load_day").isNull()
    was_loaded = (ds >= F.col("load_day")) & (
        is_current | (ds < F.col("next_load_day"))
    )
    comparison = (
        effective_versions.filter(ds.isNotNull())
        .groupBy(ds.alias("ds"), "fact_id")
        .agg(
            F.max(F.when(was_loaded, write_seq)).alias("loaded_seq"),
            F.max(F.when(is_current, write_seq)).alias("current_seq"),
        )
    )
    loaded_seq = F.col("loaded_seq")
    current_seq = F.col("current_seq")
    difference = (
        F.when(loaded_seq.isNull(), "missing")
        .when(current_seq.isNull(), "extra")
        .otherwise("stale")
    )
    return comparison.filter(~loaded_seq.eqNullSafe(current_seq)).withColumn(
        "difference", difference
    )
