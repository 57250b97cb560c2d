"""Mix sources to target weights by sampling blocks, using only DataFrame operations.

Each source's documents are concatenated and split into fixed-length blocks of words. For each output shard, the
number of blocks from each source is sampled. Each slot is then mapped to a block index through its source's
pseudorandom permutation, and blocks are joined on that index. Only ids and counts are shuffled until the texts are
requested.

The counts are multinomial, conditioned on each source's total matching its quota: slots across all shards are
sampled from one pool without replacement. Independent sampling would miss small targets and exceed the epoch limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import once, or_default
from runledger.llm.documents import (
    WORD_PATTERN,
    document_key,
    doc_id_from_key,
    select_documents,
    repartition_small_input,
    uniform,
    text_or_empty,
    extract_words,
)
from runledger.operators.joins import skew_aware_join
from runledger.operators.ordered import row_number, running_sum, with_running_columns
from runledger.session import SHUFFLE_PARTITIONS
from runledger.workspace import materialized

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: words per block, blocks per shard, maximum epochs per source and the random seed."""

    block_words: int = 1024
    shard_blocks: int = 4096
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.block_words, self.shard_blocks, self.max_epochs) < 1:
            raise ValueError(f"all sizes must be positive: {self}")


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Build a `Mixture` weight that looks up each source in `weights`, using `default` for unlisted or null sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return or_default(
        F.try_element_at(weight_map.cast("map<string,double>"), "source"), default
    )


def weights_by_rank(weights: Sequence[float]) -> Column:
    """Build a `Mixture` weight that assigns `weights` round-robin to sources sorted by code point, nulls last."""
    return F.get(
        F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights)).cast("int")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of `range(size)` determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_no), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


class Mixture:
    """A weighted mixture of `docs` by `source`. The constructor eagerly computes document sizes and source targets.

    `weight` is an expression over `source`, `source_size` and `source_rank`. `total_words`, which defaults to the
    corpus word count, is allocated to sources by weight. Each target is capped at `max_epochs` times the source size,
    and the excess is redistributed to the other sources by weight. Each source then contributes its target, rounded
    to the nearest word.

    A null source forms its own group, null texts have zero words, and sources with no weight contribute nothing. Rows
    are deduplicated on id, text and source. All sampling uses seeded hashes, so reruns and retries are deterministic.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        total_words: int | None = None,
        layout: MixtureConfig = MixtureConfig(),
    ):
        self._docs = docs
        self._layout = layout
        self._key = document_key(F.col("source").cast("string"))
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        texts = repartition_small_input(
            docs.select("doc_id", "text", F.col("source").cast("string"))
        )
        self._sizes = materialized(
            texts.select(self._key.alias("doc"), "source", word_count).distinct(),
            "sizes",
        )
        self.sources = materialized(self._targets(weight, total_words), "targets")

    def spans(self) -> DataFrame:
        """Return the document spans assigned to each `(shard, slot)`, with their `epoch`.

        Each span places `length` words of `doc`, beginning at word `start`, at `offset` within the block.
        """
        spans = skew_aware_join(
            self._slots(), self._blocks(), ["source", "block"], "inner"
        ).filter("offset < block_length")
        length = F.least("length", F.col("block_length") - F.col("offset")).alias(
            "length"
        )
        return spans.select(
            "shard", "slot", "source", "epoch", "offset", "doc", "start", length
        )

    def usage(self) -> DataFrame:
        """Return one row per document: `doc_id`, `size`, `source_size`, `target`, `taken` (words used) and `source`."""
        words_used = self.spans().groupBy("doc").agg(F.sum("length").alias("taken"))
        doc_stats = skew_aware_join(
            self._sizes.join(words_used, "doc", "left"), self.sources, ["source"]
        )
        count_cols = [
            "size",
            "source_size",
            "target",
            or_default("taken", 0).alias("taken"),
        ]
        return doc_stats.select(
            doc_id_from_key("doc").alias("doc_id"), *count_cols, "source"
        )

    def word_blocks(self) -> DataFrame:
        """Return each block's `shard`, `slot`, `source` and `words`. Only an epoch's last block can be partial."""
        doc_spans = (
            self.spans()
            .groupBy("doc")
            .agg(F.collect_list(F.struct("*")).alias("spans"))
        )
        texts = self._docs.select(
            self._key.alias("doc"), text_or_empty().alias("text")
        ).dropDuplicates(["doc"])
        spans_with_words = F.transform(
            "spans",
            lambda span: span.withField(
                "words", F.slice("words", span["start"] + 1, span["length"])
            ),
        )
        doc_words = texts.join(doc_spans, "doc").select(
            "spans", once(extract_words(F.col("text"))).alias("words")
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "words")))
        blocks = doc_words.select(F.inline(spans_with_words)).groupBy(
            "shard", "slot", "source"
        )
        return blocks.agg(F.flatten(sorted_spans["words"]).alias("words"))

    def documents(self) -> DataFrame:
        """Return the mixture as whole documents: unchanged rows of `docs`, once for each epoch that selects them.

        A document partially covered by an epoch's blocks is selected with probability close to its coverage, using
        Pareto sampling (Rosén, 1997), until the source is within half a document of its target.
        """
        coverage = (
            self.spans()
            .groupBy("doc", "epoch")
            .agg(F.sum("length").alias("taken"))
            .join(self._sizes, "doc")
        )
        rand = uniform(self._layout.seed, "doc", "epoch")
        odds = rand / (1 - rand) * (F.col("size") - F.col("taken")) / F.col("taken")
        sort_key = 2 * F.col("epoch") + F.when(
            F.col("taken") < F.col("size"), 1 + odds / (1 + odds)
        ).otherwise(rand)
        ranked = _with_cumulative_words(materialized(coverage, "covered"), sort_key)
        selected = skew_aware_join(ranked, self.sources, ["source"]).filter(
            F.col("end") - F.col("size") / 2 <= F.col("target")
        )
        return select_documents(self._docs, selected.select("doc"), self._key)

    def _targets(self, weight: Column, total_words: int | None) -> DataFrame:
        """Compute `(source, source_size, target)` using water-filling allocation.

        All uncapped sources get the same number of words per unit of weight. Assuming that exactly the k sources with
        the highest cap-to-weight ratio are uncapped gives a lower bound on that level, which is tight for the true k.
        """
        sources = materialized(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            "sources",
        )
        with_null_flag = sources.withColumn("is_null", F.isnull("source"))
        ranked = with_running_columns(
            with_null_flag, [], ["is_null", "source"], n=row_number()
        )
        weighted = ranked.withColumn("source_rank", F.col("n") - 1).withColumns(
            {
                "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
                "cap": F.col("source_size") * self._layout.max_epochs,
            }
        )
        weighted = materialized(weighted, "weights")
        active = weighted.filter("weight > 0").withColumn(
            "tightness", -F.col("cap") / F.col("weight")
        )
        sums = with_running_columns(
            active,
            [],
            ["tightness", "n"],
            weights=running_sum("weight"),
            caps=running_sum("cap"),
        )
        total = (
            sources.agg(F.sum("source_size")).scalar()
            if total_words is None
            else F.lit(total_words)
        )
        capped_words = active.agg(F.sum("cap")).scalar() - F.col("caps")
        levels = sums.select(((total - capped_words) / F.col("weights")).alias("level"))
        level = levels.agg(F.max("level")).first()[0] or 0.0
        return weighted.select(
            "source",
            "source_size",
            F.least(F.col("weight") * level, "cap").alias("target"),
        )

    def _blocks(self) -> DataFrame:
        """Order each source's documents randomly and split them into spans at `block` boundaries."""
        block_size = self._layout.block_words
        doc_offsets = _with_cumulative_words(
            self._sizes.filter("size > 0"), uniform(self._layout.seed, "doc")
        )
        doc_start = F.col("end") - F.col("size")
        block_start = F.col("block") * block_size
        span_start = F.greatest(doc_start, block_start)
        span_end = F.least("end", block_start + block_size)
        block_ids = F.sequence(
            _div(doc_start, block_size), _div(F.col("end") - 1, block_size)
        )
        return doc_offsets.withColumn("block", F.explode(block_ids)).select(
            "source",
            "block",
            "doc",
            (span_start - block_start).alias("offset"),
            (span_start - doc_start).alias("start"),
            (span_end - span_start).alias("length"),
        )

    def _quotas(self) -> DataFrame:
        """Return the target `words`, blocks per epoch and total block `quota` for each contributing source."""
        block_size = self._layout.block_words
        words = F.col("words")
        source_size = F.col("source_size")
        active = self.sources.withColumn(
            "words", F.round("target").cast("long")
        ).filter("words > 0")
        epoch_blocks = _div(source_size + block_size - 1, block_size)
        quota = _div(words, source_size) * epoch_blocks + _div(
            words % source_size + block_size - 1, block_size
        )
        return active.withColumns({"epoch_blocks": epoch_blocks, "quota": quota})

    def _shard_counts(self) -> DataFrame:
        """Compute `(source, shard, count)` by randomly permuting the blocks of all quotas across the output slots."""
        quotas = with_running_columns(
            self._quotas(), [], ["source"], end=running_sum("quota")
        )
        n_slots = quotas.agg(F.sum("quota")).first()[0] or 1
        chunk_starts = F.sequence(
            F.col("end") - F.col("quota"), F.col("end") - 1, F.lit(_TICKETS_PER_ROW)
        )
        quota_blocks = (
            quotas.select("source", "end", F.explode(chunk_starts).alias("first"))
            .repartition(SHUFFLE_PARTITIONS.value(quotas.sparkSession), "first")
            .withColumn(
                "ticket",
                F.explode(
                    F.sequence(
                        "first", F.least(F.col("first") + _TICKETS_PER_ROW, "end") - 1
                    )
                ),
            )
        )
        slot = permute_index(F.col("ticket"), F.lit(n_slots), F.lit(self._layout.seed))
        return quota_blocks.groupBy(
            "source", _div(slot, self._layout.shard_blocks).alias("shard")
        ).count()

    def _slots(self) -> DataFrame:
        """Assign a `block` to each slot. A source's n-th draw in an epoch is block n of that epoch's permutation.

        No block repeats until all of the source's blocks have been used. A trailing partial block stays last in each
        epoch, so the final draw can stop exactly at the target.
        """
        block_size = self._layout.block_words
        seed = F.lit(self._layout.seed)
        counts = materialized(self._shard_counts(), "counts")
        draw_index = F.explode(
            F.sequence(F.col("end") - F.col("count"), F.col("end") - 1)
        )
        cumulative_counts = with_running_columns(
            counts, ["source"], ["shard"], end=running_sum("count")
        )
        draws = skew_aware_join(
            cumulative_counts, self._quotas(), ["source"]
        ).withColumn("draw", draw_index)

        epoch = _div(F.col("draw"), F.col("epoch_blocks"))
        index = F.col("draw") % F.col("epoch_blocks")
        n_full_blocks = _div(F.col("source_size"), block_size)
        block = F.when(
            index < n_full_blocks, permute_index(index, n_full_blocks, F.col("order"))
        ).otherwise(index)
        remaining_words = (
            F.least("source_size", F.col("words") - epoch * F.col("source_size"))
            - index * block_size
        )
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(seed, "source", "draw"), "source"
        )
        return draws.withColumn("order", F.xxhash64(seed, "source", epoch)).select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source",
            epoch.alias("epoch"),
            block.alias("block"),
            F.least(remaining_words, F.lit(block_size)).alias("block_length"),
        )


def _with_cumulative_words(sizes: DataFrame, sort_key: Column) -> DataFrame:
    """Add `end`, the inclusive running word count within each source, ordered by the random number `sort_key`.

    Each source is split into even range buckets on `sort_key`, so no single task has to sort an entire source.
    """
    buckets_per_unit = SHUFFLE_PARTITIONS.value(sizes.sparkSession)
    bucketed = sizes.withColumns(
        {"turn": sort_key, "slice": F.floor(sort_key * buckets_per_unit)}
    )
    totals = bucketed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    offset = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col(
        "words"
    )
    bucket_running_sum = F.sum("size").over(
        Window.partitionBy("source", "slice").orderBy("turn", "doc")
    )
    joined = skew_aware_join(
        bucketed,
        totals.select("source", "slice", offset.alias("before")),
        ["source", "slice"],
    )
    return joined.select(
        *sizes.columns, (F.col("before") + bucket_running_sum).alias("end")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
