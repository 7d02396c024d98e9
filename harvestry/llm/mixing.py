"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue containing its documents once per epoch, reshuffled every epoch. A queued
document's virtual finish time is its source's cumulative word count, including that document,
divided by the source's target. Sorting by it keeps sources in proportion in any range of the mix.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.tables import (
    explode_partition_ids,
    deduplicate_by_key,
    materialize,
    with_running_totals,
)
from harvestry.llm.words import WORD_PATTERN

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Plan a mix of whole documents, limited to ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (0 if unlisted) or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times its source's size; the excess is redistributed to the others by weight.

    Returns one row per document with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (words selected, including repeats), ``source`` and ``offsets`` (the starting word offset of
    each copy in the mix). Null or blank texts have size 0 and are never selected. Null is treated
    as a regular source. Ties in finish time are broken by source, and shuffling uses a hash of id,
    epoch and seed, so results are deterministic. Rows with a null id are dropped, and duplicate ids
    keep the row with the most words. Other columns are ignored, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "give weights and a budget of 0 or more, and at least one epoch"
        )
    word_count = F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
    doc_sizes = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        word_count.cast("long").alias("size"),
        F.col(source_col).cast("string").alias("source"),
    )
    doc_sizes = deduplicate_by_key(
        materialize(doc_sizes, "document-sizes"), "doc_id", greatest_by="size"
    )
    budget = budget_share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)

    sources = _allocate_word_budget(
        _summarize_sources(doc_sizes, weights), budget, max_epochs
    )
    sources = sources.withColumnRenamed("source", "name")
    doc_sizes = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
    selected = _order_by_virtual_finish(doc_sizes, max_epochs, seed).filter(
        F.col("mix_end") <= budget
    )
    offsets = F.sort_array(F.collect_list(F.col("mix_end") - F.col("size"))).alias(
        "offsets"
    )
    plan = doc_sizes.join(selected.groupBy("doc_id").agg(offsets), "doc_id", "left")
    plan = plan.withColumn(
        "offsets", F.coalesce("offsets", F.array().cast("array<long>"))
    )
    selected_words = (F.col("size") * F.size("offsets")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", selected_words, "source", "offsets"
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Return the document rows, repeated and ordered according to the mix plan."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("row"))
    copies = plan.select("doc_id", F.explode("offsets").alias("offset"))
    return rows.join(copies, "doc_id").orderBy("offset").select("row.*")


def _summarize_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size, row number, weight and inclusive cumulative word count."""
    sources = with_running_totals(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        [F.col("source").asc_nulls_last()],
        number=F.lit(1).cast("long"),
        words_through=F.col("source_size"),
    )
    return sources.withColumn("weight", _source_weight(weights))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_cycle = F.lit([float(weight) for weight in weights])
        return F.get(weight_cycle, ((F.col("number") - 1) % len(weights)).cast("int"))
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    fallback_weight = F.when(
        F.col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return F.coalesce(F.try_element_at(weight_map, "source"), fallback_weight)


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget in proportion to weight, capped at each source's capacity.

    Uses water-filling: with sources sorted by descending capacity per weight, each split point
    gives a candidate level (words per unit of weight) that assumes all later sources are exhausted.
    No candidate exceeds the true level and the correct split attains it, so the maximum is used.
    """
    capacity = F.col("source_size") * max_epochs
    weighted = sources.filter("weight > 0")
    sort_keys = [(capacity / F.col("weight")).desc(), "number"]
    candidates = with_running_totals(
        weighted, sort_keys, open=capacity, open_weight=F.col("weight")
    )
    exhausted_capacity = (candidates.agg(F.max("open")).first()[0] or 0) - F.col("open")
    level = (
        candidates.agg(
            F.max((budget - exhausted_capacity) / F.col("open_weight"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), level * F.col("weight"))
    )


def _order_by_virtual_finish(
    doc_sizes: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return each queued copy with ``mix_end``, its inclusive cumulative word count in the mix.

    Queues are concatenated and summed over range partitions, so a large source spans many tasks.
    """
    copies = doc_sizes.select(
        "doc_id",
        "size",
        "number",
        "target",
        ((F.col("words_through") - F.col("source_size")) * max_epochs).alias(
            "queue_start"
        ),
        explode_partition_ids(max_epochs).alias("epoch"),
    )
    sort_keys = [
        "number",
        "epoch",
        F.xxhash64("doc_id", "epoch", F.lit(seed)),
        "doc_id",
    ]
    queued = with_running_totals(copies, sort_keys, queue_end=F.col("size"))
    finish_time = ((F.col("queue_end") - F.col("queue_start")) / F.col("target")).alias(
        "finish"
    )
    scheduled = queued.filter("size > 0 AND target > 0").select(
        "doc_id", "size", "number", finish_time
    )
    return with_running_totals(
        scheduled, ["finish", "number", "doc_id"], mix_end=F.col("size")
    )
