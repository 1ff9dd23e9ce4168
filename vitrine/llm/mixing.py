"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998) in pure Spark SQL.

A source's target implies a fractional number of copies of each of its documents. Each document gets the integer part,
and the fractional part times its size becomes its sampling mass. Each step randomly transfers mass between two
documents, preserving the total and the expected values, until one reaches its capacity (an extra copy) or zero. The
other carries over to the next step. Steps run in groups of bounded size, and the undecided documents are regrouped in
a tree reduction until one residual remains per source, so no aggregation is larger than one sampling group. All random
draws are hash-based, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from vitrine.llm.tables import (
    DOCUMENT_KEY,
    attach,
    document_key,
    explode_range,
    alias_columns,
    deduplicate_rows,
    null_to_empty,
    get_shuffle_partitions,
)
from vitrine.operators.frames import union_by_name, sum_or_zero
from vitrine.operators.skew import broadcast_if_small, join_with_lookup
from vitrine.sources.scratch import materialize, temp_scratch_folder

MAX_COPIES = 3
SAMPLING_GROUP_SIZE = 64

_REPEATS_PER_CHUNK = 4096

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_CANDIDATE_TYPE = (
    "struct<lot: long, doc: long, variant: long, room: double, mass: double>"
)
_SAMPLING_STATE_TYPE = (
    f"struct<open: {_CANDIDATE_TYPE}, filled: array<{_CANDIDATE_TYPE}>>"
)


def fixed_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name. Unlisted and null sources get ``default_weight``."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    )


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Return a transform that assigns the ``cycle`` weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = asc_nulls_last("source")
        partitioned = materialize(
            sources.repartitionByRange(sort_order).withColumn(
                "range", spark_partition_id()
            )
        )
        sizes = dict(partitioned.groupBy("range").count().collect())
        partition_offsets = lit(
            list(
                accumulate(
                    (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
                )
            )
        )
        rank = (
            partition_offsets[col("range")]
            + row_number().over(Window.partitionBy("range").orderBy(sort_order))
            - 1
        )
        return partitioned.select(
            *sources.columns,
            lit(list(map(float, cycle)))[rank % len(cycle)].alias("weight"),
        )

    return assign_weights


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate the budget across sources by weight, redistributing the excess until no source exceeds its cap."""
    weight = col("weight")
    cap = max_copies * col("source_size")
    budget_per_weight = 0.0
    while True:
        is_capped = cap <= weight * budget_per_weight
        capped_total, uncapped_weight = sources.agg(
            sum_or_zero(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_budget_per_weight = (
            (budget - capped_total) / uncapped_weight
            if uncapped_weight
            else budget_per_weight
        )
        if next_budget_per_weight <= budget_per_weight:
            return least(cap, weight * budget_per_weight)
        budget_per_weight = next_budget_per_weight


def _pivotal_sampling_step(state: Column, candidate: Column, seed: int) -> Column:
    """Merge a candidate into the sampling state: the undecided document (``open``) and those selected (``filled``)."""
    pivot = state["open"]
    total_mass = pivot["mass"] + candidate["mass"]
    max_mass = least(pivot["room"], total_mass)
    min_mass = greatest(lit(0.0), total_mass - candidate["room"])
    uniform_draw = (
        xxhash64(pivot["variant"], candidate["variant"], lit(seed)) / 2.0**64 + 0.5
    )
    pivot_gains_mass = uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        remainder = donor.withField("mass", total_mass - recipient["room"])
        recipient_selected_state = struct(
            *alias_columns(
                open=remainder, filled=array_append(state["filled"], recipient)
            )
        )
        donor_rejected_state = state.withField(
            "open", recipient.withField("mass", total_mass)
        )
        return when(
            total_mass >= recipient["room"], recipient_selected_state
        ).otherwise(donor_rejected_state)

    return when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _sample_extra_copies(
    docs_with_targets: DataFrame,
    max_docs_per_source: int,
    heat_size: int,
    seed: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the keys of the documents sampled for one extra copy beyond the integer part of ``due``."""
    random_key = xxhash64("variant", lit(seed))
    capacity = col("size").cast("double")
    candidate = struct(
        random_key, *DOCUMENT_KEY, capacity, capacity * (col("due") % 1)
    ).cast(_CANDIDATE_TYPE)
    initial_group = pmod(random_key, ceil(col("n_documents") / heat_size))
    candidates = docs_with_targets.select(
        "source_key", *alias_columns(heat=initial_group, open=candidate)
    ).where("open.mass > 0")

    initial_state = struct(col("field")[0], array()).cast(_SAMPLING_STATE_TYPE)
    result = aggregate(
        F.slice("field", 2, F.size("field")),
        initial_state,
        lambda acc, x: _pivotal_sampling_step(acc, x, seed),
    )
    selected_dfs = []
    n_candidates = max_docs_per_source
    while n_candidates > 1:
        groups = candidates.groupBy("source_key", "heat").agg(
            sort_array(collect_list("open")).alias("field")
        )
        group_results = materialize(
            groups.select("source_key", "heat", result.alias("result")), scratch_dir
        )
        selected_dfs.append(group_results.select(inline("result.filled")))
        candidates = group_results.select(
            "source_key", floor(col("heat") / heat_size).alias("heat"), "result.open"
        )
        n_candidates = math.ceil(n_candidates / heat_size)
    residuals = candidates.select("open.*").where("2 * mass >= room")
    return union_by_name(*selected_dfs, residuals).select(*DOCUMENT_KEY)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    heat_size: int = SAMPLING_GROUP_SIZE,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix, up to ``max_copies``.

    A budget of ``scale`` times the total word count is split across sources by weight. Each output row also has the
    document's ``size`` in words, its ``source_size``, its source's ``target``, and the number of words sampled
    (``taken``). Each source's final residual is rounded to the nearest whole copy, so its sampled word count differs
    from its target by at most half a document.

    A null source is treated as its own source, and null text has size 0. Rows with the same ID, text and source are
    grouped into one document with ``n_rows`` rows. Each of those rows gets ``copies`` copies and ``n_extra`` of them
    get one more, so the error bound holds for any number of duplicates; ``taken`` is their total. Other input columns
    are ignored.
    """
    size = regexp_count(null_to_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", *alias_columns(**document_key("source"), size=size)
    )
    # Use a non-null join key so that the null source still matches its target.
    source_key = concat_ws("=", lit("source"), "source").alias("source_key")
    with temp_scratch_folder(docs.sparkSession) as scratch_dir:
        materialize_temp = partial(materialize, parent=scratch_dir)
        distinct_docs = materialize_temp(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
        )
        totals = alias_columns(
            source_size=F.sum(col("size") * col("n_rows")), n_documents=count("*")
        )
        sources = materialize_temp(
            weights(distinct_docs.groupBy("source").agg(*totals))
        )
        n_words, max_docs_per_source = sources.agg(
            sum_or_zero("source_size"), zeroifnull(F.max("n_documents"))
        ).first()
        target = _allocate_budget(sources, scale * n_words, max_copies).alias("target")
        targets = sources.select(source_key, "source_size", "n_documents", target)
        docs_with_targets = join_with_lookup(
            distinct_docs.select("*", source_key),
            targets,
            "source_key",
            "inner",
            spread_by="variant",
        )
        docs_with_targets = docs_with_targets.withColumn(
            "due", zeroifnull(try_divide("target", "source_size")) * col("n_rows")
        )
        extra_copies = _sample_extra_copies(
            docs_with_targets, max_docs_per_source, heat_size, seed, scratch_dir
        ).withColumn("extra", lit(1))
        total_copies = floor("due") + zeroifnull("extra")
        n_rows = col("n_rows")
        allocation_cols = alias_columns(
            copies=floor(total_copies / n_rows).cast("int"),
            n_extra=total_copies % n_rows,
            taken=total_copies * col("size"),
        )
        docs_with_extras = docs_with_targets.join(extra_copies, DOCUMENT_KEY, "left")
        return materialize(
            docs_with_extras.select(
                *distinct_docs.columns, "source_size", "target", *allocation_cols
            )
        )


def _replicate_documents(docs: DataFrame, count_col: str) -> DataFrame:
    """Repeat each document ``count_col`` times with a zero-based ``row_no``, spreading large counts across tasks."""
    chunks = docs.withColumn(
        "row_no", explode(sequence(lit(0), col(count_col) - 1, lit(_REPEATS_PER_CHUNK)))
    )
    row_numbers = sequence(
        "row_no", least(count_col, col("row_no") + _REPEATS_PER_CHUNK) - 1
    )
    return chunks.repartition(
        get_shuffle_partitions(chunks), "variant", "row_no"
    ).withColumn("row_no", explode(row_numbers))


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row, with per-row ``copies`` and ``taken`` values."""
    copies = col("copies") + (col("row_no") < col("n_extra")).cast("int")
    rows = _replicate_documents(plan, "n_rows").withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
    return rows.drop("n_rows", "n_extra", "row_no")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, adding or overwriting a zero-based ``copy_no`` column.

    For a document with duplicate rows, all ``n_extra`` copies come from a single row.
    """
    key = document_key("source")
    docs_with_copies = attach(
        docs, key, plan.select(*key, col("copies").alias("copy_no"))
    )
    mixed = docs_with_copies.where("copy_no > 0").withColumn(
        "copy_no", explode_range(col("copy_no"))
    )
    extra_copy_plan = plan.where("n_extra > 0").select(*key, "copies", "n_extra")
    if extra_copy_plan.isEmpty():
        return mixed
    rows = (
        docs.drop("copy_no")
        .select(*alias_columns(row=struct("*"), **key))
        .join(broadcast_if_small(extra_copy_plan), DOCUMENT_KEY)
    )
    return mixed.union(
        _replicate_documents(deduplicate_rows(rows), "n_extra").select(
            "row.*", "copies"
        )
    )
