"""Sample documents to match target source weights, where a document may belong to several sources.

Documents with the same set of sources form a pattern. Allocation is a min-cost flow of words from patterns to source
quotas, in which each additional pass over a pattern costs more than the previous one. Text is therefore repeated only
when no less-repeated text can fill the quota, even after rerouting flow between sources. The flow is solved on one row
per pattern and applied to documents by comparing a seeded hash with a cutoff, which avoids shuffling the text.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column
from chronoloom.llm.expressions import WORD_PATTERN, text_or_empty
from chronoloom.llm.rows import join_results, unique_column_name
from chronoloom.scratch import materialize

Source = str | None
SourcePattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_NUM_FILL_CANDIDATES = 64
_ROUTE_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "share": pa.float64(),
    }
)
_PLAN_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "passes": pa.int32(),
        "rest": pa.int64(),
        "routes": pa.list_(_ROUTE_TYPE),
    },
)


def mix_sources(
    docs: DataFrame,
    sources: ColumnOrName,
    weights: Weights,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    size: ColumnOrName | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Compute how many copies of each whole document to include in the mix.

    `sources` is an array column of each document's sources. `weights` maps sources to weights (default 0), or is a
    callable that builds that mapping from all sources, sorted by code point with null last. The budget is
    `budget_share` of the total size, measured in words unless `size` provides another measure, such as token counts.
    Raises `ValueError` if there are more than `max_patterns` distinct source sets, since the plan is solved on the
    driver and broadcast.

    Adds `size`, `copies` (0 to `max_repeats`), `taken` (`size` * `copies`) and `routes`, which lists for each of the
    document's sources its `source_size`, its `target` and the `share` of `taken` attributed to it.

    Null is treated as a regular source. Documents with no sources, or with null or empty text, get zero copies.
    Duplicate rows are each counted and get the same number of copies. The result depends on ids, texts and `seed`,
    not on partitioning or row order. Empty input produces empty output.
    """
    size = (
        F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN))
        if size is None
        else column(size)
    )
    size = F.greatest(size.cast("long"), F.lit(0))
    pattern = F.sort_array(
        F.array_distinct(F.coalesce(column(sources).cast("array<string>"), F.array()))
    )
    key = F.to_json(pattern)
    sample_hash = F.xxhash64(F.lit(seed), id_col, text_col)
    doc_sizes_df = materialize(
        docs.select(key, pattern, sample_hash, size).toDF(
            "key", "pattern", "draw", "size"
        )
    )

    pattern_rows = (
        doc_sizes_df.groupBy("key", "pattern")
        .agg(F.sum("size"))
        .orderBy("key")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(pattern_rows) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} different sets of sources"
        )
    plan_rows = _build_sampling_plan(pattern_rows, weights, budget_share, max_repeats)
    plan_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, _PLAN_SCHEMA)
    )
    plan_df = materialize(
        plan_df.join(_plan_partial_pass(doc_sizes_df, plan_df), "key", "left")
    )

    def build_output_columns(plan: Column) -> dict[str, Column]:
        in_partial_pass = F.coalesce(
            (sample_hash < plan.cutoff) | F.array_contains(plan.fillers, sample_hash),
            F.lit(False),
        )
        copies = F.when(size > 0, plan.passes + in_partial_pass.cast("int")).otherwise(
            0
        )
        return {
            "size": size,
            "copies": copies,
            "taken": size * copies,
            "routes": plan.routes,
        }

    return join_results(docs, key, F.broadcast(plan_df), build_output_columns)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    copy_col = unique_column_name(mixed_df, "_copy")
    return mixed_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy_col)


def cyclic_weights(*weights: float) -> Weights:
    """Return a callable that assigns `weights` to the sources in order, cycling through them as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_budget(
    caps: Mapping[Source, int], weights: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap until no cap is exceeded."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    targets = dict.fromkeys(caps, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(
            caps[source], remaining_budget * active_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def solve_min_cost_flow(
    supply: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[SourcePattern]]:
    """Return the word count each source takes from each pattern, filling quotas as far as possible at minimum cost.

    Uses the successive shortest path algorithm. Only edges into a pattern have a cost, so all paths that start in
    the k-th pass over any pattern cost the same. Saturating them pass by pass is optimal for any cost that
    increases with k.
    """
    flow: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
    unmet_quotas = dict(quotas)
    blocked_sources = set()
    for _ in range(max_repeats):
        for pattern, available in supply.items():
            while available and (
                path := _find_augmenting_path(
                    pattern, flow, unmet_quotas, blocked_sources
                )
            ):
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                amount = min(
                    available,
                    unmet_quotas[path[-1][1]],
                    *(flow[source][supplier] for supplier, source in reverse_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] += amount
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= amount
                unmet_quotas[path[-1][1]] -= amount
                available -= amount
    return flow


def _find_augmenting_path(
    start: SourcePattern,
    flow: Mapping[Source, Counter[SourcePattern]],
    unmet_quotas: Mapping[Source, int],
    blocked_sources: set[Source],
) -> list[tuple[SourcePattern, Source]]:
    """Find (pattern, source) edges to an unmet quota by BFS. Each later edge reroutes flow from the previous source.

    Sources that cannot reach an unmet quota never regain such a path, so they are added to `blocked_sources`.
    """
    queue = [[(start, source)] for source in start if source not in blocked_sources]
    visited = set(start)
    for path in queue:
        if unmet_quotas[path[-1][1]]:
            return path
    for path in queue:
        for supplier in (
            supplier for supplier, n_words in flow[path[-1][1]].items() if n_words
        ):
            for source in (
                source
                for source in supplier
                if source not in visited and source not in blocked_sources
            ):
                visited.add(source)
                queue.append([*path, (supplier, source)])
                if unmet_quotas[source]:
                    return queue[-1]
    blocked_sources.update(visited)
    return []


def _build_sampling_plan(
    pattern_rows: Iterable[tuple],
    weights: Weights,
    budget_share: float,
    max_repeats: int,
) -> list[dict]:
    """Return each pattern's number of full `passes` and the words remaining (`rest`) for a final partial pass."""
    key_by_pattern = {tuple(pattern): key for key, pattern, _ in pattern_rows}
    supply = {tuple(pattern): n_words for _, pattern, n_words in pattern_rows}
    source_sizes: Counter[Source] = Counter()
    for pattern, n_words in supply.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    caps = {source: max_repeats * n_words for source, n_words in source_sizes.items()}
    targets = allocate_capped_budget(caps, weights, budget_share * sum(supply.values()))
    flow = solve_min_cost_flow(
        supply,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    plan_rows = []
    for pattern, n_words in supply.items():
        allocated = sum(flow[source][pattern] for source in pattern)
        passes, remainder = divmod(allocated, n_words or 1)
        routes = [
            (
                source,
                source_sizes[source],
                targets[source],
                flow[source][pattern] / (allocated or 1),
            )
            for source in pattern
        ]
        plan_rows.append(
            {
                "key": key_by_pattern[pattern],
                "passes": passes,
                "rest": remainder,
                "routes": routes,
            }
        )
    return plan_rows


def _get_cutoff_candidates(doc_sizes_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the sample hashes near each pattern's cutoff, and the part of `rest` left before the first (`room`).

    Hashes are uniform, so their leading bits split even the largest pattern into equal buckets, each smaller than one
    task's share of the data. Only the bucket totals are sorted.
    """
    bucket_bits = int(
        doc_sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed_df = doc_sizes_df.where("size > 0").withColumn(
        "range", F.shiftright("draw", 64 - bucket_bits)
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_bounds_df = (
        bucketed_df.groupBy("key", "range")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_docs"))
        .join(F.broadcast(plan_df.where("rest > 0").select("key", "rest")), "key")
        .withColumn(
            "room", F.col("rest") - F.zeroifnull(F.sum("size").over(preceding_window))
        )
        .where("room < size")
        .withColumn(
            "n_beyond",
            F.zeroifnull(
                F.sum(F.when(F.col("room") < 0, F.col("n_docs"))).over(preceding_window)
            ),
        )
        .where(F.col("n_beyond") < _NUM_FILL_CANDIDATES)
        .groupBy("key")
        .agg(
            F.min("range").alias("low"),
            F.max("range").alias("high"),
            F.max("room").alias("room"),
        )
    )
    candidates_df = bucketed_df.join(F.broadcast(bucket_bounds_df), "key").where(
        "range BETWEEN low AND high"
    )
    return candidates_df.groupBy("key", "room", "draw").agg(F.sum("size").alias("size"))


def _plan_partial_pass(doc_sizes_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Select the sample hashes for each pattern's partial pass: all those below `cutoff`, plus the `fillers`.

    The cutoff is the first document that does not fit. The documents just after it greedily fill the remaining
    capacity, and the smallest skipped one is added if that brings the total closer to the quota. The error is at most
    half the size of the cutoff document.
    """
    hash_window = Window.partitionBy("key").orderBy("draw")
    cutoffs_df = (
        _get_cutoff_candidates(doc_sizes_df, plan_df)
        .withColumn(
            "room", F.col("room") + F.col("size") - F.sum("size").over(hash_window)
        )
        .where("room < size")
        .withColumn("place", F.row_number().over(hash_window))
        .where(F.col("place") <= _NUM_FILL_CANDIDATES)
        .groupBy("key")
        .agg(
            F.min("draw").alias("cutoff"),
            F.max("room").alias("room"),
            F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("next"),
        )
    )

    def add_if_fits(state: Column, doc: Column) -> Column:
        remaining = state.room - doc.size
        fillers = F.array_append(state.fillers, doc.draw)
        return F.when(
            remaining >= 0, F.struct(remaining.alias("room"), fillers.alias("fillers"))
        ).otherwise(state)

    def add_smallest_if_closer(state: Column) -> Column:
        skipped = F.filter(
            "next", lambda doc: ~F.array_contains(state.fillers, doc.draw)
        )
        keyed_by_size = F.transform(
            skipped,
            lambda doc: F.struct(doc.size.alias("size"), doc.draw.alias("draw")),
        )
        smallest = F.array_min(keyed_by_size)
        reduces_error = smallest.size < 2 * state.room
        return F.when(
            reduces_error, F.array_append(state.fillers, smallest.draw)
        ).otherwise(state.fillers)

    initial_state = F.struct("room", F.array().cast("array<long>").alias("fillers"))
    return cutoffs_df.select(
        "key",
        "cutoff",
        F.aggregate("next", initial_state, add_if_fits, add_smallest_if_closer).alias(
            "fillers"
        ),
    )
