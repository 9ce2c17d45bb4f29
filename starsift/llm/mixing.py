"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target assigns each of its documents the same fractional number of copies. Rounding them
independently would miss the target because of sampling variance. Instead, two undecided documents
are paired, and mass (in words) is transferred between them until one has an integer number of
copies. The direction is random, with probabilities that preserve both expected values, and total
mass is conserved. The undecided document is then paired with the next one, first within its leaf
and then up a reduction tree with bounded node size.

Only built-in Spark functions are used, and every random draw is a hash of the rows involved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.hashing import seeded_uniform
from starsift.llm.tables import materialize_stage
from starsift.operators.ranking import add_row_number_distributed
from starsift.plans.joins import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for word counts, so that mass transfers are exact.
_PARTS = 1 << 24
_REPEATS_AT_ONCE = 4096

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), weights[name]) for name in weights
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that repeats ``cycle`` over sources in code point order.

    The null source sorts last.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = lit(list(cycle))[((col("place") - 1) % len(cycle)).cast("int")]
        return add_row_number_distributed(sources, ["source"], "place").withColumn(
            "weight", weight
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 1,
    fan_in: int = 512,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    input row. Sizes are counts of words delimited by ASCII whitespace.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of sources, and ``share`` of the total
    word count is allocated in proportion to it. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed to the other sources. The last undecided document
    is rounded to the nearest integer, so each source is within half a document of its target.

    A null source forms its own group. Null texts and texts without words have size 0 and no copies.
    Duplicate rows count as separate documents, and empty input returns an empty result. Other
    columns only affect the random draws, which are independent of row order and partitioning.
    """
    plan = _compute_mix_plan(docs, weight_fn, share, max_copies, seed, fan_in)
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 1,
    fan_in: int = 512,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of copies :func:`plan_mix` assigns it."""
    plan = _compute_mix_plan(docs, weight_fn, share, max_copies, seed, fan_in)
    # A single string join key also matches null IDs and lets the join reuse the dedup shuffle.
    key = concat_ws(":", "row_hash", "doc_id").alias("key")
    copy_counts = materialize_stage(plan.filter("copies > 0").select(key, "copies"))
    rows = docs.select("doc_id", _row_hash(docs), struct("*").alias("row")).select(
        key, "row"
    )
    sampled = lookup_join(copy_counts, rows.dropDuplicates(["key"]), "key", "inner")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with ``source_size`` and ``weight`` columns.

    Uses water-filling: every source gets the same number of words per unit of weight, up to its
    cap. That level is raised until the uncapped sources account for all remaining words.
    """
    cap = col("source_size") * max_copies
    weight = col("weight").cast("double")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = max(level, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns to distinguish rows that share an ID.

    Null flags are included because Spark's hash functions skip nulls.
    """
    columns = [
        col("`{}`".format(name.replace("`", "``"))) for name in sorted(docs.columns)
    ]
    values = [column.cast("string") for column in columns]
    return xxhash64(*values, *map(isnull, columns)).alias("row_hash")


def _compute_mix_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Round duplicate rows as one sampling unit, then distribute its copies evenly among them."""
    if fan_in < 2:
        raise ValueError("a node of the tree must join at least two units")
    size = (
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint").alias("size")
    )
    units = materialize_stage(
        docs.groupBy("doc_id", _row_hash(docs), "source", size)
        .agg(count("*").alias("repeats"))
        .withColumn("unit", monotonically_increasing_id())
    )
    sources = materialize_stage(
        units.groupBy("source").agg(
            expr("sum(size * repeats) AS source_size"),
            ceil(count("*") / fan_in).alias("leaves"),
        )
    )
    targets = source_targets(weight_fn(sources), share, max_copies)
    targets = materialize_stage(
        targets.select("source", "source_size", "leaves", "target")
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    expected = lookup_join(units, targets, "source", null_safe=True).withColumn(
        "wanted", rate * col("repeats")
    )
    rounded_up = _tree_pivotal_sample(
        expected, sources.agg(F.max("leaves")).first()[0], seed, fan_in
    )

    # The join also spreads heavily duplicated rows across the cluster in batches. Remainder copies
    # go to the last duplicates, so the first one always has capacity for the extra copy.
    last = col("repeats") - 1
    batch_starts = explode(sequence(lit(0), last, lit(_REPEATS_AT_ONCE)))
    extras = rounded_up.select("extra", array("unit", lit(0)).alias("batch")).hint(
        "merge"
    )
    indices = explode(
        sequence("start", least(last, col("start") + _REPEATS_AT_ONCE - 1))
    )
    copies = "(floor(wanted) + turn) DIV repeats + if(turn = 0, zeroifnull(extra), 0)"
    return (
        expected.withColumn("start", batch_starts)
        .withColumn("batch", array("unit", "start"))
        .join(extras, "batch", "left")
        .withColumn("turn", indices)
        .withColumn("copies", expr(copies))
    )


def _tree_pivotal_sample(
    units: DataFrame, max_leaves: int | None, seed: int, fan_in: int
) -> DataFrame:
    """Select units for one ``extra`` copy. ``max_leaves`` is the leaf count of the widest tree."""
    capacity = col("size") * _PARTS
    draw = xxhash64(lit(seed), "row_hash")
    mass = F.round(col("wanted") % 1 * capacity).cast("bigint")
    candidate = struct(
        capacity.alias("room"), draw.alias("draw"), "unit", mass.alias("mass")
    )
    pending = units.filter(mass > 0).select(
        "source", pmod(draw, "leaves").alias("node"), candidate.alias("held")
    )

    selected, num_nodes = [], max_leaves or 1
    while True:
        # Process large documents first so that the one left undecided tends to be small.
        queue = sort_array(collect_list("held"), asc=False).alias("queue")
        outcome = _pivotal_sample(col("queue"), seed).alias("outcome")
        reduced = (
            pending.groupBy("source", "node")
            .agg(queue)
            .select("source", "node", outcome)
        )
        level = materialize_stage(reduced)
        selected.append(level.select(explode("outcome.full").alias("unit")))
        pending = level.select(
            "source", expr(f"node DIV {fan_in} AS node"), "outcome.held"
        )
        if num_nodes == 1:
            break
        num_nodes = (num_nodes + fan_in - 1) // fan_in
    selected.append(pending.filter("2 * held.mass >= held.room").select("held.unit"))
    return reduce(DataFrame.union, selected).withColumn("extra", lit(1))


def _pivotal_sample(queue: Column, seed: int) -> Column:
    """Run sequential pivotal sampling over the units of one tree node.

    Returns a struct of the undecided unit (``held``) and the IDs of units rounded up (``full``).
    """

    def pivot_step(acc: Column, other: Column) -> Column:
        pivot = acc["held"]
        total = pivot["mass"] + other["mass"]
        lower = greatest(total - other["room"], lit(0))
        upper = least(total, pivot["room"])
        draw = seeded_uniform(seed, pivot["draw"], other["draw"])
        new_mass = when(
            draw * (upper - lower) < pivot["mass"] - lower, upper
        ).otherwise(lower)

        def transfer_mass(new_mass: Column) -> Column:
            left = pivot.withField("mass", new_mass)
            right = other.withField("mass", total - new_mass)
            is_pivot_decided = (new_mass == 0) | (new_mass == pivot["room"])
            return when(is_pivot_decided, finalize(left, right)).otherwise(
                finalize(right, left)
            )

        def finalize(decided: Column, undecided: Column) -> Column:
            appended = array_append(acc["full"], decided["unit"])
            selected = when(decided["mass"] > 0, appended).otherwise(acc["full"])
            return struct(undecided.alias("held"), selected.alias("full"))

        return transform(array(new_mass), transfer_mass)[0]

    initial = struct(
        queue[0].alias("held"), array().cast("array<bigint>").alias("full")
    )
    return aggregate(F.slice(queue, 2, F.size(queue)), initial, pivot_step)
