"""Resample sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same expected number of copies, whose fractional part is the
probability of one extra copy. Each pivotal step randomly transfers expected word count between two
undecided documents until one has probability 0 or 1. A step preserves each document's expectation and
the pair's total word count, so a source meets its target up to the one document left undecided at the
end. Steps run as a tree reduction: each node passes at most one undecided document to its parent, so
no task holds more than one node's worth of a source at a time.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptally.llm.tasks import Batches, broadcast_if_few, map_batches
from shoptally.operators import ordered
from shoptally.operators.joins import adaptive_join, broadcast_or_salted_join
from shoptally.storage import Folder, materialize, scratch_folder

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNDECIDED_FILTER = "chance > 0 AND chance < 1"


def compute_document_sizes(docs: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize one row per document: `doc_id`, `source`, `size` in words (0 for null text) and `unit` key."""
    word_count = coalesce(regexp_count(docs["text"], lit(_WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_unit_key(docs).alias("unit"),
        ),
        folder,
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = materialize(
        sizes.select("source", isnull("source").alias("is_null")).distinct()
    )
    numbered = ordered.with_running_aggregates(
        sources, [], ["is_null", "source"], number=ordered.count()
    )
    index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select("source", lit(list(weight_cycle))[index].alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate `budget` times the total word count by weight, returning `source`, `source_size` and `target`.

    Each target is capped at `max_copies` times the source size, and the excess is redistributed to the other
    sources by weight. Sources without a positive weight get a target of 0. Multiple weights for a source are summed.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        adaptive_join(totals, source_weights, ["source"], "left").fillna(0, ["weight"])
    )

    # Increasing the scale (words per unit weight) can only cap more sources, so this converges in a few iterations.
    cap = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, col("weight") * scale)).drop(
                "weight"
            )
        scale = next_scale


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Add `source_size`, `target` and the integer number of `copies` to the output of `compute_document_sizes`.

    The last undecided document in a source is rounded to the nearest count, so the sampled word count differs
    from the target by at most half that document's size. Random draws are hash-based, so the plan depends only
    on the rows and the seed, not on row order, partitioning or retries. Documents without words are never
    sampled. A null source is treated as its own source. Rows with the same id, source and text are sampled as
    one unit. Empty input produces empty output.
    """
    targets = compute_source_targets(sizes, weights, budget, max_copies)
    rate = when(col("mass") > 0, col("target") / col("source_size")).otherwise(0.0)
    num_leaves = ceil(col("documents") / fan_in)
    with scratch_folder(sizes.sparkSession, "mix") as scratch:
        units = materialize(
            sizes.groupBy("source", "unit").agg(F.sum("size").alias("mass")), scratch
        )
        units = broadcast_or_salted_join(units, targets, ["source"], ["unit"]).select(
            pmod(xxhash64("unit", lit(seed)), num_leaves).alias("node"),
            (rate - floor(rate)).alias("chance"),
            floor(rate).alias("sure_copies"),
            *("source", "unit", "mass", "source_size", "target"),
        )
        rounded = _round_in_tree(
            units, targets.agg(F.max(num_leaves)).first()[0] or 1, fan_in, seed, scratch
        )
        rounded = rounded.withColumn(
            "copies", col("sure_copies") + F.round("chance").cast("long")
        )
        plan = adaptive_join(sizes, rounded, ["source", "unit"])
        return materialize(
            plan.select(*sizes.columns, "source_size", "target", "copies")
        )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its number of `copies` in `plan`, preserving all columns."""
    copies = broadcast_if_few(
        materialize(
            plan.filter("copies > 0").select("source", "unit", "copies").distinct()
        )
    )
    sampled = docs.join(
        copies,
        docs["source"].eqNullSafe(copies["source"])
        & (_sampling_unit_key(docs) == copies["unit"]),
    )
    row = struct(docs["*"]).alias("row")
    return sampled.select(row, explode(sequence(lit(1), copies["copies"]))).select(
        "row.*"
    )


def _sampling_unit_key(docs: DataFrame) -> Column:
    return xxhash64(docs["doc_id"], docs["text"])


def _round_in_tree(
    units: DataFrame, num_nodes: int, fan_in: int, seed: int, scratch: Folder
) -> DataFrame:
    """Run pivotal sampling in each node, recursing up the tree until each source has at most one undecided unit."""
    draw = (
        shiftrightunsigned(xxhash64("source", "unit", lit(seed), lit(num_nodes)), 11)
        / 2.0**53
    )
    # Sort large documents first so that the remaining undecided one tends to be small.
    partitioned = units.withColumn("draw", draw).repartition("source", "node")
    partitioned = partitioned.sortWithinPartitions(
        "source", "node", desc("mass"), "unit"
    )
    sampled = materialize(
        map_batches(
            partitioned, _pivotal_sample_nodes, partitioned.schema.simpleString()
        ),
        scratch,
    )
    if num_nodes == 1:
        return sampled
    parent_units = sampled.filter(_UNDECIDED_FILTER).withColumn(
        "node", floor(col("node") / fan_in)
    )
    parent_results = _round_in_tree(
        parent_units, -(-num_nodes // fan_in), fan_in, seed, scratch
    )
    return sampled.filter(f"NOT ({_UNDECIDED_FILTER})").unionByName(parent_results)


def _pivotal_sample_nodes(batches: Batches) -> Iterator[list]:
    """Run pivotal sampling in one pass over rows sorted by source and node, buffering a single undecided row."""
    pending = None
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            if not 0 < row["chance"] < 1:
                output_rows.append(row)
                continue
            if pending and (pending["source"], pending["node"]) == (
                row["source"],
                row["node"],
            ):
                pending, row = _pivotal_step(pending, row)
            if pending:
                output_rows.append(pending)
            pending = row
        if output_rows:
            yield [[row[name] for row in output_rows] for name in batch.schema.names]
    if pending:
        yield [[value] for value in pending.values()]


def _pivotal_step(pending: dict, row: dict) -> tuple[dict, dict]:
    """Transfer expected word count between two rows until one is decided, and return (decided row, other row)."""

    def max_transfer(donor: dict, recipient: dict) -> float:
        return min(
            donor["mass"] * donor["chance"],
            recipient["mass"] * (1 - recipient["chance"]),
        )

    to_pending = max_transfer(row, pending)
    to_row = max_transfer(pending, row)
    donor, recipient = (
        (row, pending)
        if row["draw"] * (to_pending + to_row) < to_row
        else (pending, row)
    )
    expected_words = (
        donor["mass"] * donor["chance"] + recipient["mass"] * recipient["chance"]
    )
    recipient["chance"] = min(1.0, expected_words / recipient["mass"])
    donor["chance"] = max(0.0, (expected_words - recipient["mass"]) / donor["mass"])
    return (
        (recipient, donor)
        if expected_words >= recipient["mass"]
        else (donor, recipient)
    )
