"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

If a source's target is 1.4 times its size, each document gets one copy, and a second with
probability 0.4. Independent sampling would miss the target due to variance. Pivotal sampling
instead pairs two undecided documents and randomly transfers mass (expected words) between them
until one is decided, preserving their total and each inclusion probability (Deville and Tillé,
"Unequal probability sampling without replacement through a splitting method", 1998). Each small
group leaves one undecided document, and those are combined in a tree reduction, so a source of any
size is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from roadledger.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from roadledger.llm.prefix_sums import with_prefix_sums
from roadledger.operators.frames import union_all
from roadledger.runtime.scratch import materialize

FAN_IN = 64

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""
    weight = lit(float(default))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
        weight = lit([float(value) for value in cycle])[
            (col("rank") % len(cycle)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its `copies`.

    The budget, `share` of all words, is allocated to sources by weight. Each target is capped at
    `max_repeats` times the source's size, and the excess is redistributed by weight. A source's
    sampled size differs from its target by at most half of its last undecided document, which is
    rounded to the nearest whole copy.

    The result is deterministic given the rows and `seed`. Null is treated as a regular source. Null
    and empty texts get no copies. Rows with the same source and id, even a null id, are sampled as
    one unit. Texts are counted in full, and empty input returns no rows.
    """
    return plan_mix_from_sizes(
        with_word_counts(docs), weight_fn, share, max_repeats, seed
    )


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add `size`, the word count of the full text. A null text has no words."""
    return docs.withColumn("size", F.size(split_words(col("text"))).cast("long"))


def plan_mix_from_sizes(
    sized_docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix like `plan_mix`, using a precomputed `size` in words, tokens or any other unit.

    The input is read twice and needs no text column, so stored sizes avoid recounting. Rows with a
    null or zero size get no copies.
    """
    plan_col = unique_column_name(sized_docs, "_plan")
    plan = _plan(sized_docs, weight_fn, share, max_repeats, seed).select(
        "source", "doc_id", struct("source_size", "target", "copies").alias(plan_col)
    )
    planned = _null_safe_left_join(sized_docs, plan, "source", "doc_id")
    copies = when(col("size") > 0, col(plan_col)["copies"]).otherwise(0)
    return with_struct_fields(planned, col(plan_col).withField("copies", copies)).drop(
        plan_col
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged as often as `plan_mix` specifies.

    Words are counted once. The second pass only checks that each text has at least one word.
    """
    plan = _plan(with_word_counts(docs), weight_fn, share, max_repeats, seed)
    non_empty_docs = docs.where(col("text").rlike(WORD_PATTERN))
    wrapped = non_empty_docs.select("source", "doc_id", struct("*").alias("row"))
    planned = _null_safe_left_join(wrapped, plan, "source", "doc_id")
    return planned.select(inline(array_repeat("row", col("copies"))))


def _plan(
    sized_docs: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute `source_size`, `target` and `copies` for each distinct (`source`, `doc_id`)."""
    size = zeroifnull(F.sum("size")).alias("size")
    units = materialize(sized_docs.groupBy("source", "doc_id").agg(size))
    sources = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    targets = materialize(
        _with_targets(materialize(weight_fn(sources)), share, max_repeats)
    )

    rate = least(try_divide("target", "source_size"), lit(float(max_repeats)))
    unit_rates = _null_safe_left_join(units, targets, "source").withColumn("rate", rate)
    max_source_units = targets.agg(F.max("members")).first()[0] or 1
    extra = _sample_extra_copies(unit_rates, max_source_units, seed).withColumn(
        "extra", lit(1)
    )
    copies = (floor("rate") + zeroifnull("extra")).cast("int").alias("copies")
    rounded = _null_safe_left_join(unit_rates, extra, "source", "doc_id")
    return rounded.select("source", "doc_id", "source_size", "target", copies)


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add `target`, finding the scale (words per unit weight) where capped targets fill the budget.

    Sources reach their caps in order of cap / weight. Assuming that all preceding sources are
    capped gives a lower bound on the scale, which is exact for the first uncapped source.
    """
    weight = col("weight")
    cap = col("source_size") * max_repeats
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    sort_keys = [cap / weight, col("source")]
    cumulative = with_prefix_sums(
        sources.where(weight > 0), sort_keys, capped=cap, spent=weight
    )
    remaining_weight = greatest(lit(total_weight or 0) - col("spent"), weight)
    scale = (
        cumulative.agg(
            F.max((share * (total_size or 0) - col("capped")) / remaining_weight)
        ).first()[0]
        or 0
    )
    return sources.withColumn("target", least(weight * scale, cap.cast("double")))


def _sample_extra_copies(
    unit_rates: DataFrame, max_source_units: int, seed: int
) -> DataFrame:
    """Sample the (`source`, `doc_id`) keys that get one copy more than floor(`rate`)."""
    mass = ((col("rate") - floor("rate")) * col("size")).alias("mass")
    undecided = unit_rates.where(mass > 0).select(
        "source",
        col("members").alias("groups"),
        struct("doc_id", "size", mass).alias("unit"),
    )
    selected = []
    for level in count(1):
        random_key = xxhash64(lit(seed), lit(level), "source", "unit.doc_id")
        n_groups = ceil(col("groups") / FAN_IN)
        outcomes = materialize(
            undecided.groupBy(
                "source", n_groups.alias("groups"), pmod(xxhash64(random_key), n_groups)
            )
            .agg(
                sort_array(
                    collect_list(struct(random_key.alias("luck"), "unit"))
                ).alias("queue")
            )
            .select("source", "groups", _pivotal_sample(col("queue")).alias("outcome"))
        )
        selected.append(
            outcomes.select("source", explode("outcome.won").alias("doc_id"))
        )
        undecided = outcomes.select(
            "source", "groups", col("outcome.holder").alias("unit")
        )
        if FAN_IN**level >= max_source_units:
            break
    rounded_up = undecided.where(2 * col("unit.mass") >= col("unit.size"))
    return union_all([*selected, rounded_up.select("source", "unit.doc_id")])


def _pivotal_sample(queue: Column) -> Column:
    """Run pivotal sampling, returning the undecided unit (`holder`) and selected ids (`won`)."""

    def pivotal_step(state: Column, entry: Column) -> Column:
        current, incoming = state["holder"], entry["unit"]
        mass = current["mass"] + incoming["mass"]
        lower = greatest(mass - incoming["size"], lit(0))
        upper = least(mass, current["size"])
        draw = shiftrightunsigned(xxhash64(entry["luck"], lit(1)), 11) / 2.0**53
        # Move the current unit's mass to its upper or lower bound, preserving its expected value.
        current_gains = draw * (upper - lower) < current["mass"] - lower
        pair = when(current_gains, array(current, incoming)).otherwise(
            array(incoming, current)
        )
        return evaluate_once(
            pair, lambda units: transfer_mass(state["won"], units[0], units[1], mass)
        )

    def transfer_mass(
        selected: Column, receiver: Column, donor: Column, mass: Column
    ) -> Column:
        saturated = build_state(
            donor, mass - receiver["size"], concat(selected, array(receiver["doc_id"]))
        )
        return when(mass >= receiver["size"], saturated).otherwise(
            build_state(receiver, mass, selected)
        )

    def build_state(unit: Column, mass: Column, selected: Column) -> Column:
        return struct(
            unit.withField("mass", mass).alias("holder"), selected.alias("won")
        )

    first_unit = queue[0]["unit"]
    initial_state = build_state(
        first_unit, first_unit["mass"], array().cast("array<long>")
    )
    return aggregate(F.slice(queue, 2, F.size(queue)), initial_state, pivotal_step)


def _null_safe_left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on `keys`, treating null keys as equal."""
    right_keys = {key: unique_column_name(left, f"_{key}") for key in keys}
    conditions = [col(key).eqNullSafe(col(right_keys[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_keys), conditions, "left").drop(
        *right_keys.values()
    )
