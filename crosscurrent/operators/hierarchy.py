"""Roll up metrics through a reporting hierarchy of any depth, which may contain cycles.

A full transitive closure grows quadratically with depth. Pointer doubling instead keeps
one row per entity per pass, and needs only log2(depth) passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.operators.hot_keys import join_skewed
from crosscurrent.operators.reshape import annual_totals, sum_columns
from crosscurrent.schema import DEFAULT_CHANNEL_PAIR, Keys
from crosscurrent.sources.scratch import Materializer, checkpoint, workspace

# Materialize totals after this many passes to limit query plan size and recomputation.
_PASSES_PER_PLAN = 4


def roll_up_hierarchy(
    wide: DataFrame,
    entities: DataFrame,
    metrics: Keys = tuple(DEFAULT_CHANNEL_PAIR.metrics),
) -> DataFrame:
    """Sum metrics by year over each listed entity and its descendants, counting each member once.

    ``n_reporting`` counts the members with rows in that year. Entities in the same cycle share their totals.
    """
    measures = ["n_reporting", *metrics]
    yearly = annual_totals(wide, metrics).join(entities, "entity_id", "left_semi")
    yearly = yearly.withColumn("n_reporting", F.lit(1).cast("long")).select(
        "entity_id", "yr", *measures
    )
    with workspace(wide.sparkSession) as materialize:
        ancestor_tables, cycle_ancestors = _build_ancestor_tables(entities, materialize)
        if cycle_ancestors is None:
            return checkpoint(
                _propagate_totals(yearly, ancestor_tables, measures, materialize)
            )

        yearly = materialize(yearly)
        cycles = _label_cycles(cycle_ancestors, materialize)
        entity_to_cycle = join_skewed(
            cycle_ancestors,
            cycles.withColumnRenamed("entity_id", "ancestor"),
            ["ancestor"],
        )
        cycle_totals = (
            yearly.join(entity_to_cycle, "entity_id")
            .groupBy("loop", "yr")
            .agg(*sum_columns(measures))
        )
        acyclic_totals = _propagate_totals(
            yearly, ancestor_tables, measures, materialize
        ).join(cycles, "entity_id", "left_anti")
        return checkpoint(
            acyclic_totals.unionByName(
                join_skewed(cycles, cycle_totals, ["loop"]).drop("loop")
            )
        )


def _double_ancestor_distance(
    ancestors: DataFrame, materialize: Materializer
) -> DataFrame:
    """Advance each entity's ``ancestor`` from n to 2n levels up, tracking the ``lowest`` id along the path."""
    next_ancestors = ancestors.toDF("ancestor", "further", "further_lowest")
    return materialize(
        join_skewed(ancestors, next_ancestors, ["ancestor"]).select(
            "entity_id",
            F.col("further").alias("ancestor"),
            F.least("lowest", "further_lowest").alias("lowest"),
        )
    )


def _build_ancestor_tables(
    entities: DataFrame, materialize: Materializer
) -> tuple[list[DataFrame], DataFrame | None]:
    """Build tables of ancestors 1, 2, 4, ... levels up, until every path has reached a root or a cycle.

    The second result maps each entity whose path reaches a cycle to a member of that cycle; it is
    ``None`` if there are no cycles. The set of ancestors shrinks each pass until only cycle members remain.
    """
    edges = entities.select(
        "entity_id",
        F.col("parent_id").alias("ancestor"),
        F.col("parent_id").alias("lowest"),
    )
    known_ids = entities.select(F.col("entity_id").alias("ancestor"))
    ancestor_tables = [
        materialize(join_skewed(edges, known_ids, ["ancestor"]).select(edges.columns))
    ]
    n_ancestors = None
    while True:
        prev_n_ancestors = n_ancestors
        n_ancestors = ancestor_tables[-1].select("ancestor").distinct().count()
        if not n_ancestors:
            return ancestor_tables[:-1], None
        if n_ancestors == prev_n_ancestors:
            return ancestor_tables[:-2], ancestor_tables[-1]
        ancestor_tables.append(
            _double_ancestor_distance(ancestor_tables[-1], materialize)
        )


def _label_cycles(cycle_ancestors: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the entities in cycles, with ``loop`` set to the lowest id in each entity's cycle."""
    members = materialize(
        cycle_ancestors.join(
            cycle_ancestors.select(F.col("ancestor").alias("entity_id")).distinct(),
            "entity_id",
        )
    )
    # An entity's ``lowest`` equals its own id only once its path covers the entire cycle.
    has_converged = F.count_distinct("lowest") == F.count_if(
        F.col("lowest") == F.col("entity_id")
    )
    while not members.agg(has_converged).first()[0]:
        members = _double_ancestor_distance(members, materialize)
    return members.select("entity_id", F.col("lowest").alias("loop"))


def _propagate_totals(
    totals: DataFrame,
    ancestor_tables: list[DataFrame],
    measures: Keys,
    materialize: Materializer,
) -> DataFrame:
    """Add each entity's totals to its ancestor in each table in turn, doubling the depth covered per pass."""
    for pass_index, ancestors in enumerate(ancestor_tables):
        if pass_index and pass_index % _PASSES_PER_PLAN == 0:
            totals = materialize(totals)
        target_ids = F.explode(F.array("entity_id", "ancestor"))
        contributions = (
            totals.join(ancestors, "entity_id", "left")
            .withColumn("entity_id", target_ids)
            .dropna(subset="entity_id")
        )
        totals = contributions.groupBy("entity_id", "yr").agg(*sum_columns(measures))
    return totals
