"""Graph algorithms over the fleet, where two hosts share an edge if an alert rule references both.

A gateway may be adjacent to a third of the fleet, so skewed joins on a host use ``salted_join``. Iterations are
checkpointed, which keeps query plans short and limits recomputation to a few steps if an executor is lost.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.lists import distinct_field_values
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.ordering import with_global_row_number
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Rules with more hosts than this are never expanded into pairwise edges.
NARROW_RULE_HOSTS = 32

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class WideRules:
    """Rules that reference many hosts (hyperedges), stored in ``members`` as (``rule``, ``hostid``) rows.

    Graph traversal only needs ``members``. Neighbour sums must count each host once even if several rules lead to it,
    so hosts in exactly the same wide rules are grouped into a *cohort*, and sets of cohorts are encoded as bitmaps.
    """

    members: DataFrame

    @cached_property
    def cohorts(self) -> DataFrame:
        """Mapping from each ``hostid`` to its ``cohort``, numbered consecutively."""
        # Identify each host's set of rules by a 128-bit fingerprint to avoid collecting the set.
        fingerprint_columns = [
            F.bit_xor(F.xxhash64(F.lit(seed), "rule")).alias(seed)
            for seed in ("high", "low")
        ]
        fingerprints = materialize(
            self.members.groupBy("hostid").agg(*fingerprint_columns)
        )
        cohort_ids = with_global_row_number(
            fingerprints.select("high", "low").distinct(), ["high", "low"], "cohort"
        )
        return materialize(
            salted_join(
                fingerprints, cohort_ids, ["high", "low"], spread_by=["hostid"]
            ).select("hostid", "cohort")
        )

    @cached_property
    def reach(self) -> DataFrame:
        """Adjacency bitmaps: per ``cohort`` and ``block`` of 64 cohorts, ``bits`` marks those it shares a rule with."""
        rule_cohorts = salted_join(
            self.members, self.cohorts, ["hostid"], spread_by=["rule"]
        ).select("rule", "cohort")
        rule_cohorts = materialize(rule_cohorts.distinct())
        rule_bitmaps = rule_cohorts.groupBy("rule", _bitmap_block("cohort")).agg(
            F.bit_or(_bitmap_mask("cohort")).alias("bits")
        )
        cohort_bitmaps = salted_join(
            rule_cohorts, rule_bitmaps, ["rule"], spread_by=["cohort"]
        )
        return materialize(
            cohort_bitmaps.groupBy("cohort", "block").agg(
                F.bit_or("bits").alias("bits")
            )
        )

    def sum_over_neighbours(self, amounts: DataFrame) -> DataFrame:
        """Sum ``amount`` over all cohorts in each host's adjacency bitmap, excluding the host's own amount."""
        host_amounts = self.cohorts.join(amounts, "hostid")
        cohort_totals = host_amounts.groupBy("cohort").agg(
            F.sum("amount").alias("total")
        )
        block_totals = cohort_totals.groupBy(_bitmap_block("cohort")).agg(
            F.collect_list(F.struct(_bitmap_mask("cohort"), "total")).alias("totals")
        )
        masked_sum = F.expr(
            "aggregate(totals, totals[0].total * 0, (sum, t) -> sum + if(bits & t.bit = 0, 0, t.total))"
        )
        adjacent_blocks = salted_join(
            self.reach, block_totals, ["block"], spread_by=["cohort"]
        )
        neighbour_totals = adjacent_blocks.groupBy("cohort").agg(
            F.sum(masked_sum).alias("total")
        )
        host_totals = salted_join(
            host_amounts,
            neighbour_totals,
            ["cohort"],
            spread_by=["hostid"],
            census=self.cohorts,
        )
        return host_totals.selectExpr("hostid", "total - amount AS amount")

    def without_covered(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose hosts have no wide rule in common."""
        edges = salted_join(
            edges, self.cohorts, ["hostid"], "left", spread_by=["neighbour"]
        )
        edges = salted_join(
            edges,
            self.cohorts.toDF("neighbour", "other"),
            ["neighbour"],
            "left",
            spread_by=["hostid"],
        )
        edge_columns = ["hostid", "neighbour"]
        edges = salted_join(
            edges.select("*", _bitmap_block("other")),
            self.reach,
            ["cohort", "block"],
            "left",
            spread_by=edge_columns,
        )
        return edges.filter(
            F.coalesce(F.col("bits").bitwiseAND(_bitmap_mask("other")), F.lit(0)) == 0
        ).select(*edge_columns)


@dataclass(frozen=True)
class HostGraph:
    """Undirected host graph. ``links`` holds (``hostid``, ``neighbour``) edges from narrow rules in both directions."""

    hosts: DataFrame
    links: DataFrame
    wide: WideRules | None

    @cached_property
    def _narrow_only(self) -> DataFrame:
        return (
            materialize(self.wide.without_covered(self.links))
            if self.wide
            else self.links
        )

    def sum_over_neighbours(self, amounts: DataFrame) -> DataFrame:
        """Return (``hostid``, ``amount``) rows that sum, per host, to the total amount of its distinct neighbours."""
        edge_amounts = salted_join(
            self._narrow_only, amounts, ["hostid"], spread_by=["neighbour"]
        )
        messages = edge_amounts.select(F.col("neighbour").alias("hostid"), "amount")
        return (
            messages.union(self.wide.sum_over_neighbours(amounts))
            if self.wide
            else messages
        )

    def offer_to_neighbours(self, labels: DataFrame) -> DataFrame:
        """Propagate labels one hop, returning (``hostid``, ``label``) rows that include each host's minimum neighbour label."""
        edge_labels = salted_join(
            self.links, labels, ["hostid"], spread_by=["neighbour"]
        )
        messages = edge_labels.select(F.col("neighbour").alias("hostid"), "label")
        if not self.wide:
            return messages
        rule_labels = salted_join(
            self.wide.members, labels, ["hostid"], spread_by=["rule"]
        )
        min_labels = rule_labels.groupBy("rule").agg(F.min("label").alias("label"))
        return messages.union(
            salted_join(
                self.wide.members, min_labels, ["rule"], spread_by=["hostid"]
            ).drop("rule")
        )


def build_graph(hosts: DataFrame, triggers: DataFrame) -> HostGraph:
    """Build the graph over ``hosts``, excluding any host that a rule references but ``hosts`` does not contain."""
    host_ids = hosts.select("hostid")
    rules, metrics = materialize_with_metrics(
        triggers.select(
            "triggerid",
            F.sort_array(distinct_field_values("hosts", "hostid")).alias("named"),
        )
        .filter("size(named) > 1")
        .groupBy("named")
        .agg(F.min("triggerid").alias("rule")),
        widest=F.max(F.size("named")),
    )
    is_narrow = F.size("named") <= NARROW_RULE_HOSTS
    edges = (
        rules.filter(is_narrow)
        .select(F.explode("named").alias("hostid"), "named")
        .select(
            "hostid",
            F.explode(F.array_remove("named", F.col("hostid"))).alias("neighbour"),
        )
    )
    edges = salted_join(
        edges, host_ids, ["hostid"], "left_semi", spread_by=["neighbour"]
    )
    edges = salted_join(
        edges,
        host_ids.toDF("neighbour"),
        ["neighbour"],
        "left_semi",
        spread_by=["hostid"],
    ).distinct()

    wide_rules = None
    if (metrics["widest"] or 0) > NARROW_RULE_HOSTS:
        members = rules.filter(~is_narrow).select(
            "rule", F.explode("named").alias("hostid")
        )
        wide_rules = WideRules(
            materialize(
                salted_join(
                    members, host_ids, ["hostid"], "left_semi", spread_by=["rule"]
                )
            )
        )
    return HostGraph(
        host_ids, materialize(edges.select("hostid", "neighbour")), wide_rules
    )


def compute_degrees(graph: HostGraph) -> DataFrame:
    """Return each host's degree (its number of distinct neighbours) as ``links``."""
    ones, zeros = (
        graph.hosts.withColumn("amount", F.lit(amount).cast("bigint"))
        for amount in (1, 0)
    )
    return (
        graph.sum_over_neighbours(ones)
        .union(zeros)
        .groupBy("hostid")
        .agg(F.sum("amount").alias("links"))
    )


def find_connected_components(graph: HostGraph) -> DataFrame:
    """Label each host with its component's ``group_id`` (the minimum host id) and ``group_size``."""
    edges = graph.links
    if graph.wide:
        hubs = graph.wide.members.groupBy("rule").agg(F.min("hostid").alias("hub"))
        edges = edges.union(
            salted_join(
                graph.wide.members, hubs, ["rule"], spread_by=["hostid"]
            ).select("hostid", "hub")
        )
    labelled = graph.hosts.join(
        connected_components(edges).withColumnRenamed("node", "hostid"),
        "hostid",
        "left",
    )
    return labelled.selectExpr(
        "hostid",
        "coalesce(component, hostid) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_shortest_paths(graph: HostGraph, sources: DataFrame) -> DataFrame:
    """Return each host's nearest source and its distance in hops, breaking ties by the lowest source id.

    Runs a breadth-first search that materializes only the frontier at each step. The graph is undirected, so a
    frontier's neighbours are either unvisited or in the last two frontiers.
    """
    source_hosts = graph.hosts.join(
        sources.select("hostid").distinct(), "hostid", "left_semi"
    )
    frontiers = [
        materialize(
            source_hosts.select(
                "hostid", F.col("hostid").alias("label"), F.lit(0).alias("hops")
            )
        )
    ]
    for hops in count(1):
        candidates = graph.offer_to_neighbours(frontiers[-1].drop("hops")).withColumn(
            "hops", F.lit(hops)
        )
        for visited in frontiers[-2:]:
            candidates = candidates.unionByName(visited)
        nearest = candidates.groupBy("hostid").agg(
            F.min("label").alias("label"), F.min("hops").alias("hops")
        )
        frontier, frontier_size = materialize_with_count(
            nearest.filter(F.col("hops") == hops)
        )
        if not frontier_size:
            break
        frontiers.append(frontier)
    files = [file for frontier in frontiers for file in frontier.inputFiles()]
    reachable = graph.hosts.sparkSession.read.schema(frontiers[0].schema).parquet(
        *files
    )
    return graph.hosts.join(reachable, "hostid", "left").selectExpr(
        "hostid", "hops", "label AS nearest_source"
    )


def compute_page_rank(
    graph: HostGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each host's degree (``links``) and PageRank ``score``, redistributing isolated hosts' scores evenly."""
    degrees, metrics = materialize_with_metrics(
        compute_degrees(graph),
        hosts=F.count("*"),
        unlinked=F.count_if(F.col("links") == 0),
    )
    num_hosts = max(metrics["hosts"], 1)
    # An isolated host receives only the base score common to all hosts, so that score can be computed on the driver.
    base_score = 1 / num_hosts
    linked_hosts = degrees.filter("links > 0")
    scores = linked_hosts.withColumn("score", F.lit(base_score))
    # Iterations within one query plan reuse the shuffle of the edges. Wide rules read the scores several times, so
    # the plan would grow exponentially without a checkpoint after every iteration.
    checkpoint_interval = 1 if graph.wide else _CHECKPOINT_INTERVAL
    for iteration in range(1, iterations + 1):
        base_score = (
            1 - damping + damping * base_score * metrics["unlinked"]
        ) / num_hosts
        scores = (
            graph.sum_over_neighbours(
                scores.selectExpr("hostid", "score / links AS amount")
            )
            .unionByName(linked_hosts, allowMissingColumns=True)
            .groupBy("hostid")
            .agg(
                F.max("links").alias("links"),
                (F.sum("amount") * damping + base_score).alias("score"),
            )
        )
        if iteration % checkpoint_interval == 0:
            scores = materialize(scores)
    return scores.union(
        degrees.filter("links = 0").withColumn("score", F.lit(base_score))
    )


def _bitmap_block(cohort_column: str) -> Column:
    return F.shiftright(cohort_column, 6).alias("block")


def _bitmap_mask(cohort_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({cohort_column} & 63))").alias("bit")
