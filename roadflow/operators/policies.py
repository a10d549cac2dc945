"""Traffic policies: rules that scale travel time for selected regimes and times of day."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    col,
    count,
    explode,
    floor,
    log,
    when,
)

from roadflow import road
from roadflow.functions.clock import LAST_SLOT
from roadflow.functions.columns import typed_literal, sum_or_zero, weighted_mean
from roadflow.functions.measures import is_speeding
from roadflow.operators.intervals import SLOT_KEYS, with_slot

# Scenario names for the historical data and the no-intervention forecast.
HISTORY_SCENARIO = "original"
CONTROL_SCENARIO = "no_solution"


@dataclass(frozen=True)
class Policy:
    """Scales travel time by ``multiplier`` for ``clusters`` in slots ``slot_lo`` to ``slot_hi``."""

    name: str
    multiplier: float
    clusters: tuple[int, ...]
    slot_lo: int = 0
    slot_hi: int = LAST_SLOT


CONTROL_POLICY = Policy(CONTROL_SCENARIO, 1.0, clusters=(0, 1, 2))

# The five policies compared in a study.
STANDARD_POLICIES = (
    CONTROL_POLICY,
    Policy("increase_police_presence", 1.15, clusters=(2,), slot_lo=79),
    Policy("plus_5_speed_limit", 0.91, clusters=(1, 2)),
    Policy("minus_5_speed_limit", 1.09, clusters=(1, 2)),
    Policy("extra_lane", 0.75, clusters=(0, 1)),
)

# Policy screening groups travel times into log-scale bins about 1% wide.
_BINS_PER_LOG_UNIT = 100

_POLICIES_TYPE = "array<struct<name string, multiplier double, clusters array<int>, slot_lo int, slot_hi int>>"


def policies_from_rules(rules: DataFrame, max_policies: int = 10_000) -> list[Policy]:
    """Collect a rule table into a list of policies.

    Policies are embedded in query plans as a literal, so this raises ValueError if the table has
    more than ``max_policies`` rows.
    """
    rows = rules.take(max_policies + 1)
    if len(rows) > max_policies:
        raise ValueError(
            f"Expected at most {max_policies} policies; raise max_policies for more."
        )
    return [
        Policy(
            row.policy_name,
            row.multiplier,
            tuple(row.clusters),
            row.slot_lo,
            row.slot_hi,
        )
        for row in rows
    ]


def apply_scenarios(
    df: DataFrame, policies: Sequence[Policy] = STANDARD_POLICIES
) -> DataFrame:
    """Replicate each row per policy, adding ``scenario``, ``touched`` and ``multiplier``.

    ``touched`` is true if the policy covers both the row's ``cluster_num`` and its
    ``interval_index``; otherwise the multiplier is 1.
    """
    rules = typed_literal([asdict(policy) for policy in policies], _POLICIES_TYPE)
    rule = col("rule")
    in_slot_range = col("interval_index").between(rule.slot_lo, rule.slot_hi)
    is_affected = in_slot_range & array_contains(rule.clusters, col("cluster_num"))
    return df.withColumn("rule", explode(rules)).select(
        *df.columns,
        rule["name"].alias("scenario"),
        is_affected.alias("touched"),
        when(is_affected, rule.multiplier).otherwise(1.0).alias("multiplier"),
    )


def evaluate_policies(labelled: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Estimate each policy's effect on each sensor's observed travel times and speeding.

    Vehicles are pre-aggregated before the policies are applied. A vehicle that speeds under one
    multiplier also speeds under every smaller one, so its speed can be reduced to the largest
    multiplier under which it speeds.
    """
    multipliers = typed_literal(
        sorted({1.0, *(p.multiplier for p in policies)}), "array<double>"
    )
    speeding_multipliers = F.filter(
        multipliers, lambda m: is_speeding(col("velocity") / m)
    )
    aggregated = (
        with_slot(labelled)
        .withColumn("speeds_up_to", array_max(speeding_multipliers))
        .groupBy(*SLOT_KEYS, "cluster_num", "speeds_up_to")
        .agg(count("*").alias("rows"), F.sum("travel_time").alias("minutes"))
    )
    row_count = col("rows")
    multiplier = col("multiplier")
    return (
        apply_scenarios(aggregated, policies)
        .groupBy("sensor_id", col("scenario").alias("policy_name"))
        .agg(
            F.sum(row_count).alias("vehicles"),
            sum_or_zero(when(col("touched"), row_count)).alias("touched"),
            (F.sum(col("minutes") * multiplier) / F.sum(row_count)).alias(
                "average_time"
            ),
            sum_or_zero(when(multiplier <= col("speeds_up_to"), row_count)).alias(
                "speeders"
            ),
        )
    )


def select_fastest_policies(
    labelled: DataFrame, policies: Sequence[Policy], top_n: int
) -> list[Policy]:
    """Return the ``top_n`` policies with the lowest mean travel time on historical data, best first.

    As in the forecast, the multiplier is applied to log travel time for congested vehicles.
    """
    time_bin = floor(log("travel_time") * _BINS_PER_LOG_UNIT)
    binned = (
        with_slot(labelled)
        .groupBy("interval_index", "cluster_num", time_bin.alias("pool"))
        .agg(count("*").alias("vehicles"), avg("travel_time").alias("minutes"))
    )
    minutes = col("minutes")
    multiplier = col("multiplier")
    is_congested = col("cluster_num") == road.CONGESTED_REGIME
    adjusted_time = when(is_congested, F.pow(minutes, multiplier)).otherwise(
        minutes * multiplier
    )
    ranking = (
        apply_scenarios(binned, policies)
        .groupBy(col("scenario").alias("policy_name"))
        .agg(F.round(weighted_mean(adjusted_time, "vehicles"), 9).alias("average_time"))
        .orderBy("average_time", "policy_name")
    )
    policies_by_name = {policy.name: policy for policy in policies}
    return [policies_by_name[row.policy_name] for row in ranking.take(top_n)]
