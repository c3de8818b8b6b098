"""Removal-effect attribution: estimate the registrations that would be lost without each event type.

Visitor journeys are modeled as a first-order Markov chain whose states are event keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillmark.functions.clock import is_completed
from tillmark.functions.ids import flag
from tillmark.functions.measures import safe_divide, total
from tillmark.operators.elimination import selected_inverse
from tillmark.operators.sequences import scan_sequences
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.vocabulary import REGISTRATION

# Probabilities below this threshold are treated as floating-point error.
_EPSILON = 1e-14


def count_journey_transitions(event_log: DataFrame, run: Run) -> DataFrame:
    """Count transitions from ``source`` to ``target``, up to each visitor's first registration.

    A journey's first transition has a null source. Drop-offs have no terminal transition.
    """
    events = event_log.filter(is_completed(run)).select(
        "gio_id", "event_time", "event_id", "event_key"
    )
    scanned = scan_sequences(
        events.dropna().distinct(),
        ["gio_id"],
        ["event_time", "event_id"],
        sum_before={"registrations": flag(col("event_key") == REGISTRATION)},
        last_before={"source": col("event_key")},
    )
    journey_events = scanned.filter(col("registrations") == 0)
    return journey_events.groupBy("source", col("event_key").alias("target")).agg(
        count("*").alias("steps")
    )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """For each state, compare the baseline registration probability with that if the state ended the journey.

    The loss is the probability of reaching the state times the probability of registering from it.
    With Z the inverse of (diag(visits) - transition counts), this is Z[state, registration] divided by
    Z[state, state] and by the number of journeys. Only these entries are needed, and sparse elimination
    computes them without forming the rest of Z.
    """
    transitions = materialize(transitions, "journey-steps")
    source, target = col("source"), col("target")
    num_journeys, num_registrations = transitions.agg(
        *(
            total(when(condition, col("steps")))
            for condition in (source.isNull(), target == REGISTRATION)
        )
    ).first()
    states = (
        transitions.filter(target != REGISTRATION)
        .groupBy(target.alias("row"))
        .agg(F.sum("steps").alias("visits"))
    )

    matrix = (
        transitions.dropna()
        .select(
            source.alias("row"), target.alias("column"), (-col("steps")).alias("value")
        )
        .union(states.select("row", "row", "visits"))
        .union(states.select(lit(REGISTRATION), "row", lit(0.0)))
    )
    column, value = col("column"), col("value")
    entries = selected_inverse(matrix, last=REGISTRATION).groupBy("row")
    losses = entries.agg(
        safe_divide(
            *(total(when(column == key, value)) for key in (REGISTRATION, col("row")))
        )
    )

    probability_without = (num_registrations - col("lost")) / max(num_journeys, 1)
    return (
        states.join(losses.toDF("row", "lost"), "row")
        .select(
            col("row").alias("event_key"),
            "visits",
            lit(num_registrations / max(num_journeys, 1)).alias("base_probability"),
            when(probability_without > _EPSILON, probability_without)
            .otherwise(0.0)
            .alias("probability_without"),
        )
        .withColumn(
            "share_kept", safe_divide("probability_without", "base_probability")
        )
    )
