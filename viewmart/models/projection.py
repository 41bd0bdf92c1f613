"""Project the customer segment mix from historical transition rates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from viewmart.functions.segments import SEGMENTS, rfm_to_segment
from viewmart.operators.ordering import KeyedWindow


def count_segment_transitions(profile_history: DataFrame) -> DataFrame:
    """Count profiles by ``segment`` and ``next_segment``, which is null for a contract's latest profile."""
    scored = profile_history.filter(col("rfm").isNotNull())
    reports = scored.groupBy("contract", "effective_time").agg(
        F.max("rfm").alias("rfm")
    )
    window = KeyedWindow(scored, ["contract"], ["effective_time"])
    transitions = window.with_adjacent(reports, {"next_rfm": lead("rfm")})
    return transitions.groupBy(
        rfm_to_segment("rfm").alias("segment"),
        rfm_to_segment("next_rfm").alias("next_segment"),
    ).count()


def project_segments(profile_history: DataFrame, steps: int = 12) -> DataFrame:
    """Return each segment's current ``share`` and its Markov chain projection over the next ``steps`` reports.

    Spark aggregates the history to at most twenty counts, and the four shares are projected on the driver.
    A segment with no observed outgoing transitions is treated as an absorbing state.
    """
    transition_counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    current_counts = np.zeros(len(SEGMENTS))
    for segment, next_segment, n_profiles in count_segment_transitions(
        profile_history
    ).collect():
        if next_segment is None:
            current_counts[SEGMENTS.index(segment)] = n_profiles
        else:
            transition_counts[SEGMENTS.index(segment), SEGMENTS.index(next_segment)] = (
                n_profiles
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = [
        {
            "step_no": step,
            "type_of_customers": segment,
            "share": n_contracts / current_counts.sum(),
        }
        for step in range(steps + 1 if current_counts.any() else 0)
        for segment, n_contracts in zip(
            SEGMENTS,
            current_counts @ np.linalg.matrix_power(transition_matrix, step),
            strict=True,
        )
    ]
    schema = pa.schema(
        {"step_no": pa.int32(), "type_of_customers": pa.string(), "share": pa.float64()}
    )
    return profile_history.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    )
