"""RFM codes and their corresponding customer segments."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, get, lit

# All three-digit combinations of recency, frequency and monetary scores, each from 1 to 3.
RFM_CODES = tuple(100 * r + 10 * f + m for r, f, m in product((1, 2, 3), repeat=3))

# Segments in ascending code order. The quartiles of RFM_CODES are the inclusive upper bounds of all but the last.
SEGMENTS = ("lost customers", "potential loyalist", "loyal customers", "champions")
SEGMENT_THRESHOLDS = (131, 222, 312)


def rfm_to_segment(rfm_col: str) -> Column:
    """Map RFM codes to customer segments, preserving nulls."""
    code = col(rfm_col)
    segment_index = sum(
        (code > threshold).cast("int") for threshold in SEGMENT_THRESHOLDS
    )
    return get(lit(list(SEGMENTS)), segment_index)


def invert_recency_score(rfm_col: str) -> Column:
    """Invert the recency digit of an RFM code so that the most recent viewers score 3."""
    code = col(rfm_col)
    return (4 - floor(code / 100)) * 100 + code % 100
