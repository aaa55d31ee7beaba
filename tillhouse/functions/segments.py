"""Customer segmentation based on recency, frequency and monetary (RFM) scores."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SegmentRule(NamedTuple):
    """A segment label and its inclusive (min, max) range for each RFM score."""

    label: str
    r_score: tuple[int, int]
    f_score: tuple[int, int]
    m_score: tuple[int, int]


# Published segments and their score ranges, in priority order. The first matching rule applies.
PUBLISHED_RULES = (
    SegmentRule("Champions", (4, 5), (4, 5), (4, 5)),
    SegmentRule("Loyal customers", (3, 5), (4, 5), (1, 5)),
    SegmentRule("Potential Loyalists", (3, 5), (2, 3), (2, 5)),
    SegmentRule("New customers", (4, 5), (1, 2), (1, 5)),
    SegmentRule("Promising", (3, 5), (1, 2), (1, 2)),
    SegmentRule("Need Attention", (2, 3), (2, 3), (2, 5)),
    SegmentRule("Long time big buy", (1, 2), (1, 5), (4, 5)),
    SegmentRule("Small basket size", (3, 5), (1, 5), (1, 2)),
    SegmentRule("At risk", (1, 2), (1, 2), (1, 5)),
    SegmentRule("Hibernating", (1, 1), (1, 2), (1, 5)),
)
FALLBACK_SEGMENT = "Others"

# In PUBLISHED_RULES, the broader "At risk" shadows "Hibernating". Evaluate the narrower rule first so both can match.
DOCUMENTED_RULES = (*PUBLISHED_RULES[:-2], PUBLISHED_RULES[-1], PUBLISHED_RULES[-2])


def segment(rules: Sequence[SegmentRule] = PUBLISHED_RULES) -> Column:
    """Return the label of the first rule matching ``r_score``, ``f_score`` and ``m_score``, or the fallback segment."""
    labels = [
        F.when(
            F.col("r_score").between(*rule.r_score)
            & F.col("f_score").between(*rule.f_score)
            & F.col("m_score").between(*rule.m_score),
            rule.label,
        )
        for rule in rules
    ]
    return F.coalesce(*labels, F.lit(FALLBACK_SEGMENT))
