"""Meta-blocking for entity resolution on Spark: generate candidate pairs from overlapping blocks."""

from pairsieve.plans.metablocking import (
    block_filtering,
    candidate_pairs,
    comparison_preprocessing,
    node_pruning,
)
from pairsieve.session import build_session
from pairsieve.settings import LEGACY, STANDARD, UNFILTERED, WIDE, Settings

__all__ = [
    "LEGACY",
    "STANDARD",
    "UNFILTERED",
    "WIDE",
    "Settings",
    "build_session",
    "candidate_pairs",
]
