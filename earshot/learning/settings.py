"""Hyperparameters of the cohort model. The defaults are the values used for campaigns."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelSettings:
    """Settings for factorising play counts and clustering the user factors.

    With ``implicit``, a play count is the confidence that a song is liked, and unplayed songs are
    weak negative feedback. Otherwise, counts are explicit ratings and unplayed songs are missing.
    """

    rank: int = 10
    factor_iterations: int = 5
    regularisation: float = 0.01
    implicit: bool = False
    cohorts: int = 240
    cluster_iterations: int = 20
    seed: int = 1

    def __post_init__(self):
        if min(self.rank, self.factor_iterations, self.cluster_iterations) < 1:
            raise ValueError("rank and iterations must be at least 1")
        if self.regularisation <= 0:
            raise ValueError("regularisation must be positive")
        if self.cohorts < 2:
            raise ValueError("there must be at least 2 cohorts")


EXPLICIT_SETTINGS = ModelSettings()
IMPLICIT_SETTINGS = ModelSettings(implicit=True)

# Candidate cohort counts for model selection.
COHORT_COUNTS = (180, 200, 230, 240, 260, 280, 300)
