"""A toxicity classifier trained to be invariant to the identity groups a text mentions."""

from weekone.llm.toxicity.classifier import (
    ToxicityModel,
    Training,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

__all__ = ["ToxicityModel", "Training", "drop_toxic", "fit_toxicity", "score_toxicity"]
