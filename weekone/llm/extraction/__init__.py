"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes."""

from weekone.llm.extraction.boosting import BoostedTrees
from weekone.llm.extraction.extractor import default_model, extract_text, fit_extractor

__all__ = ["BoostedTrees", "default_model", "extract_text", "fit_extractor"]
