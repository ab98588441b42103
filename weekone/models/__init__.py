"""Models built on the features: outcome analysis, risk models, segmentation and outlier detection."""
