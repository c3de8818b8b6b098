"""Models for forecasting, propensity scoring, segmentation, recommendations and causal inference."""
