"""Segmentation, churn, failure risk and demand models trained on current Silver records."""
