"""Prediction and segmentation models trained on warehouse data."""
