"""Models trained on warehouse data: purchase propensity, recommendations and buyer segmentation."""
