"""Models trained on the mart: segmentation, recommendations, predictions and anomaly scores."""
