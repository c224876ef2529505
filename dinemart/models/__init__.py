"""Models trained on visit data: ratings, spend, retention, demand and segmentation."""
