"""Machine learning models trained on warehouse data: segmentation, redemptions, unit prices and amount anomalies."""
