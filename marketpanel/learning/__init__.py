"""Machine learning models for name matching, market segmentation and forecasting."""
