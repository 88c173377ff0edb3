"""Rating, grouping and forecasting models fitted to the stored matches."""
