"""Model training and scoring on QC data."""
