"""DataFrame operators: exploration, features, binning, models and validation."""
