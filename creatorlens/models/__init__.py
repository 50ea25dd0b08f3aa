"""View-prediction models: splits, metrics, estimators, search and bundles."""
