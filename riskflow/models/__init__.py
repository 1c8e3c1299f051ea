"""Feature encoding, boosted-tree training, hyperparameter tuning and daily incremental learning."""
