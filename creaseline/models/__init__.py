"""Statistical and machine-learning models fitted on distributed data."""
