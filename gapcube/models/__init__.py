"""Statistical models of the coverage of people, fitted on Spark."""
