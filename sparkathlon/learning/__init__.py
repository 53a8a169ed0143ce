"""Model training on Spark, using MLlib estimators where suitable and custom map-reduce algorithms otherwise."""
