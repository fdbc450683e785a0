"""Direction models trained on Spark: linear regression, neural networks and gradient-boosted trees."""
