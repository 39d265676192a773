"""DataFrame -> DataFrame operators: corpus preparation, statistics, features, models, explanations."""
