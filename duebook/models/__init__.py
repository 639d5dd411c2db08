"""Payment-propensity models: features, splits, fitting, scoring, evaluation and explanation."""
