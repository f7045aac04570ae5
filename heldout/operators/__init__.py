"""DataFrame operators: splits, profiles, scalers, encoders, projections, model fits, metrics."""
