"""DataFrame -> DataFrame steps: cleaning, profiling, sampling, transforms, outliers, metrics, models."""
