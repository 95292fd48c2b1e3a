"""DataFrame -> DataFrame building blocks of the daily fact."""
