"""Portfolio, payment and contact analytics, implemented as transformations on silver tables."""
