"""Statistics and models for exchange rate movements."""
