"""Option pricing and implied volatility queries."""
