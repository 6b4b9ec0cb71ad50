"""Data quality: staging checks, post-build assertions and the ledger of check results."""
