"""Load plans: jobs that build persisted datasets from raw tables and keep them up to date."""
