"""Build the investment universe from the panel: correct sectors, screen assets, apply quotas."""
