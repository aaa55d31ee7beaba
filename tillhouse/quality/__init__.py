"""Data quality checks for the incoming feed and audits of the warehouse tables."""
