"""Data quality checks for warehouse tables and incoming deliveries."""
