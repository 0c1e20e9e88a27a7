"""The analytics and load jobs, each a DataFrame plan over warehouse tables."""
