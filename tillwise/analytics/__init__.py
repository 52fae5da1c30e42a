"""Reports and audits over cleaned or raw data. This package never writes warehouse tables."""
