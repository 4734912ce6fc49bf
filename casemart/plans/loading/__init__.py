"""ETL jobs that load raw feeds through staging into the warehouse."""
