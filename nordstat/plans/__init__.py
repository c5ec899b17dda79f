"""Job plans: ingestion, staging, marts, reports, analytics and builds."""
