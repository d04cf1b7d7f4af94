"""Job-level reports underlying the gauges: failures, stuck jobs and data volumes."""
