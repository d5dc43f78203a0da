"""Jobs that span multiple tables: refresh, replay, reconciliation and the daily run."""
