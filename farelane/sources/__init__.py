"""Sources and sinks: input tables, queue messages, CSV exports, stored tables and the webhook."""
