"""Sources and sinks: input tables, warehouse tables and shared scratch space."""
