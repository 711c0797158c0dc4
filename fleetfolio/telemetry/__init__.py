"""Electric-fleet telemetry: cleaning, the star schema, serving, audits and analytics."""
