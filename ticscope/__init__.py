"""Game telemetry and player-experience analytics on Apache Spark."""
