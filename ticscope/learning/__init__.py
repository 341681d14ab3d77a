"""Machine learning models for gameplay telemetry and questionnaire responses."""
