"""Jobs that load uploads, staged samples, questionnaires and scores into the model."""
