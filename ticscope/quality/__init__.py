"""Jobs that validate and enforce the model's constraints."""
