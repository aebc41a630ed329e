"""The baseline credit default model: training examples, fitting, scoring and validation."""
