"""The regime, accident-risk and speed models: fitting, scoring and evaluation."""
