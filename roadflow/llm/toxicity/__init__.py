"""Weakly supervised toxicity scoring: labeling functions, a label model and a linear classifier."""
