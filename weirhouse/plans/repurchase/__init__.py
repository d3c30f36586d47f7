"""Repurchase prediction: windowed samples (mlin) and the models trained on them (mlout)."""
