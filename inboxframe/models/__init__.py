"""Models trained on the message log: reply prediction, sender classification, traffic forecasting."""
