"""Models trained on the watch history to replace or validate the hand-tuned rules."""
