"""Task features at the prediction checkpoint, and the train/test split."""
