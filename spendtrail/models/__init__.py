"""Models of the purchasing history, with both training and scoring on Spark."""
