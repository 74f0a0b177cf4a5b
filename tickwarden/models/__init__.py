"""Models trained on historical data to help tune and review the quality gate."""
