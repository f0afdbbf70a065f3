"""Models trained on historical data: price rules, pickup zones and the fare model."""
